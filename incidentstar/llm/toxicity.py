"""Toxicity by subword embeddings: a bag of character n-grams averaged into a linear softmax.

A few abusive words make a long text toxic, so windows of a few words are
classified and the worst one speaks for its text. Only whole texts carry labels:
training starts with every window of a toxic text and goes on with those that
look worst, embeddings and softmax together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentstar.llm.components import set_aside
from incidentstar.llm.textarrays import Texts, mix, slices

BUCKETS = 1 << 18
GRAMS = (3, 4, 5, 6)
DIMENSIONS = 4
WINDOW = 3
#: Labelled texts of each class that training reads at most, and the longest one.
SAMPLE_TEXTS = 800
SAMPLE_CHARS = 20_000
STEPS = 15
#: Length of a training step against the largest weight, and what the first guess is multiplied by.
RATE = 0.05
GAIN = 10.0
#: Standard errors by which a subword's lift must differ from none before training.
SURE = 1.5


def _subwords(texts: Texts, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte n-grams of words between two marks, and where each word's begin. Edge punctuation counts like a letter."""
    sizes = end - begin + 2
    at = np.append(0, np.cumsum(sizes))
    data = np.full(int(at[-1]) + 8, 1, np.uint64)  # marks stand at both ends of a word
    inner = np.arange(int((sizes - 2).sum())) - np.repeat(np.cumsum(sizes - 2) - (sizes - 2), sizes - 2)
    data[np.repeat(at[:-1] + 1, sizes - 2) + inner] = texts.data[np.repeat(begin, sizes - 2) + inner]
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    left = np.repeat(at[1:], sizes) - np.arange(int(at[-1]))
    code, found, owners = np.zeros(int(at[-1]), np.uint64), [], []
    for n in range(1, max(GRAMS) + 1):
        code = code << np.uint64(8) | data[n - 1 : n - 1 + len(code)]
        if n in GRAMS:
            fits = left >= n
            found.append((mix(code[fits] * np.uint64(2) + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(owner[fits])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owners[order], np.arange(len(sizes) + 1))


@dataclass
class Words:
    """Words of some texts: their kinds' subwords, each word's kind, and each text's windows."""

    buckets: np.ndarray
    edges: np.ndarray
    kind: np.ndarray
    windows: np.ndarray  # first word of each window
    sizes: np.ndarray
    texts: np.ndarray  # first window of each text, and their number

    @classmethod
    def of(cls, texts: Texts) -> Words:
        begin, end, first = texts.word_bounds()
        _, at, kind = np.unique(texts.span_hashes(begin, end), return_index=True, return_inverse=True)
        counts = np.diff(first)
        per_text = -(-counts // WINDOW)
        start = np.append(0, np.cumsum(per_text))
        inside = np.arange(int(start[-1])) - np.repeat(start[:-1], per_text)
        windows = np.repeat(first[:-1], per_text) + WINDOW * inside
        sizes = np.minimum(np.repeat(first[1:], per_text) - windows, WINDOW)
        return cls(*_subwords(texts, begin[at], end[at]), kind, windows, sizes, start)

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        """Mean over a window's words of the mean over each word's subwords."""
        if not len(self.windows):
            return np.zeros((0, vectors.shape[1]))
        out = np.empty((len(self.windows), vectors.shape[1]))
        for d in range(vectors.shape[1]):  # one dimension at a time, for memory
            words = np.add.reduceat(vectors[:, d][self.buckets], self.edges[:-1]) / np.diff(self.edges)
            out[:, d] = np.add.reduceat(words[self.kind], self.windows) / self.sizes
        return out

    def spread(self, gradient: np.ndarray) -> np.ndarray:
        """The gradient of every bucket's vector from that of the windows' averages."""
        out = np.empty((BUCKETS, gradient.shape[1]))
        many = np.diff(self.edges)
        for d in range(gradient.shape[1]):
            own = np.repeat(gradient[:, d] / self.sizes, self.sizes)
            words = np.bincount(self.kind, own, len(many)) / many
            out[:, d] = np.bincount(self.buckets, np.repeat(words, many), BUCKETS)
        return out

    def texts_with_bucket(self, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of texts of label 0 and of label 1 that hold each bucket's subwords."""
        found = np.zeros((2, BUCKETS), np.int64)
        first = np.append(self.windows, len(self.kind))[self.texts]
        for text in range(len(label)):
            kinds = np.unique(self.kind[first[text] : first[text + 1]])
            many = self.edges[kinds + 1] - self.edges[kinds]
            at = np.repeat(self.edges[kinds] - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
            found[int(label[text]), np.unique(self.buckets[at])] += 1
        return found[0], found[1]

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """The highest logit of each text's windows; a text without words has the lowest possible one."""
        out = np.full(len(self.texts) - 1, -30.0)
        full = np.flatnonzero(np.diff(self.texts))
        if len(full):
            out[full] = np.maximum.reduceat(logits, self.texts[full])
        return out


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass
class ToxicityModel:
    """One number for each subword (its vector times the softmax's difference), and the scale of a text's score."""

    weights: np.ndarray
    scale: float
    shift: float

    def scores(self, texts: Texts) -> np.ndarray:
        words = Words.of(texts)
        return _chance(self.scale * words.worst(words.averages(self.weights[:, None])[:, 0]) + self.shift)


def _direction(softmax: np.ndarray) -> np.ndarray:
    """The vector that moves the softmax by one."""
    apart = softmax[:, 1] - softmax[:, 0]
    return apart / (apart @ apart)


def _first_guess(words: Words, label: np.ndarray) -> np.ndarray:
    """For each subword, how much likelier toxic texts hold it, as far as the number of texts makes that sure; else 0."""
    clean, toxic = (n + 0.5 for n in words.texts_with_bucket(label))
    lift = np.log(toxic / clean) - np.log((label.sum() + 1) / ((~label).sum() + 1))
    return np.sign(lift) * np.maximum(np.abs(lift) - SURE * np.sqrt(1 / clean + 1 / toxic), 0)


def train(texts: list[str], toxic: np.ndarray, steps: int = STEPS, seed: int = 5) -> ToxicityModel:
    """Fit the model to labelled texts. A fifth of them only sets the scale that turns the worst window into a score."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 30.0 if len(toxic) and toxic[0] else -30.0)
    random = np.random.default_rng(seed)
    aside = random.permutation(len(texts)) % 5 == 0
    joined = lambda chosen: next(_joined([texts[k] for k in np.flatnonzero(chosen)]))
    words, label = Words.of(joined(~aside)), toxic[~aside].astype(bool)
    owner = np.repeat(np.arange(len(label)), np.diff(words.texts))
    bad = label[owner]
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2))
    vectors = np.outer(GAIN * _first_guess(words, label), _direction(softmax))
    bias = np.array([GAIN / 4, -GAIN / 4])
    for step in range(steps):
        average = words.averages(vectors)
        logits = np.diff(average @ softmax + bias)[:, 0]
        worst = logits >= words.worst(logits)[owner]  # the window that speaks for its text
        error = np.where(worst, _chance(logits) - bad, 0.0)
        for side in (bad, ~bad):
            error[side] /= 2 * max(side[worst].sum(), 1)
        slope = np.stack([-error, error], axis=1)
        gradients = words.spread(slope @ softmax.T), average.T @ slope, slope.sum(0)
        for value, gradient in zip((vectors, softmax, bias), gradients, strict=True):
            value -= RATE / (1 + step / 10) * np.abs(value).max() * gradient / max(np.abs(gradient).max(), 1e-12)
    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    rest = Words.of(joined(aside))
    worst = rest.worst(rest.averages(weights[:, None])[:, 0])
    return ToxicityModel(weights.astype(np.float32), *_scale(worst, toxic[aside].astype(bool)))


def _scale(worst: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift so that the cut with the fewest mistakes has score one half."""
    if label.all() or not label.any():
        return 1.0, 0.0
    order = np.argsort(worst)
    mistakes = np.append(0, np.cumsum(label[order])) + np.append(np.cumsum(~label[order][::-1])[::-1], 0)
    best = np.flatnonzero(mistakes == mistakes.min())
    edge = lambda k: worst[order[min(max(k, 0), len(order) - 1)]]
    cut = (edge(best[0] - 1) + edge(best[-1])) / 2
    scale = 4 / max(np.abs(worst - cut).mean(), 1e-6)
    return float(scale), float(-scale * cut)


def _joined(texts: list[str]) -> Iterator[Texts]:
    """All of some bounded sample of texts as one slice."""
    raw = [t.encode().lower() for t in texts]
    at = np.append(0, np.cumsum([len(x) for x in raw]))
    yield Texts(np.frombuffer(b"".join(raw), np.uint8), at[:-1], at[1:])


def train_on(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit to at most ``sample_texts`` texts of each class of ``labels`` (doc_id, toxic), none over ``sample_chars`` long."""
    chosen = None
    for toxic in (0, 1):
        part = labels.where(F.col("toxic") == toxic).where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("is_toxic"))
        part = part.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= sample_chars)
    rows = texts.select("text", "is_toxic", F.xxhash64("text").alias("h")).toArrow().to_pandas().sort_values(["h", "is_toxic"])
    return train(rows["text"].tolist(), rows["is_toxic"].to_numpy())


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by what ``labels`` (doc_id, toxic) marks as toxic.

    Returns the columns of ``docs`` and toxicity, from 0 to 1; one half and above
    reads as toxic. A null text, or one without words, scores as harmless. Null
    labels teach nothing; with labels of one class only, all texts get that
    class. Repeated rows get the same score. A column named toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    model = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.value.scores(texts) for _, texts in slices(batch.column(at), lower=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts) if parts else np.zeros(0))], names=[*names, "toxicity"])

    names, at = docs.columns, docs.columns.index("text")
    return docs.mapInArrow(score, docs.select("*").schema.add("toxicity", "double"))


def keep_harmless_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``toxicity_scores`` takes for harmless, with all their columns as they are."""
    own, columns = set_aside(docs, "doc_id", "text")
    return toxicity_scores(own, labels).where("toxicity < 0.5").select(*columns)
