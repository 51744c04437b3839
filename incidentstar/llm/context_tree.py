"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions. For each of them, every context of zero to
``DEPTH`` preceding bytes keeps its counts of zeros and ones and predicts by the
Krichevsky-Trofimov estimate; the weighting mixes the estimates of all depths,
each weighted by how well it has coded the training text.

The counts grow with the corpus, so they are neither broadcast nor collected.
Blocks of texts send their distinct byte n-grams, with training counts, to
shards that own whole subtrees (all contexts that end in the same two bytes);
shards answer with one probability for each n-gram, and blocks add them up.
Only the 256 trees' two topmost levels, of fixed size, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentstar.llm.components import saved
from incidentstar.llm.textarrays import SLICE_BYTES, Index, Texts, byte_grams, padded, slices

DEPTH = 6
END = 0xFF  # no byte of UTF-8 text: stands before a text and ends it
BLOCK_BYTES = 16_000_000
END_WORD = np.uint64(0x5BD1E9955BD1E995)  # stands for a text's end among the hashes of words
_HALF = math.log(0.5)
_TABLE = 4096
_GAMMAS = np.array([[math.lgamma(n + 0.5), math.lgamma(n + 1)] for n in range(_TABLE)])


def _log_gamma(n: np.ndarray, add: float) -> np.ndarray:
    """log Gamma(n + add) for whole n and add 0.5 or 1: a table, then Stirling's series."""
    x = np.maximum(n, _TABLE) + add
    far = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return np.where(n < _TABLE, _GAMMAS[np.minimum(n, _TABLE - 1).astype(np.int64), int(add)], far)


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1) - math.log(math.pi)


def token_stream(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Texts as their words with one space between, each after ``DEPTH`` end marks; and where each begins.

    Text i is scored from ``at[i]`` to ``at[i + 1] - DEPTH + 1``: its bytes and one end mark.
    """
    begin, end, first = texts.word_bounds()
    edge = np.zeros(len(texts.data) + 1, np.int8)
    edge[begin] += 1
    edge[end] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    last = np.zeros(len(begin), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    gaps = end[~last]
    keep[gaps] = True
    data = texts.data.copy()
    data[gaps] = 32
    kept = np.append(0, np.cumsum(keep))
    return padded(Texts(data[keep], kept[texts.starts], kept[texts.ends]), DEPTH, END)


def _scored_grams(stream: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The n-grams of each text's bytes and end mark, without those of the marks before it."""
    inside = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    return byte_grams(stream, DEPTH)[inside]


def _count(codes: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and their number, or the sum of their weights."""
    order = np.argsort(codes) if weight is not None else None
    codes = np.sort(codes) if order is None else codes[order]
    at = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    if weight is None:
        return codes[at], np.diff(np.append(at, len(codes)))
    return codes[at], np.add.reduceat(weight[order], at) if len(at) else weight


def _bits(code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight decisions of each code's last byte: the node in the byte's own tree (1 to 255) and the bit."""
    byte = code & np.uint64(255)
    for k in range(8):
        yield (byte >> np.uint64(8 - k)) | np.uint64(1 << k), ((byte >> np.uint64(7 - k)) & np.uint64(1)).astype(bool)


def _nodes(code: np.ndarray, counts: np.ndarray, node: np.ndarray, bit: np.ndarray, least: int) -> list[tuple[np.ndarray, ...]]:
    """Depths ``DEPTH`` to ``least``: index of each code's node, its counts, estimate of ones, weight to stop, and log weighted probability."""
    found, child = [], None
    for depth in range(DEPTH, least - 1, -1):
        key = (code >> np.uint64(8 * (DEPTH + 1 - depth))) << np.uint64(8) | node
        _, at, index = np.unique(key, return_index=True, return_inverse=True)
        ones = np.bincount(index, counts * bit, len(at))
        zeros = np.bincount(index, counts * ~bit, len(at))
        own = _block_probability(zeros, ones)
        if child is None:
            weighted, stop = own, np.ones(len(at))
        else:
            below = np.bincount(index[child[0]], child[1], len(at))
            weighted = np.logaddexp(_HALF + own, _HALF + below)
            stop = np.exp(_HALF + own - weighted)
        child = (at, weighted)
        found.append((index, zeros + ones, (ones + 0.5) / (zeros + ones + 1), stop, weighted, at))
    return found


def subtree_sums(code: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the top of the tree needs: for each (nearest byte, node), the log weighted probability below and the count of zeros and ones."""
    out = np.zeros((256 * 256, 3))
    near = (code >> np.uint64(8 * DEPTH)) << np.uint64(8)
    for node, bit in _bits(code):
        at, weighted = (lambda x: (x[5], x[4]))(_nodes(code, counts, node, bit, 2)[-1])
        key = (near | node).astype(np.int64)
        out[:, 0] += np.bincount(key[at], weighted, len(out))
        out[:, 1] += np.bincount(key, counts * ~bit, len(out))
        out[:, 2] += np.bincount(key, counts * bit, len(out))
    used = np.flatnonzero(out.any(axis=1))
    return used, out[used]


def top_levels(sums: np.ndarray) -> np.ndarray:
    """Depths one and zero from the summed subtrees (65536 x 3): count, estimate and weight to stop, for each node."""
    below, zeros, ones = sums.reshape(256, 256, 3).transpose(2, 0, 1)
    levels = []
    for axis in (None, 0):
        if axis is not None:
            below, zeros, ones = weighted.sum(0)[None], zeros.sum(0)[None], ones.sum(0)[None]
        own = _block_probability(zeros, ones)
        weighted = np.logaddexp(_HALF + own, _HALF + below)
        levels.append(np.broadcast_to(np.stack([zeros + ones, (ones + 0.5) / (zeros + ones + 1), np.exp(_HALF + own - weighted)]), (3, 256, 256)))
    return np.stack(levels).reshape(2, 3, -1)


def gram_scores(code: np.ndarray, counts: np.ndarray, top: np.ndarray) -> np.ndarray:
    """log10 probability of each code's last byte in its context; a context that training lacks predicts as the next shorter one."""
    total = np.zeros(len(code))
    near = (code >> np.uint64(8 * DEPTH)) << np.uint64(8)
    for node, bit in _bits(code):
        levels = [(n[i], estimate[i], stop[i]) for i, n, estimate, stop, _, _ in _nodes(code, counts, node, bit, 2)]
        levels += [tuple(part[(near | node).astype(np.int64)] for part in level) for level in top]
        mixed, seen = levels[0][1], levels[0][0] > 0
        for n, estimate, stop in levels[1:]:
            mixed = np.where(seen, stop * estimate + (1 - stop) * mixed, estimate)
            seen = n > 0
        total += np.log10(np.where(bit, mixed, 1 - mixed))
    return total


class Tally:
    """Distinct codes with their counts, added up as they come."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((codes, counts))
        if len(self.parts) == 5:
            self.parts = [self.total()]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return _count(np.concatenate([p[0] for p in self.parts]), np.concatenate([p[1] for p in self.parts]))


def _by_shard(kind: str, codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted codes into their shards, and each shard's bounds. N-grams go by the two nearest bytes."""
    owner = codes >> np.uint64(8 * (DEPTH - 1)) if kind == "grams" else codes
    owner = ((owner * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(shards + 1))


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), kind)


def _pack_sorted(codes: np.ndarray) -> bytes:
    return _pack(np.diff(codes, prepend=np.uint64(0)))


def _unpack_sorted(raw: bytes) -> np.ndarray:
    return np.cumsum(_unpack(raw, np.uint64), dtype=np.uint64)


_SENT = "kind string, shard int, block long, codes binary, numbers binary, extra binary"


def _frame(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.int64(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["kind", "shard", "block", "codes", "numbers", "extra"])


def _send(docs: DataFrame, shards: int) -> DataFrame:
    """Blocks of texts: a row with the texts, and rows for the shards with distinct n-grams and words and their training counts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held, tallies = [], {"grams": Tally(), "words": Tally()}

        def done() -> Iterator[pa.RecordBatch]:
            meta = pa.Table.from_batches([h[1] for h in held]).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, meta.schema) as out:
                out.write_table(meta)
            yield _frame([("texts", block % shards, block, _pack(np.concatenate([h[0] for h in held])), None, sink.getvalue().to_pybytes())])
            for kind, tally in tallies.items():
                codes, counts = tally.total()
                order, cuts = _by_shard(kind, codes, shards)
                codes, counts = codes[order], counts[order].astype(np.uint32)
                yield _frame([(kind, s, block, _pack_sorted(codes[a:b]), _pack(counts[a:b]), None) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a])

        weight = 0
        for batch in batches:
            for row, texts in slices(batch.column(1), lower=True):
                size = len(texts.starts)
                ids = batch.column(0).slice(row, size)
                learns = ~batch.column(2).slice(row, size).to_numpy(zero_copy_only=False)
                stream, at = token_stream(texts)
                scored = np.diff(at) - DEPTH + 1
                begin, end, first = texts.word_bounds()
                grams = _scored_grams(stream, at[:-1] - DEPTH, scored)
                tokens = np.append(texts.span_hashes(begin, end), np.full(size, END_WORD))
                for kind, codes, learnt in (("grams", grams, np.repeat(learns, scored)), ("words", tokens, np.append(np.repeat(learns, np.diff(first)), learns))):
                    tallies[kind].add(*_count(codes[learnt]))
                    other = _count(codes[~learnt])[0]
                    tallies[kind].add(other, np.zeros(len(other), np.int64))
                held.append((stream[DEPTH:], pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(~learns), pa.array(np.diff(first)), pa.array(scored)], names=["doc_id", "held_out", "words", "bytes"])))
                weight += len(stream)
                if weight >= BLOCK_BYTES:
                    yield from done()
                    block, weight, held, tallies = block + 1, 0, [], {"grams": Tally(), "words": Tally()}
        if held:
            yield from done()

    return docs.select("doc_id", F.coalesce("text", F.lit("")), F.coalesce("held_out", F.lit(False))).mapInArrow(send, _SENT)


def _merged(rows: pd.DataFrame, kind: str) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    rows = rows[rows["kind"] == kind]
    codes = [_unpack_sorted(x) for x in rows["codes"]]
    if not codes:
        return [], np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return codes, *_count(np.concatenate(codes), np.concatenate([_unpack(x, np.uint32) for x in rows["numbers"]]).astype(np.int64))


def _tops(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums for the top of the tree; at key -1 the shard's training tokens and how many of them are distinct."""
    _, code, counts = _merged(rows, "grams")
    key, sums = subtree_sums(code, counts) if len(code) else (np.zeros(0, np.int64), np.zeros((0, 3)))
    _, _, tokens = _merged(rows, "words")
    sums = np.concatenate([sums, [[0, tokens.sum(), (tokens > 0).sum()]]])
    return pd.DataFrame({"key": np.append(key, -1), "below": sums[:, 0], "zeros": sums[:, 1], "ones": sums[:, 2]})


def _answers(rows: pd.DataFrame, top: np.ndarray) -> pd.DataFrame:
    """The shard's rows with the numbers that their blocks asked for: log10 probabilities of n-grams, counts of tokens."""
    out = []
    for kind in ("grams", "words"):
        codes, known, counts = _merged(rows, kind)
        if codes:
            values = gram_scores(known, counts, top).astype(np.float16) if kind == "grams" else counts
            part = rows[rows["kind"] == kind].copy()
            part["numbers"] = [_pack(values[np.searchsorted(known, c)]) for c in codes]
            part["codes"] = None  # a block knows what it has asked, in the same order
            out.append(part)
    return pd.concat(out)


def _add_up(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Scores of a block's texts from its texts and all shards' answers."""
    own = rows[rows["kind"] == "texts"].iloc[0]
    meta = pa.ipc.open_stream(own["extra"]).read_all().to_pandas()
    stream = np.concatenate([np.full(DEPTH, END, np.uint8), _unpack(own["codes"], np.uint8)])
    sizes, edges = meta["bytes"].to_numpy(), np.append(0, np.cumsum(meta["bytes"] + DEPTH - 1))

    def parts() -> Iterator[tuple[slice, dict[str, np.ndarray], np.ndarray]]:
        """Some texts at a time, for memory: their rows, n-grams and words, and where each text's words begin."""
        row = 0
        while row < len(meta):
            stop = max(row + 1, int(np.searchsorted(edges, edges[row] + SLICE_BYTES, "right")) - 1)
            at, part = edges[row:stop] - edges[row], stream[edges[row] : edges[stop] + DEPTH]
            texts = Texts(np.where(part[DEPTH:] == END, np.uint8(32), part[DEPTH:]), at, at + sizes[row:stop] - 1)
            begin, end, first = texts.word_bounds()
            yield slice(row, stop), {"grams": _scored_grams(part, at, sizes[row:stop]), "words": texts.span_hashes(begin, end)}, first
            row = stop

    asked = {"grams": Tally(), "words": Tally()}
    asked["words"].add(np.array([END_WORD]), np.ones(1, np.int64))
    for _, codes, _ in parts():
        for kind in asked:
            asked[kind].add(*_count(codes[kind]))
    answers = {}
    for kind, number in (("grams", np.float16), ("words", np.int64)):
        codes = asked[kind].total()[0]
        given = rows[rows["kind"] == kind].sort_values("shard")["numbers"]
        values = np.empty(len(codes), number)
        values[_by_shard(kind, codes, shards)[0]] = np.concatenate([_unpack(x, number) for x in given])
        answers[kind] = Index(codes), values
    number_of = lambda kind, codes: answers[kind][1][answers[kind][0].find(codes)]

    score, base, known = np.zeros(len(meta)), np.zeros(len(meta)), np.zeros(len(meta), np.int64)
    for at, codes, first in parts():
        score[at] = np.add.reduceat(number_of("grams", codes["grams"]).astype(np.float64), np.cumsum(sizes[at]) - sizes[at])
        n, owner = number_of("words", codes["words"]), np.repeat(np.arange(at.stop - at.start), np.diff(first))
        base[at] = np.bincount(owner, np.log10(n + 0.5), at.stop - at.start)
        known[at] = np.bincount(owner, n > 0, at.stop - at.start).astype(np.int64)
    ends = number_of("words", np.array([END_WORD]))[0]
    base, known = base + math.log10(ends + 0.5), known + int(ends > 0)
    return pd.DataFrame({"doc_id": meta["doc_id"].astype("Int64"), "held_out": meta["held_out"], "n_tokens": meta["words"] + 1, "n_known": known, "base_score": base, "score": score, "n_bytes": sizes})


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all whole texts of ``docs`` (doc_id, text, held_out) by a model of those that are not held out.

    A text counts as its words (A-Z in lower case) with one space between, and an
    end mark. Returns for each row: doc_id, held_out, n_tokens (words and the end),
    n_known (tokens that training has), train_tokens, base_score (log10 probability
    under a smoothed unigram model of the same tokens), score (log10 probability
    under the context-tree model), n_bytes (with the end mark) and bits_per_byte.

    A null text is an empty one: only its end mark is scored. A null ``held_out``
    counts as false. Repeated rows are scored, and learnt from, once each. With
    nothing to learn from, every decision has probability one half.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = saved(_send(docs, shards))
    asked = sent.where("kind != 'texts'")
    tops = asked.groupBy("shard").applyInPandas(_tops, "key long, below double, zeros double, ones double")
    tops = tops.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("below", "zeros", "ones"))).toArrow().to_pandas().set_index("key")
    total, distinct = (tops.loc[-1, ["zeros", "ones"]] if len(tops) else (0, 0))
    sums = np.zeros((256 * 256, 3))
    sums[tops.index[tops.index >= 0]] = tops[tops.index >= 0].to_numpy()
    top = docs.sparkSession.sparkContext.broadcast(top_levels(sums))

    answers = asked.groupBy("shard").applyInPandas(lambda rows: _answers(rows, top.value), _SENT)
    scored = sent.where("kind = 'texts'").union(answers).groupBy("block").applyInPandas(
        lambda rows: _add_up(rows, shards), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long"
    )
    scale = math.log10(total + 0.5 * (distinct + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * scale).alias("base_score"), "score", "n_bytes",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
