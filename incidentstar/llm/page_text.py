"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the page.

A block is text between two structural tags. Its features are the tags, classes
and ids around it and the look of its text; neighbouring blocks influence each
other through the chain. Viterbi's algorithm finds the likeliest labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from incidentstar.llm.labelled_pages import labelled_pages

#: Tags that end a block of text.
STRUCTURAL = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Tags whose content is no text of the page.
UNSEEN = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "select", "object")
#: Tags that a new one of the same group ends.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "option": ("option",)}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)|<[!?][^>]*+(>?)", re.S)
#: Tags of a page whose quotes don't close: each ends at the next bracket.
_PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>)|<[!?][^>]*+(>)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_PART = re.compile(r"[a-z]+")
_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in UNSEEN}


class Block:
    """Some text of a page: ``path`` has the features of what surrounds it."""

    __slots__ = ("linked", "main", "path", "text")

    def __init__(self, text: str, linked: int, path: tuple[str, ...], main: bool) -> None:
        self.text, self.linked, self.path, self.main = text, linked, path, main

    def look(self, first: bool) -> list[str]:
        n = len(self.text)
        out = [f"size {min(n.bit_length(), 9)}", f"linked {2 * self.linked > n}", f"sentence {self.text[-1] in '.!?…:»\"'}"]
        return [*out, "first"] if first else out


def _tags(html: str) -> Iterator[tuple[str, str | None, str | None, str | None, int]]:
    """The text before each tag, whether the tag closes, its name and attributes, and where it ends; last the text after all tags.

    A caller may send a later place to go on from. Each part of a page is read a
    fixed number of times: once a tag has no end, quotes no longer count, and
    nothing behind the last bracket is searched for tags.
    """
    at = begin = 0
    pattern, stop = _TAG, len(html)
    while found := pattern.search(html, at, stop):
        closing, tag, attributes, end, other_end = found.groups()
        if end == "" or other_end == "":
            pattern, stop = _PLAIN_TAG, html.rfind(">") + 1
            at = found.start()
            continue
        at = found.end()
        if end is None and other_end is None and not found[0].endswith("-->"):
            at = len(html)  # a comment that nothing ends
        at = (yield html[begin : found.start()], closing, tag, attributes, at) or at
        begin = at
    yield html[begin:], None, None, None, len(html)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page with any text, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    parts: list[str] = []
    linked, skip_to = 0, None
    in_link = False
    opened: Counter[str] = Counter()

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, linked, stack[-1][1], stack[-1][2]))
            parts.clear()
        linked = 0

    tags = _tags(html)
    while True:
        try:
            text, closing, tag, attributes, at = tags.send(skip_to)
        except StopIteration:
            break
        skip_to = None
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag in _END and not closing:
            end = _END[tag].search(html, at)
            skip_to = end.end() if end else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in STRUCTURAL:
            flush()
            in_link = False
            ends = (tag,) if closing else SIBLINGS.get(tag, ())
            for k in range(len(stack) - 1, 0, -1) if any(map(opened.__getitem__, ends)) else ():
                if stack[k][0] in ends:
                    for name, _, _ in stack[k:]:
                        opened[name] -= 1
                    del stack[k:]
                    break
                if not closing and stack[k][0] not in SIBLINGS:
                    break
            if not closing and tag != "hr":
                names = {f".{p}" for value in _NAMES.findall(attributes) for p in _PART.findall(value.lower())}
                stack.append((tag, tuple(sorted({*stack[-1][1], tag, *names})), "data-main" in attributes))
                opened[tag] += 1
    flush()
    return blocks


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log(1 + exp(-abs(a - b)))


class PageModel:
    """Weights of the conditional random field. Label 1 is the article; a weight speaks for it, and ``steps[a][b]`` for label b after a."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]
        self.paths: dict[tuple[str, ...], float] = {}

    def train(self, pages: list[list[Block]], rounds: int = 25, rate: float = 0.3, shrink: float = 2e-3) -> PageModel:
        """Maximise the likelihood of the labels by adaptive gradient steps, page by page."""
        past: dict[object, float] = {}

        def move(key: object, value: float, gradient: float) -> float:
            gradient -= shrink * value
            past[key] = past.get(key, 1e-2) + gradient * gradient
            return value + rate * gradient / past[key] ** 0.5

        for _ in range(rounds):
            for blocks in filter(None, pages):
                features = [[*b.path, *b.look(k == 0)] for k, b in enumerate(blocks)]
                own = [sum(self.weights.get(f, 0.0) for f in fs) for fs in features]
                ahead = [(0.0, own[0])]
                for s in own[1:]:
                    a, b = ahead[-1]
                    ahead.append((_log_sum(a + self.steps[0][0], b + self.steps[1][0]), s + _log_sum(a + self.steps[0][1], b + self.steps[1][1])))
                back = [(0.0, 0.0)]
                for s in own[:0:-1]:
                    a, b = back[-1]
                    back.append(tuple(_log_sum(a + self.steps[k][0], b + s + self.steps[k][1]) for k in (0, 1)))
                back.reverse()
                total = _log_sum(*ahead[-1])
                for k, fs in enumerate(features):
                    error = blocks[k].main - exp(ahead[k][1] + back[k][1] - total)
                    for f in fs:
                        self.weights[f] = move(f, self.weights.get(f, 0.0), error)
                for a in (0, 1):
                    for b in (0, 1):
                        seen = sum(x.main == a and y.main == b for x, y in zip(blocks, blocks[1:], strict=False))
                        likely = sum(exp(ahead[k][a] + self.steps[a][b] + b * own[k + 1] + back[k + 1][b] - total) for k in range(len(blocks) - 1))
                        self.steps[a][b] = move((a, b), self.steps[a][b], seen - likely)
        return self

    def article(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        if not blocks:
            return []
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        (oo, om), (mo, mm) = self.steps
        for k, block in enumerate(blocks):
            around = self.paths.get(block.path)
            if around is None:
                around = sum(self.weights.get(f, 0.0) for f in block.path)
                if len(self.paths) < 100_000:
                    self.paths[block.path] = around
            own = around + sum(self.weights.get(f, 0.0) for f in block.look(k == 0))
            if k == 0:
                main = own
                continue
            came.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(main + mo, other + oo), own + max(main + mm, other + om)
        labels = [main > other]
        for pair in reversed(came):
            labels.append(pair[labels[-1]])
        return labels[::-1]


def extract_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html), from its whole html.

    ``labelled`` are pages to learn from, whose main blocks carry the attribute
    ``data-main``; by default those of this package. Returns page_id, url, text,
    n_chars and n_blocks. Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by an empty line. A null or
    empty page, or one without an article, has an empty text. Each row is a page.
    """
    examples = labelled_pages() if labelled is None else labelled
    model = pages.sparkSession.sparkContext.broadcast(PageModel().train([page_blocks(p) for p in examples]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], []
            for html in batch.column(2):
                blocks = page_blocks(html.as_py() or "")
                kept = [b.text for b, main in zip(blocks, model.value.article(blocks), strict=True) if main]
                texts.append("\n\n".join(kept))
                sizes.append(len(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64()), pa.array(sizes, pa.int64())], names=["page_id", "url", "text", "n_chars", "n_blocks"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long, n_blocks long")
