"""Quality rules on repetition: how much of a text lies inside its own repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incidentstar.llm.textarrays import IS_SPACE, Texts, inside_one_text, mix, ngram_hashes, slices

#: Largest share of a text's characters that may lie in n-grams found more than once, by n.
NGRAM_SHARES = {5: 0.35, 8: 0.25, 12: 0.20}
#: Largest share of a text's characters that may lie in lines equal to an earlier line.
LINE_SHARE = 0.20
MIN_WORDS = 50

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True

_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[end] - total[start]


def _repeated(keys: np.ndarray, but_first: bool = False) -> np.ndarray:
    """Marks keys that occur more than once; with ``but_first``, not their first occurrence."""
    order = np.argsort(keys, kind="stable" if but_first else None)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if not but_first:
        out[order[:-1][same]] = True
    return out


def _covered_words(words: np.ndarray, first: np.ndarray, text_salt: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside n-grams that their text holds at least twice."""
    grams = ngram_hashes(words, n)
    at = np.flatnonzero(inside_one_text(first, n))
    at = at[_repeated(mix(grams[at] ^ text_salt[at]))]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.subtract.at(edge, at + n, 1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: Texts, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts for each text: words, characters, symbols, repeated lines, and characters in repeated n-grams."""
    begin, end, first = texts.word_bounds()
    owner = np.repeat(np.arange(len(texts.starts)), np.diff(first))
    salt = mix((np.arange(len(texts.starts)) + 1).astype(np.uint64))
    words = texts.span_hashes(begin, end)
    points = ~_CONTINUES[texts.data] & ~IS_SPACE[texts.data]
    chars = _sums(points, begin, end)
    per_text = lambda values: _sums(values, first[:-1], first[1:])
    out = {"n_words": np.diff(first), "word_chars": per_text(chars), "n_symbols": _sums(_IS_SYMBOL[texts.data], texts.starts, texts.ends)}

    # A text's lines end at its line feeds and at its own end.
    feeds = np.flatnonzero(texts.data == 10)
    stops = np.sort(np.concatenate([feeds, texts.ends]))
    line_text = np.sort(np.concatenate([np.searchsorted(texts.ends, feeds, "right"), np.arange(len(texts.ends))]))
    new_text = np.append(True, line_text[1:] != line_text[:-1]) if len(line_text) else np.zeros(0, bool)
    starts = np.append(0, stops[:-1] + 1) if len(stops) else stops
    starts = np.where(new_text, texts.starts[line_text], starts)
    line_chars = _sums(points, starts, stops)
    full = np.flatnonzero(line_chars > 0)
    again = full[_repeated(mix(texts.span_hashes(starts[full], stops[full]) ^ salt[line_text[full]]), but_first=True)]
    size = len(texts.starts)
    out["n_dup_lines"] = np.bincount(line_text[again], minlength=size)
    out["dup_line_chars"] = np.bincount(line_text[again], line_chars[again], size).astype(np.int64)

    out["n_repeat_words"] = per_text(_covered_words(words, first, salt[owner], 3))
    for n in lengths:
        out[f"dup_{n}gram_chars"] = per_text(chars * _covered_words(words, first, salt[owner], n))
    return out


def repetition_rules(
    docs: DataFrame, ngram_shares: Mapping[int, float] = NGRAM_SHARES, line_share: float = LINE_SHARE, min_words: int = MIN_WORDS
) -> DataFrame:
    """Measure every whole text of ``docs`` (doc_id, text) and judge it.

    Rolling hashes of several n-gram lengths find the n-grams that a text holds
    twice or more; the characters under them, and those of lines equal to an
    earlier line, are counted once each. A text fails the base rules
    (``base_failed``) with fewer than ``min_words`` words, or when over half of
    its words lie in 3-word runs found twice; else it is kept unless a share of
    its characters exceeds the limit of that n-gram length or of repeated lines.

    A null or empty text has zero counts and fails. Rows are judged one by one:
    repeated rows give repeated results, and other columns are ignored.
    """
    lengths = tuple(sorted(ngram_shares))
    counts = [*_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths)]
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in counts), "base_failed boolean", "kept boolean"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                m = measure(texts, lengths)
                failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
                kept = ~failed & (m["dup_line_chars"] <= line_share * m["word_chars"])
                for n in lengths:
                    kept &= m[f"dup_{n}gram_chars"] <= ngram_shares[n] * m["word_chars"]
                ids = batch.column(0).slice(row, len(failed)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(m[c].astype(np.int64)) for c in counts), pa.array(failed), pa.array(kept)],
                    names=["doc_id", *counts, "base_failed", "kept"],
                )

    return docs.select("doc_id", "text").mapInArrow(judge, schema)
