"""Whole texts as numpy arrays: word bounds, word hashes and n-gram hashes of an Arrow batch.

Words are runs of anything but the ASCII white space characters. All arithmetic
is vectorised over many texts at once; a slice of a batch is bounded by
``SLICE_BYTES`` (or is one text), so memory doesn't follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one map)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Texts:
    """Some texts laid end to end: ``data`` bytes; text i lies at ``starts[i]:ends[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and ``first``: text i has words ``first[i]:first[i + 1]``."""
        inside = ~IS_SPACE[self.data]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        filled = self.ends > self.starts
        before[self.starts[filled]] = False
        begin = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[self.ends[filled] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        return begin, end, np.append(np.searchsorted(begin, self.starts), len(begin))

    def span_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
        size = 1 << max(int(len(self.data)).bit_length(), 12)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(size, _BASE)[: len(self.data)], out=sums[1:])
        return mix((sums[end] - sums[begin]) * _powers(size, pow(_BASE, -1, 2**64))[begin] + (end - begin).astype(np.uint64))


def slices(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Texts]]:
    """The texts of a string column in slices, each with the row it starts at; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[row] : offsets[stop]]
        at = offsets[row : stop + 1] - offsets[row]
        yield row, Texts(LOWER[part] if lower else part, at[:-1], at[1:])
        row = stop


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of each run of n neighbouring words; runs that span two texts are for the caller to leave out."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    h = words[:size].copy()
    for k in range(1, n):
        h = h * _STEP + words[k : k + size]
    return mix(h)


def inside_one_text(first: np.ndarray, n: int) -> np.ndarray:
    """For each run of n words, whether it lies in one text; ``first`` as from ``word_bounds``."""
    total = int(first[-1])
    ok = np.ones(max(total - n + 1, 0), bool)
    for back in range(1, n):  # a run that starts within n - 1 words of a text's end crosses it
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def padded(texts: Texts, pad: int, mark: int = 0xFF) -> tuple[np.ndarray, np.ndarray]:
    """The texts with ``pad`` marks before each and after the last; and where each text begins, then the end."""
    sizes = texts.ends - texts.starts
    at = np.append(0, np.cumsum(sizes + pad)) + pad
    out = np.full(int(at[-1]), mark, np.uint8)
    out[np.arange(int(sizes.sum())) + np.repeat(at[:-1] - (np.cumsum(sizes) - sizes), sizes)] = texts.data[texts.starts[0] : texts.ends[-1]] if len(sizes) else 0
    return out, at


def byte_grams(stream: np.ndarray, depth: int) -> np.ndarray:
    """For each byte from ``depth`` on: the ``depth`` bytes before it, nearest first, then the byte itself, as one number."""
    n = len(stream) - depth
    wide = stream.astype(np.uint64)
    code = wide[depth:].copy()
    for back in range(1, depth + 1):
        code |= wide[depth - back : depth - back + n] << np.uint64(8 * (depth + 1 - back))
    return code


class Index:
    """Places of distinct 64-bit keys: an open hash table that is filled and searched for whole arrays."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.bits = keys, max(int(2 * len(keys)).bit_length(), 4)
        self.table, self.mask = np.full(1 << self.bits, -1, np.int32), (1 << self.bits) - 1
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.table[slot] < 0
            self.table[slot[free]] = left[free]
            out = self.table[slot] != left
            left, slot = left[out], (slot[out] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, -1 where there is none."""
        if not len(self.keys):
            return np.full(len(wanted), -1, np.int32)
        slot = self._slot(wanted)
        found = self.table[slot]
        missed = np.flatnonzero((found >= 0) & (self.keys[found] != wanted))
        while len(missed):
            slot[missed] = (slot[missed] + 1) & self.mask
            found[missed] = self.table[slot[missed]]
            missed = missed[(found[missed] >= 0) & (self.keys[found[missed]] != wanted[missed])]
        return found
