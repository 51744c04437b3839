"""Pack tokenised documents into training sequences of several context sizes, without padding.

Each partition packs its own documents while it tokenises them, so nothing is
shuffled and memory holds one round of documents.
"""

from __future__ import annotations

import base64
import heapq
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Context sizes, powers of two; the last is the longest sequence.
TIERS = (256, 512, 1024, 2048)
#: Tokens that a partition packs together.
ROUND_TOKENS = 1_000_000
#: Tokens of one training step; sequences are dealt to steps so that steps cost alike.
STEP_TOKENS = 65_536
#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks the end of a text inside a text; its id comes after those of the vocabulary.
END_OF_TEXT = "<|endoftext|>"
#: Characters of white space in a row from which on a run is cut out by ``encode_text``: matching a million exhausts the pattern's stack.
LONG_SPACE = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")


@lru_cache(4)
def load_encoding(ranks_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A byte-level vocabulary from a file of base64 tokens and their ids."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def encode_text(text: str, ranks_file: str, special: bool = True) -> list[int]:
    """Token ids of a whole text, with white space of any length; ``END_OF_TEXT`` is one token, or plain text without ``special``.

    The split pattern takes a run of white space as one piece, but leaves its
    last character to a word that follows. Long runs are cut out in the same way
    and encoded without the pattern.
    """
    encoding = load_encoding(ranks_file)
    encode = partial(encoding.encode, allowed_special="all") if special else encoding.encode_ordinary
    if len(text) < LONG_SPACE:
        return encode(text)
    found, at = [], 0
    for run in _LONG_RUN.finditer(text):
        last = run.end() == len(text) or (special and text.startswith(END_OF_TEXT, run.end()))
        end = run.end() - (not last)
        found += encode(text[at : run.start()])
        found += load_encoding(ranks_file, "(?s).+").encode_ordinary(text[run.start() : end])
        at = end
    return found + encode(text[at:])


def pack_round(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of documents of these lengths once.

    A document fills whole windows of the longest tier first; the rest goes to
    the smallest tier that holds it. From the longest tier down, each window
    takes the document routed to it, then the longest waiting ones that fit its
    gap, which come from shorter tiers; a last piece is cut to close the gap.
    What is left over at the very end is cut at powers of two. So every sequence
    is as long as its tier or another power of two, and none needs padding.
    """
    longest = tiers[-1]
    done, waiting = [], []  # waiting: (length, document, start), sorted
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        done += [[(doc, at, longest)] for at in range(0, whole, longest)]
        if length > whole:
            waiting.append((length - whole, doc, whole))
    waiting.sort()
    while waiting:
        length, doc, start = waiting.pop()
        window = next(t for t in tiers if t >= length)
        pieces, gap = [(doc, start, length)], window - length
        while gap and waiting:
            k = bisect_right(waiting, (gap, len(lengths), 0)) - 1
            length, doc, start = waiting.pop(max(k, 0))
            if length > gap:  # nothing fits: cut the shortest
                insort(waiting, (length - gap, doc, start + gap))
                length = gap
            pieces.append((doc, start, length))
            gap -= length
        if not gap:
            done.append(pieces)
            continue
        left = window - gap
        while left:
            size, part = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                doc, start, length = pieces.pop(0)
                if length > size:
                    pieces.insert(0, (doc, start + size, length - size))
                    length = size
                part.append((doc, start, length))
                size -= length
            done.append(part)
    return done


def balanced_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """A step for each sequence: long ones first, each to the step with the fewest tokens so far."""
    steps = max(1, round(sum(sizes) / step_tokens))
    load = [(0, k) for k in range(steps)]
    out = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        tokens, step = load[0]
        out[k] = step
        heapq.heapreplace(load, (tokens + sizes[k], step))
    return out


def pack_documents(docs: DataFrame, ranks_file: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Tokenise the whole texts of ``docs`` (doc_id, text) and pack them.

    ``ranks_file`` names a vocabulary that every executor can open; ``end_id`` is
    put after each document. Returns a row for each piece: doc_id, start (tokens
    of its document before it), length, doc_tokens (with the end), ids (unsigned
    32-bit, little-endian), sequence_id, offset (place in the sequence) and step
    (sequences of a step cost alike). Sequences have at most ``tiers[-1]`` tokens
    and always a power of two, so none is padded.

    A null or empty text is one end token. Each row is a document of its own,
    also if its id repeats or is null.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, step long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = step = TaskContext.get().partitionId() << 36
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0

        def done() -> pa.RecordBatch:
            nonlocal sequence, step
            packed = pack_round([len(t) for t in tokens], tiers)
            steps = balanced_steps([sum(p[2] for p in s) for s in packed], step_tokens)
            rows = []
            for pieces, own_step in zip(packed, steps, strict=True):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((ids[doc], start, length, len(tokens[doc]), tokens[doc][start : start + length].tobytes(), sequence, offset, step + own_step))
                    offset += length
                sequence += 1
            step += max(steps, default=0) + 1
            types = [pa.binary() if k == 4 else pa.int64() for k in range(8)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "step"])

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = encode_text(text.as_py() or "", ranks_file)
                found.append(end_id)
                ids.append(name)
                tokens.append(np.array(found, "<u4"))
                held += len(found)
                if held >= ROUND_TOKENS:
                    yield done()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield done()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
