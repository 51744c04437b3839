"""Align the tokens of two tokenizers over the same texts, and count which ids stand for each other.

Both tokenizers cut a text into ranges of its bytes. All ranges, sorted by their
start, coalesce into groups: a group ends where the next start reaches the
highest end so far, which is where tokens of both end. Within a group each token
is linked to those of the other tokenizer that it overlaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.llm.components import saved
from incidentstar.llm.packing import encode_text, load_encoding
from incidentstar.operators.joins import maybe_broadcast
from incidentstar.session import new_work_dir

#: Characters of text whose tokens are aligned together; a longer text is aligned by itself.
ROUND_CHARS = 1_000_000


class Tokens(NamedTuple):
    """A vocabulary: the bytes and their number for each id, and the ids as text after each separator."""

    content: list[bytes]
    length: np.ndarray
    names: np.ndarray


def _vocabulary(content: list[bytes]) -> Tokens:
    names = np.array([[f"{mark}{k}" for k in range(len(content))] for mark in ("", ",", "|", ";")], object)
    return Tokens(content, np.array([len(c) for c in content]), names)


@lru_cache(2)
def byte_tokens(ranks_file: str) -> Tokens:
    encoding = load_encoding(ranks_file)
    return _vocabulary([encoding.decode_single_token_bytes(k) for k in range(encoding.n_vocab)])


@lru_cache(2)
def load_pieces(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@lru_cache(2)
def piece_tokens(model_file: str) -> Tokens:
    model = load_pieces(model_file)
    piece = lambda k: bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
    return _vocabulary([piece(k) for k in range(model.get_piece_size())])


def aligned_ids(text: str, ranks_file: str, model_file: str) -> tuple[list[int], list[int]]:
    """Ids of both tokenizers for a text after a space; none if their bytes differ from it."""
    whole = f" {text}".encode()
    if len(whole) > 1:
        a, b = encode_text(f" {text}", ranks_file, special=False), load_pieces(model_file).encode(text)
        if all(b"".join(map(known.content.__getitem__, ids)) == whole for known, ids in ((byte_tokens(ranks_file), a), (piece_tokens(model_file), b))):
            return a, b
    return [], []


class Coalesced(NamedTuple):
    """Tokens in the order of their groups, A's first: ids' places, whether B's, and group. Links: places of A's and B's tokens, and start."""

    place: np.ndarray
    group: np.ndarray
    a: np.ndarray
    b: np.ndarray
    start: np.ndarray


def coalesce(a_length: np.ndarray, b_length: np.ndarray) -> Coalesced:
    """Groups and links of two sequences of tokens, given by their lengths, that cover the same bytes."""
    end = np.concatenate([a_length.cumsum(), b_length.cumsum()])
    start = end - np.concatenate([a_length, b_length])
    order = np.lexsort((start,))  # stable: at one start A's token comes first
    start, top = start[order], np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    np.cumsum(start[1:] >= top[:-1], out=group[1:])
    # At every start that follows, the latest tokens of both sides overlap.
    from_b = order >= len(a_length)
    last = np.append(start[1:] != start[:-1], True)[: len(order)]
    a = np.maximum.accumulate(np.where(from_b, 0, order))[last]
    b = np.maximum.accumulate(np.where(from_b, order, 0))[last] - len(a_length)
    by_side = np.lexsort((2 * group + from_b,))
    return Coalesced(order[by_side], group[by_side], a, b, start[last])


def rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts, null ones empty, of about ``ROUND_CHARS`` characters at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(name)
            texts.append(text.as_py() or "")
            held += len(texts[-1]) + 1
            if held >= ROUND_CHARS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def summed(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its times (or how often it comes)."""
    if times is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return keys[first], np.diff(np.append(first, len(keys)))
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, times, len(found)).astype(np.int64)


def align_documents(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Align the whole texts of ``docs`` (doc_id, text) and store the result below the session's work folder.

    ``ranks_file`` holds the byte-level vocabulary A and ``model_file`` the
    subword model B, which puts a space before a text; so does A here. Returns a
    row for each document: row (unique), doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256 (of the ids as ``a1,a2|b1;a3|b2``), pairs (a linked pair of ids
    as A's id times B's vocabulary and B's id, each once) and times (its links).
    Rows without ``row`` hold the pairs of many documents together, for counting.

    Null and empty texts, and those that a tokenizer does not reproduce, have no
    tokens: zeros and an empty hash. Repeated and null ids are rows of their own.
    """
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    target = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(ranks_file), piece_tokens(model_file)
        row = TaskContext.get().partitionId() << 33
        for ids, texts in rounds(batches):
            tokens = [aligned_ids(t, ranks_file, model_file) for t in texts]
            n = np.array([[len(a), len(b)] for a, b in tokens])
            a, b = (np.concatenate([np.array(t[k], np.int64) for t in tokens]) for k in (0, 1))
            found = coalesce(first.length[a], second.length[b])
            doc = np.repeat(np.arange(len(ids)), n.sum(1))  # tokens in order: by document, group and side
            from_b = found.place >= len(a)
            # A separator before each token: none, a comma, a bar at B's first and a semicolon at a group's first.
            mark = np.ones(len(doc), np.int64)
            mark[1:][from_b[1:] > from_b[:-1]] = 2
            mark[1:][found.group[1:] > found.group[:-1]] = 3
            bounds = np.concatenate([[0], n.sum(1).cumsum()])
            mark[bounds[:-1][n[:, 0] > 0]] = 0
            names = np.empty(len(doc), object)
            names[~from_b] = first.names[mark[~from_b], a[found.place[~from_b]]]
            names[from_b] = second.names[mark[from_b], b[found.place[from_b] - len(a)]]
            digests = [hashlib.sha256("".join(names[i:j]).encode()).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]
            groups = np.bincount(doc[mark % 3 == 0], minlength=len(ids))
            link_doc = np.repeat(np.arange(len(ids)), n[:, 0])[found.a]
            pair = a[found.a] * len(second.length) + b[found.b]
            possible = len(first.length) * len(second.length)
            keys, times = summed(link_doc * possible + pair)
            own, pairs = np.divmod(keys, possible)
            all_pairs, all_times = summed(pairs, times)
            lists = lambda values, at, kind: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))
            at = np.append(np.searchsorted(own, np.arange(len(ids) + 1)), len(pairs) + len(all_pairs))
            columns = [
                [*range(row, row + len(ids)), None], [*ids, None], [*n[:, 0], None], [*n[:, 1], None], [*groups, None], [*np.bincount(link_doc, minlength=len(ids)), None], [*digests, None],
            ]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, target)]
            yield pa.RecordBatch.from_arrays([*arrays, lists(np.concatenate([pairs, all_pairs]), at, pa.int64()), lists(np.concatenate([times, all_times]), at, pa.int32())], schema=target)
            row += len(ids)

    stored = new_work_dir(docs.sparkSession, "alignment")
    docs.select("doc_id", "text").mapInArrow(align, schema).write.parquet(stored)
    return docs.sparkSession.read.parquet(stored)


def alignment_report(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """How well the tokens of each document of ``docs`` (doc_id, text) follow the alignment of the whole corpus.

    Returns what ``align_documents`` tells of a document, without its pairs, and
    count_sum, the corpus-wide links of each linked pair of ids summed over the
    document's links, and n_best, those of its links whose pair is the commonest
    of its B id, ties included.
    """
    stored = align_documents(docs, ranks_file, model_file)
    pieces = len(piece_tokens(model_file).length)
    zipped = F.explode(F.arrays_zip("pairs", "times")).alias("link")
    totals = stored.where("row IS NULL").select(zipped).groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    commonest = F.max("n").over(Window.partitionBy(F.col("pair") % pieces))  # at most one row for each id of A
    totals = saved(totals.withColumn("best", F.col("n") == commonest))
    links = stored.where("row IS NOT NULL").select("row", zipped).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(maybe_broadcast(totals), "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    own = stored.where("row IS NOT NULL").drop("pairs", "times").join(sums, "row", "left")
    return own.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
