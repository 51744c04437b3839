"""A quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes. It learns from
all trusted texts, so its counts are neither collected nor broadcast: they lie in
shards that own all n-grams whose context ends in the same two bytes. Blocks of
documents send their distinct n-grams to the shards, which join them with the
counts and answer with one probability for each; blocks add them up. Only what
the shortest contexts need, at most one number for each pair of bytes, passes
through the driver. What counts as too perplexing differs by language and is set
by the trusted texts that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentstar.llm.components import saved, set_aside
from incidentstar.llm.context_tree import Tally
from incidentstar.llm.textarrays import Index, Texts, byte_grams, padded, slices
from incidentstar.operators.joins import ROW_OVERHEAD_BYTES, maybe_broadcast
from incidentstar.session import new_work_dir

ORDER = 5
#: Text bytes of a block of documents, and how many shards' worth of blocks one task answers.
BLOCK_BYTES = 8_000_000
SHARDS_PER_COPY = 64
#: Share of unseen trusted texts of a language that may be above its limit, and room above that.
QUANTILE = 0.995
ROOM = 1.25


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte and at the end mark of each text, and where each text's begin."""
    stream, at = padded(texts, ORDER - 1)
    sizes = texts.ends - texts.starts + 1
    first = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) + np.repeat(at[:-1] - (ORDER - 1) - first, sizes)
    codes = byte_grams(np.append(stream, np.uint8(0xFF)), ORDER - 1)
    return codes[inside], first


def _shorten(grams: np.ndarray) -> np.ndarray:
    """Without the farthest byte of the context, which is the lowest but one."""
    return (grams >> np.uint64(16)) << np.uint64(8) | grams & np.uint64(255)


def _levels(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-grams of each order down to two, their counts, and the place of each one's shorter form.

    Shorter n-grams count the different bytes that come before them.
    """
    for _ in range(ORDER, 2, -1):
        shorter, place = np.unique(_shorten(grams), return_inverse=True)
        yield grams, counts, place
        grams, counts = shorter, np.bincount(place, counts > 0, len(shorter))
    yield grams, counts, np.zeros(0, np.int64)


def shard_totals(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What all shards need to know of one: counts of its n-grams of order two, and how many longer ones have a count of one to four.

    The latter have the keys -(4 * order + count).
    """
    keys, numbers = [], []
    for order, (codes, n, _) in zip(range(ORDER, 1, -1), _levels(grams, counts), strict=True):
        if order > 2:
            keys.append(-(4 * order + np.arange(1, 5)))
            numbers.append(np.array([(n == k).sum() for k in range(1, 5)]))
        else:
            keys.append(codes.astype(np.int64))
            numbers.append(n.astype(np.int64))
    return np.concatenate(keys), np.concatenate(numbers)


def _discounts(ones_to_fours: np.ndarray) -> np.ndarray:
    """What is taken from counts of none, one, two, and three or more."""
    n = np.maximum(ones_to_fours, 1)
    base = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * base * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))])


def _interpolated(grams: np.ndarray, counts: np.ndarray, discounts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's byte: its discounted share of the context, and what all discounts leave to the shorter one."""
    _, at = np.unique(grams >> np.uint64(8), return_inverse=True)
    taken = discounts[np.minimum(counts, 3).astype(np.int64)]
    total, left = np.bincount(at, counts)[at], np.bincount(at, taken)[at]
    return np.where(total > 0, (counts - taken + left * below) / np.maximum(total, 1), below)


class ShortContexts:
    """Probabilities after one known byte, and the discounts of longer n-grams, from the totals of all shards."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        pairs = np.zeros(65536)
        pairs[keys[keys >= 0]] = numbers[keys >= 0]
        found = dict(zip(keys.tolist(), numbers.tolist(), strict=True))
        self.discounts = {order: _discounts(np.array([found.get(-(4 * order + k), 0) for k in range(1, 5)])) for order in range(3, ORDER + 1)}
        single = (pairs.reshape(256, 256) > 0).sum(0).astype(float)
        alone = _interpolated(np.arange(256, dtype=np.uint64), single, self._of(single), np.full(256, 1 / 256))
        self.chances = _interpolated(np.arange(65536, dtype=np.uint64), pairs, self._of(pairs), np.tile(alone, 256))

    @staticmethod
    def _of(counts: np.ndarray) -> np.ndarray:
        return _discounts(np.array([(counts == k).sum() for k in range(1, 5)]))


def log_chances(grams: np.ndarray, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """Natural log probability of the last byte of each of a shard's distinct n-grams, those with a count of zero included."""
    *longer, (pairs, _, _) = _levels(grams, counts)
    chance = short.chances[pairs.astype(np.int64)]
    for order, (codes, n, place) in zip(range(3, ORDER + 1), reversed(longer), strict=True):
        chance = _interpolated(codes, n, short.discounts[order], chance[place])
    return np.log(chance).astype(np.float32)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), kind)


def _by_shard(grams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted n-grams into their shards, and each shard's bounds."""
    owner = (grams >> np.uint64(8 * (ORDER - 2))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)
    owner = (owner % np.uint64(shards)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(shards + 1))


#: N-grams on their way to a shard: those of a block, or with counts and no block those of trusted texts.
_SENT = "shard int, copy int, block long, grams binary, counts binary"
_SENT_FIELDS = pa.schema([("shard", pa.int32()), ("copy", pa.int32()), ("block", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])


def _for_shards(tally: Tally, shards: int, copy: int, block: int | None) -> pa.RecordBatch:
    grams, counts = tally.total()
    order, cuts = _by_shard(grams, shards)
    grams, counts = grams[order], counts[order]
    rows = [
        {"shard": s, "copy": copy, "block": block, "grams": _pack(np.diff(grams[a:b], prepend=np.uint64(0))), "counts": _pack(counts[a:b]) if block is None else None}
        for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
    ]
    return pa.RecordBatch.from_pylist(rows, _SENT_FIELDS)


def _merged(sent: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The n-grams of each row; and all distinct ones with their counts."""
    tally, asked = Tally(), []
    for grams, counts in zip(sent["grams"], sent["counts"], strict=True):
        codes = np.cumsum(_unpack(grams.as_py(), np.uint64), dtype=np.uint64)
        asked.append(codes)
        tally.add(codes, _unpack(counts.as_py(), np.int64) if counts.is_valid else np.zeros(len(codes), np.int64))
    return asked, *tally.total()


def _trusted_counts(texts: DataFrame, shards: int) -> DataFrame:
    """One row for each shard with the counts of its n-grams in ``texts``. Its size follows the number of different n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, part in slices(batch.column(0)):
                tally.add(*np.unique(_grams(part)[0], return_counts=True))
        if tally.parts:
            yield _for_shards(tally, shards, 0, None)

    def merge(sent: pa.Table) -> pa.Table:
        _, grams, counts = _merged(sent)
        row = {"shard": sent["shard"][0].as_py(), "copy": 0, "block": None, "grams": _pack(np.diff(grams, prepend=np.uint64(0))), "counts": _pack(counts)}
        return pa.Table.from_pylist([row], _SENT_FIELDS)

    return texts.select("text").mapInArrow(count, _SENT).groupBy("shard").applyInArrow(merge, _SENT)


def _short_contexts(counts: DataFrame) -> ShortContexts:
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, grams, n = _merged(pa.Table.from_batches([batch.slice(row, 1)]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in shard_totals(grams, n)], names=["key", "n"])

    found = counts.mapInArrow(totals, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return ShortContexts(found["key"].to_numpy(), found["n"].to_numpy())


def _blocks(docs: DataFrame) -> DataFrame:
    """Whole rows of ``docs``, packed into blocks of about ``BLOCK_BYTES`` of text."""
    at = docs.columns.index("text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, weight = TaskContext.get().partitionId() << 32, [], 0

        def done() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])

        for batch in batches:
            for row, texts in slices(batch.column(at)):
                held.append(batch.slice(row, len(texts.starts)))
                weight += len(texts.data)
                if weight >= BLOCK_BYTES:
                    yield done()
                    block, held, weight = block + 1, [], 0
        if held:
            yield done()

    return docs.mapInArrow(pack, "block long, rows binary")


def _rows(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def _asked(rows: pa.Table) -> Tally:
    tally = Tally()
    for _, texts in slices(rows["text"]):
        grams = np.unique(_grams(texts)[0])
        tally.add(grams, np.zeros(len(grams), np.int64))
    return tally


def with_perplexity(docs: DataFrame, trusted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``docs`` with the column perplexity (per byte, the end mark included) under a model of all ``trusted`` (doc_id) texts among them.

    A column named perplexity is replaced. ``columns`` are those of ``docs`` to return, by default all.
    """
    docs = docs.drop("perplexity")
    columns = docs.columns if columns is None else columns
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = -(-shards // SHARDS_PER_COPY)  # a shard's counts are copied, so that its blocks are dealt over several tasks
    known = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    known = maybe_broadcast(known, known.count() * ROW_OVERHEAD_BYTES)  # texts are shuffled for this join only when the ids are too many
    counts = saved(_trusted_counts(docs.select("doc_id", "text").join(known, "doc_id", "left_semi"), shards))
    short = docs.sparkSession.sparkContext.broadcast(_short_contexts(counts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield _for_shards(_asked(_rows(rows.as_py())), shards, (block ^ block >> 32) % copies, block)

    def answer(sent: pa.Table) -> pa.Table:
        asked, grams, n = _merged(sent)
        chances = log_chances(grams, n, short.value)
        rows = [
            {"block": block, "shard": shard, "chances": _pack(chances[np.searchsorted(grams, codes)])}
            for block, shard, codes in zip(sent["block"].to_pylist(), sent["shard"].to_pylist(), asked, strict=True) if block is not None
        ]
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("chances", pa.binary())]))

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _rows(block["rows"][0].as_py())
        grams = _asked(rows).total()[0]
        chances = np.empty(len(grams), np.float32)
        chances[_by_shard(grams, shards)[0]] = np.concatenate([_unpack(x.as_py(), np.float32) for x in answers.sort_by("shard")["chances"]])
        place, found = Index(grams), []
        for _, texts in slices(rows["text"]):
            codes, first = _grams(texts)
            sizes = np.diff(np.append(first, len(codes)))
            found.append(np.exp(-np.add.reduceat(chances[place.find(codes)].astype(np.float64), first) / sizes))
        return rows.select(columns).append_column("perplexity", pa.array(np.concatenate(found)))

    blocks = _blocks(docs).repartition(shards, "block")
    spread = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = blocks.mapInArrow(ask, _SENT).union(spread).groupBy("shard", "copy").applyInArrow(answer, "block long, shard int, chances binary")
    schema = docs.select(*(F.col(f"`{c}`") for c in columns)).schema.add("perplexity", "double")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)


def _parts(trusted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Four fifths of the trusted ids teach the model, the others set the limits."""
    aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(5)) == 0
    return trusted.where(~aside), trusted.where(aside)


def quality_verdicts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every whole text of ``docs`` (doc_id, text, lang) by its perplexity for a model of ``trusted`` (doc_id) ones.

    Returns doc_id, lang, perplexity (per byte), its language's limit and kept.
    The limit is a high quantile over all trusted texts of the language that the
    model hasn't seen, and some room. A language without such texts, also null,
    has the highest limit of the others; without any, all texts are kept. A null
    text counts as empty. Repeated rows get the same verdict.
    """
    teach, judge = _parts(trusted)
    scored = saved(with_perplexity(docs.select("doc_id", "lang", "text"), teach, ["doc_id", "lang"]))
    limits = _limits(scored, judge)
    return _judged(scored, limits)


def _limits(scored: DataFrame, judge: DataFrame) -> DataFrame:
    known = scored.join(judge.select("doc_id").distinct(), "doc_id", "left_semi")
    return saved(known.groupBy(F.col("lang").alias("_lang")).agg((F.percentile_approx("perplexity", QUANTILE, 10_000) * ROOM).alias("limit")))


def _judged(scored: DataFrame, limits: DataFrame) -> DataFrame:
    highest = limits.agg(F.max("limit")).first()[0]
    own = scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    limit = F.coalesce("limit", F.lit(highest).cast("double"))
    return own.withColumn("limit", limit).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))


def keep_good_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps. The scored rows are written below the work folder and read again."""
    own, columns = set_aside(docs, "doc_id", "text", "lang")
    teach, judge = _parts(trusted)
    path = new_work_dir(docs.sparkSession, "scored")
    with_perplexity(own, teach).write.parquet(f"{path}/rows")
    scored = docs.sparkSession.read.parquet(f"{path}/rows")
    limits = _limits(scored, judge)
    return _judged(scored, limits).where("kept").select(*columns)
