"""Near copies by the Jaccard similarity of their word shingles, exact at any group size.

1. Every text becomes the set of its shingles' hashes. A document can only have
   a partner if enough of its shingles occur in some other document; sharded
   counts of all shingles leave only those documents (``_shared_shingles``).
2. Partners must share a token among the first few of their sets under *any*
   order of all tokens. Several orders, all with rare tokens first, each divide
   the documents into groups connected by such tokens; partners lie in the same
   group under every order, so only the intersections of the groups remain.
3. Inside these, overlaps are counted exactly. Large groups are dealt out as
   pairs of blocks. Links are joined to components; no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from incidentstar.llm.components import connected, saved
from incidentstar.llm.textarrays import Texts, inside_one_text, mix, ngram_hashes, slices

#: Token orders that candidates must agree under.
ORDERS = 2
#: Shingles that one comparison task holds of a large group.
BLOCK_SHINGLES = 500_000
#: Documents to compare whose ids fit a broadcast (16 bytes each).
BROADCAST_IDS = 2_000_000

_SALTS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64)


def _place_type(documents: int) -> np.dtype:
    """The smallest type for places among so many documents; its highest number stands for several of them."""
    return np.dtype(np.uint16 if documents < 2**16 - 1 else np.uint32)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    begin, end, first = texts.word_bounds()
    words, counts = texts.span_hashes(begin, end), np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = ngram_hashes(words, size)
    at = np.flatnonzero(inside_one_text(first, size))
    hashes, owners = [grams[at]], [owner[at]]
    for n in range(1, size):  # a text with fewer words is one shingle
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes.append(ngram_hashes(words, n)[first[short]] ^ _SALTS[n])
            owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    if len(hashes) > len(at):
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
    edges = np.searchsorted(owners, np.arange(len(counts) + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.append(0, np.cumsum(new))[edges]


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def _fingerprints(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """128 bits that stand for a whole set, as rows of two numbers."""
    return np.stack([_sums(mix(hashes ^ salt), edges) for salt in _SALTS[40:42]], axis=1)


def _shared_shingles(docs: DataFrame, size: int) -> DataFrame:
    """For each document: doc_id, node (its set's fingerprint), n_shingles, and how many of them other texts hold too.

    Each slice of documents sends every distinct shingle once, as 32 bits, to
    the shard of its hash; shards answer with counts for each document. Shards
    follow the shuffle partitions, so they hold as much at any input size. Two
    shingles of a shard may agree in 32 bits: that can only let a document through.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "shard int, block long, owners binary, codes binary, ids binary, nulls binary, nodes binary, sizes binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, texts in slices(batch.column(1), lower=True):
                hashes, edges = shingle_sets(texts, size)
                sizes = np.diff(edges)
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
                order = np.argsort(hashes)
                codes, owner = hashes[order], owner[order]
                new = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
                group = np.cumsum(new) - 1
                several = np.bincount(group, minlength=1) > 1 if len(codes) else np.zeros(0, bool)
                here = np.bincount(owner[several[group]], minlength=len(sizes)).astype(np.uint32)
                place = _place_type(len(sizes))
                codes, owner = codes[new], np.where(several, np.iinfo(place).max, owner[new]).astype(place)
                cuts = np.searchsorted((codes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
                ids = batch.column(0).slice(row, len(sizes)).cast(pa.int64())
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                rows = [(s, block, owner[a:b].tobytes(), codes[a:b].astype(np.uint32).tobytes(), None, None, None, None) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                rows.append((block % shards, block, here.tobytes(), None, ids.fill_null(0).to_numpy().tobytes(), known.tobytes(), _fingerprints(hashes, edges).tobytes(), sizes.astype(np.int64).tobytes()))
                types = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["shard", "block", "owners", "codes", "ids", "nulls", "nodes", "sizes"])
                block += 1

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["codes"].notna().to_numpy()
        sent = rows[asked]
        if len(sent):
            codes = np.concatenate([np.frombuffer(x, np.uint32) for x in sent["codes"]])
            ends = np.cumsum([len(x) // 4 for x in sent["codes"]])
            order = np.argsort(codes)
            same = codes[order][1:] == codes[order][:-1]
            shared = np.zeros(len(codes), bool)
            shared[order[1:][same]] = True
            shared[order[:-1][same]] = True
            found = []
            for x, n, end in zip(sent["owners"], np.diff(ends, prepend=0).tolist(), ends.tolist(), strict=True):
                owners = np.frombuffer(x, f"u{len(x) // n}")
                found.append(owners[shared[end - n : end] & (owners != np.iinfo(owners.dtype).max)].astype(np.uint32).tobytes())
            rows = rows.copy()
            rows.loc[asked, "owners"] = pd.Series(found, index=sent.index, dtype=object)
            rows["codes"] = None
        return rows

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["ids"].notna()].iloc[0]
        total = np.frombuffer(own["owners"], np.uint32).astype(np.int64)
        for x in rows.loc[rows["ids"].isna(), "owners"]:
            total += np.bincount(np.frombuffer(x, np.uint32), minlength=len(total))
        nodes = own["nodes"]
        known = np.frombuffer(own["nulls"], bool)
        return pd.DataFrame({
            "doc_id": pd.Series(np.frombuffer(own["ids"], np.int64)).astype("Int64").where(known),
            "node": [nodes[16 * k : 16 * k + 16] for k in range(len(total))],
            "n_shingles": np.frombuffer(own["sizes"], np.int64),
            "shared": total,
        })

    sent = docs.select("doc_id", "text").mapInArrow(send, schema)
    return sent.groupBy("shard").applyInPandas(answer, schema).groupBy("block").applyInPandas(gather, "doc_id long, node binary, n_shingles long, shared long")


def _sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """node and shingles (sorted, 8 bytes each) of the documents whose ids are ``wanted``, once for each set."""
    ids = wanted.select("doc_id").distinct()
    known, every = ids.agg(F.count("doc_id"), F.count("*")).first()
    ids = F.broadcast(ids) if every <= BROADCAST_IDS else ids

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0), lower=True):
                hashes, edges = shingle_sets(texts, size)
                nodes, raw = _fingerprints(hashes, edges).tobytes(), hashes.tobytes()
                parts = [raw[8 * a : 8 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([nodes[16 * k : 16 * k + 16] for k in range(len(parts))], pa.binary()), pa.array(parts, pa.binary())], names=["node", "shingles"])

    found = docs.join(ids, "doc_id", "left_semi").select("text")
    if every > known:  # a join never finds a null id
        found = found.union(docs.where("doc_id IS NULL").select("text"))
    return found.mapInArrow(sets, "node binary, shingles binary").dropDuplicates(["node"])


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """graph (number of the order), node and token: the tokens of which partners share one under that order.

    Orders go by the number of sets that hold a token, which shards count as in
    ``_shared_shingles``. A token of one set only keeps its place but isn't returned.
    """
    shards = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "shard int, block long, codes binary, counts binary, nodes binary, sizes binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            weight = np.append(0, np.cumsum(pc.binary_length(batch.column(1)).to_numpy()))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(weight, weight[at] + 8 * BLOCK_SHINGLES, "right")) - 1)
                raw = b"".join(batch.column(1).slice(at, to - at).to_pylist())
                codes, counts = np.unique(np.frombuffer(raw, np.uint64), return_counts=True)
                cuts = np.searchsorted((codes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
                rows = [(s, block, codes[a:b].astype(np.uint32).tobytes(), counts[a:b].astype(np.uint32).tobytes(), None, None) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                rows.append((block % shards, block, raw, None, b"".join(batch.column(0).slice(at, to - at).to_pylist()), (np.diff(weight[at : to + 1]) // 8).tobytes()))
                types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["shard", "block", "codes", "counts", "nodes", "sizes"])
                block, at = block + 1, to

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["nodes"].isna().to_numpy()
        sent = rows[asked]
        if len(sent):
            _, place = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in sent["codes"]]), return_inverse=True)
            total = np.bincount(place, np.concatenate([np.frombuffer(x, np.uint32) for x in sent["counts"]]))[place].astype(np.uint32)
            ends = np.cumsum([len(x) // 4 for x in sent["codes"]])
            rows = rows.copy()
            rows.loc[asked, "counts"] = pd.Series([x.tobytes() for x in np.split(total, ends[:-1])], index=sent.index, dtype=object)
            rows.loc[asked, "codes"] = None
        return rows

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["nodes"].notna()].iloc[0]
        tokens, sizes = np.frombuffer(own["codes"], np.uint64), np.frombuffer(own["sizes"], np.int64)
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in rows[rows["nodes"].isna()].sort_values("shard")["counts"]])
        often = counts[np.unique(tokens, return_inverse=True)[1]].astype(np.int64)
        graph, node, token = [], [], []
        for k, (size, end) in enumerate(zip(sizes.tolist(), np.cumsum(sizes).tolist(), strict=True)):
            mine, held = tokens[end - size : end], often[end - size : end]
            first = size + (-size * percent) // 100 + 1
            for order in range(ORDERS):  # each order has its own classes of frequency and its own ties
                chosen = np.lexsort((mix(mine ^ _SALTS[50 + order]), np.where(held > 1, (held >> order) + 1, 0)))[:first]
                chosen = chosen[held[chosen] > 1]
                graph += [order] * len(chosen)
                node += [own["nodes"][16 * k : 16 * k + 16]] * len(chosen)
                token.append(mine[chosen].view(np.int64))
        return pd.DataFrame({"graph": graph, "node": node, "token": np.concatenate(token)})

    sent = sets.select("node", "shingles").mapInArrow(send, schema)
    return sent.groupBy("shard").applyInPandas(answer, schema).groupBy("block").applyInPandas(choose, "graph int, node binary, token long")


def _compare(sizes: np.ndarray, copies: np.ndarray, side: np.ndarray, group: np.ndarray, tokens: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set: the least index that it is linked to through others, and the number of documents it links to.

    Sets are compared within their group; in a group of two blocks (``side`` 0
    and 1), only across them. ``tokens`` are end to end and differ by group.
    """
    edges = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(tokens)
    new = np.append(True, tokens[order][1:] != tokens[order][:-1])
    run = np.empty(len(tokens), np.int64)
    run[order] = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(tokens)))
    posted = owner[order]
    parent, links = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for k in range(len(sizes)):
        mine = run[edges[k] : edges[k + 1]]
        mine = mine[length[mine] > 1]
        many = length[mine]
        total = int(many.sum())
        if not total:
            continue
        at = np.repeat(begin[mine] - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(total)
        others = posted[at]
        others = others[others > k]
        if not len(others):
            continue
        common = np.bincount(others - k)
        near = np.flatnonzero(common)
        common = common[near]
        near += k
        linked = near[(100 * common >= percent * (sizes[k] + sizes[near] - common)) & ((side[near] != side[k]) | (side[k] < 0))]
        links[k] += copies[linked].sum()
        links[linked] += copies[k]
        for other in linked.tolist():
            a, b = root(k), root(other)
            parent[max(a, b)] = min(a, b)
    return np.array([root(k) for k in range(len(sizes))], np.int64), links


def _links(members: DataFrame, percent: int) -> DataFrame:
    """node, hub and links for the rows of each ``part`` (part, side, node, copies, shingles)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table: pa.Table) -> pa.RecordBatch:
            part = table["part"].to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
            sizes = np.array([len(x) for x in sets])
            tokens = mix(np.concatenate(sets) ^ mix(np.repeat(part.view(np.uint64), sizes)))
            hub, links = _compare(sizes, table["copies"].to_numpy(), table["side"].to_numpy(), part, tokens, percent)
            node = table["node"].combine_chunks()
            return pa.RecordBatch.from_arrays([node, node.take(pa.array(hub)), pa.array(links)], names=["node", "hub", "links"])

        def whole_parts(table: pa.Table, last: bool) -> Iterator[pa.Table]:
            """Tables of whole parts, of about a block each; what may go on in the next batch comes last, if this isn't the last."""
            part = table["part"].to_numpy()
            begin = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
            weight = np.append(0, np.cumsum(pc.binary_length(table["shingles"]).to_numpy()))[begin]
            at, stop = 0, len(begin) - (1 if last else 2)
            while at < stop:
                to = min(max(at + 1, int(np.searchsorted(weight, weight[at] + 8 * BLOCK_SHINGLES, "right")) - 1), stop)
                yield table.slice(begin[at], begin[to] - begin[at])
                at = to
            yield table.slice(begin[stop])

        rest = None
        for batch in batches:  # parts come one after the other
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            if len(table):
                *whole, rest = whole_parts(table, last=False)
                yield from map(done, whole)
        if rest is not None and len(rest):
            yield from map(done, list(whole_parts(rest, last=True))[:-1])

    schema = "node binary, hub binary, links long"
    dealt = members.repartition("part").sortWithinPartitions("part").select("part", "side", "node", "copies", "shingles")
    return dealt.mapInArrow(compare, schema)


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The columns of ``near_copies``, each row's node, and stays: whether it has the node and id that stand for its component."""
    every = saved(_shared_shingles(docs, shingle_words))
    alike = every.where(F.col("n_shingles") > 0).where(100 * F.col("shared") >= percent * F.col("n_shingles"))
    nodes = saved(alike.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    sets = saved(_sets_of(docs, nodes, shingle_words).join(nodes.select("node", "copies"), "node"))

    tokens = saved(_prefixes(sets, percent))
    hubs = tokens.groupBy("graph", "token").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected(tokens.join(hubs, ["graph", "token"]).select("graph", F.col("node").alias("a"), "b"))
    agreed = groups.groupBy("node").agg(F.count("*").alias("orders"), F.xxhash64(F.sort_array(F.collect_list(F.struct("graph", "component")))).alias("groups")).where(F.col("orders") == ORDERS)

    sizes = sets.select("node", F.length("shingles").alias("size"))
    agreed = saved(agreed.join(sizes, "node").select("node", "groups", "size"))
    blocks = agreed.groupBy("groups").agg(F.count("*").alias("n"), F.ceil(F.sum("size") / (8 * BLOCK_SHINGLES)).cast("int").alias("blocks")).where("n > 1")
    members = agreed.join(blocks, "groups").select("node", "groups", "blocks")
    dealt = sets.join(members, "node").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("part", F.xxhash64("groups", F.least("block", "other"), F.greatest("block", "other")))
    dealt = dealt.withColumn("side", F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int")))
    links = saved(_links(dealt, percent))

    joined = connected(links.select(F.lit(0).alias("graph"), F.col("node").alias("a"), F.col("hub").alias("b"))).select("node", "component")
    known = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("least"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = known.join(least, "component").join(counted, "node", "left").select("node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return every.join(known, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("least.doc_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "node",
        (F.col("least").isNull() | (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("node") == F.col("least.node")))).alias("stays"),
    )


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose shingle sets are alike.

    A document's set holds its distinct runs of ``shingle_words`` words (A-Z in
    lower case); fewer words are one shingle. Two documents link when their
    common shingles are at least ``percent`` % of all shingles of the two.

    Returns a row for each row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links) and n_links (documents it links to, all
    copies counted). A null text or one without words has no shingles and no
    links. Rows that repeat an id are documents of their own; a null id is never
    a component's id unless all its members have none. Other columns are ignored.
    """
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def _with_node(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with the column _node, the fingerprint of each text's set."""
    names, at = docs.columns, docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = b"".join(_fingerprints(*shingle_sets(texts, size)).tobytes() for _, texts in slices(batch.column(at), lower=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([nodes[16 * k : 16 * k + 16] for k in range(len(batch))], pa.binary())], names=[*names, "_node"])

    return docs.mapInArrow(add, StructType([*docs.schema, StructField("_node", BinaryType())]))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component (see ``near_copies``): one with the smallest id, or without an id if none has one.

    Rows without words are no copies of others, so all stay, but of those that
    repeat an id and its text, one. Only texts whose id is null or repeated are
    told apart by their shingles; for the others the id is enough.
    """
    groups = saved(_grouped(docs, shingle_words, percent).select("doc_id", "node", "stays"))
    small = lambda ids: F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    repeated = small(saved(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")))
    copies = groups.where("NOT stays AND doc_id IS NOT NULL").select("doc_id")
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    clear = docs.join(small(copies.union(repeated).distinct()), "doc_id", "left_anti").where(F.col("doc_id").isNotNull() | wordless)

    rows = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull() & ~wordless))
    chosen = groups.where("stays").join(repeated, "doc_id", "left_semi").select("doc_id", "node").union(groups.where("stays AND doc_id IS NULL").select("doc_id", "node"))
    chosen = small(chosen.distinct().toDF("_chosen_id", "_chosen_node"))
    rows = _with_node(rows, shingle_words).join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_node") == F.col("_chosen_node")), "left_semi")
    one = rows.withColumn("_wordless", F.when(wordless, F.col("text"))).dropDuplicates(["doc_id", "_node", "_wordless"])
    return clear.select(*docs.columns).unionByName(one.select(*docs.columns))
