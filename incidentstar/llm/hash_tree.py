"""Assign documents to storage shards by a weighted hash tree of regions, racks and shards.

A document descends the tree from the root. On each level every child draws a
number from the document's key and the child's own name, divided by the child's
weight, and the lowest draw wins, so children get documents in proportion to
their weights. A draw depends on nothing else. If a weight changes, only
documents whose lowest draw it changes move: into the heavier child or out of
the lighter one, on each level of that child's path and nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the documents of a shard are numbered.
PARTS = 4096


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` shards of equal weight, in full racks and regions as far as they go."""
    return [Shard(f"region {k // (per_rack * racks)}", f"rack {k // per_rack % racks}", k) for k in range(shards)]


def grown(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own.

    No other node's weight changes, so documents move into the new shard only.
    In a region that has shards already, it would also draw documents to its neighbours.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"region of shard {number}", "rack 0", number, weight)]


def _draw(key: Column, path: Sequence[str], weight: float) -> Column:
    """An exponential draw at the rate of ``weight``: the lowest of several falls to each by its weight."""
    chance = (F.pmod(F.xxhash64(key, *map(F.lit, path)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(chance) / weight


def shard_of(key: Column, tree: Sequence[Shard], path: tuple[str, ...] = ()) -> Column:
    """The number of the shard that ``key`` descends to; shards without weight get nothing."""
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("a tree needs a shard with a weight above 0")
    if len(path) == 3:
        return F.lit(tree[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in tree:
        children.setdefault(str(shard[len(path)]), []).append(shard)
    if len(children) == 1:
        [(name, below)] = children.items()
        return shard_of(key, below, (*path, name))
    draws = [F.struct(_draw(key, (*path, name), sum(s.weight for s in below)).alias("draw"), F.lit(k).alias("child")) for k, (name, below) in enumerate(children.items())]
    chosen = F.array_min(F.array(*draws))["child"]
    below = [shard_of(key, shards, (*path, name)) for name, shards in children.items()]
    return F.element_at(F.array(*below), chosen + 1) if len(path) == 2 else reduce(lambda rest, k: rest.when(chosen == k, below[k]), range(1, len(below)), F.when(chosen == 0, below[0]))


def place_documents(docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """Give every row of ``docs`` (``key``, text) its shard and its slot there.

    Returns the columns of ``docs`` in a struct ``row``, with size (bytes of the
    text and 1), text_crc32, shard and slot, which counts from 0 without a gap.
    Only the key and the tree decide on the shard: rows that share a key, null
    like any other, share a shard. A null text has no bytes, and an empty table
    gives an empty one.

    Slots follow a hash of key and text. The rows of a shard are counted in parts
    by that hash and numbered within each part, so no task holds a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"), F.xxhash64(F.lit("slot"), key, "text").alias("order"),
    ).withColumn("part", F.pmod("order", F.lit(PARTS)))
    each = Window.partitionBy("shard").orderBy("part")
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", (F.sum("n").over(each) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order"))
    numbered = rows.withColumn("place", place - 1).join(counts, ["shard", "part"])
    return numbered.select("row", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
