"""Connected components of a graph held as a DataFrame of edges, and helpers that operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentstar.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared checkpoint folder, so that a lost executor costs no earlier step."""
    work_root(df.sparkSession)  # sets a checkpoint folder in a local session that has none
    return df.checkpoint()


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The columns that an operator uses, with all others in one struct, so that none clashes with a column it adds.

    The list restores the columns of ``docs`` afterwards.
    """
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*used, F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("_others"))
    return packed, [F.col(f"_others.`{c}`") if c in others else F.col(c) for c in docs.columns]


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest of a node's neighbourhood: its larger ones, or the node and its smaller ones."""
    out = edges.select("graph", F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        out = out.union(out.select("graph", "other", "node"))
    least = out.groupBy("graph", "node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    near = out.join(least, ["graph", "node"])
    if larger:
        near = near.where("other > node").select("graph", F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select("graph", F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    return near.where("a > b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Label the nodes of several graphs at once with the smallest node they are connected to.

    ``edges`` has graph, a and b; a and b are of one orderable type. Alternates
    two star contractions, each a grouped minimum and a join, until the edges are
    stars around the smallest nodes; the number of passes grows with the
    logarithm of the longest path, and no task holds a component. Returns graph,
    node and component for each node that has an edge to another.
    """
    edges = saved(edges.where("a != b").select("graph", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("graph", "a", "b"))).first()
        if now == before or now[0] == 0:
            break
        before, edges = now, saved(_star(_star(edges, larger=True), larger=False))
    roots = edges.select("graph", F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select("graph", F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
