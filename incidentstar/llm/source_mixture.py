"""Mix sources to target weights by Pareto order sampling.

A source that is to give 2.4 times its words gives every document twice, and a
sample of its documents once more. The sample ranks documents by their random
odds over their inclusion odds and takes the first ones until the target is
met. The cut is found from sums over rank buckets, so no task holds a source,
and the outcome is a small table of cuts that is joined to the documents: texts
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.llm.components import saved
from incidentstar.operators.joins import maybe_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: Rank buckets for each unit of the odds' logarithm; only one bucket of a source is ordered document by document.
BUCKETS = 256


def _targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """source, source_size and target: shares by weight, none above ``most`` times its source.

    Sources are taken in order of the share at which they reach their limit. The
    first that stays below it sets the level of all that follow.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    known = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    known = known.withColumn("limit", F.col("source_size") * most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = known.withColumn("level", (F.sum("source_size").over(everything) - F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("limit")) / F.sum("weight").over(rest))
    below = F.first(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True).over(everything)
    return known.select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(below * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def _draw(most: int) -> tuple[Column, Column]:
    """Whole copies of a document, and its rank (odds of its random number over odds of its inclusion; then its hash)."""
    expected = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size") * F.col("weight") / F.col("mean_weight"))).otherwise(0.0)
    whole = F.floor(expected)
    part = F.greatest(expected - whole, F.lit(1e-12))
    chance = (F.pmod(F.shiftright("draw", 11), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return whole, F.struct(((chance / (1 - chance)) / (part / (1 - part))).alias("odds"), F.col("draw").alias("draw"))


def _bucket(rank: Column) -> Column:
    """The bucket of a rank. Logarithms spread alike for any odds of inclusion, so that no bucket has over a thousandth of equally likely documents."""
    return F.floor(F.log(rank["odds"]) * BUCKETS)


def _described(docs: DataFrame, weight: str | None, seed: int) -> DataFrame:
    weight = F.lit(1.0) if weight is None else F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(0.0)), F.lit(0.0))
    return docs.select("*", F.struct(weight.alias("weight"), F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")).alias("_own"))


def plan_mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, weight: str | None = None, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and for each source what its documents are measured against: see ``mix_sources``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(_described(docs, weight, seed).select("doc_id", "source", size.alias("size"), "_own.weight", "_own.draw"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.coalesce(F.try_divide(F.sum(F.col("size") * F.col("weight")), F.sum("size")), F.lit(0.0)).alias("mean_weight"))
    sizes = saved(sizes.withColumn("mean_weight", F.when(F.col("mean_weight") > 0, F.col("mean_weight")).otherwise(1.0)))
    plan = saved(_targets(sizes, weights, most).alias("t").join(sizes.select(F.col("source").alias("s"), "mean_weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))

    whole, rank = _draw(most)
    ranked = _with_plan(sized, plan).select("source", "target", "size", whole.alias("whole"), rank.alias("rank"))
    ranked = ranked.withColumn("bucket", _bucket(F.col("rank")))
    sums = ranked.groupBy("source", "bucket").agg(F.first("target").alias("target"), F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"))
    each = Window.partitionBy("source")
    sums = sums.withColumn("open", F.col("target") - F.sum("certain").over(each)).withColumn("before", F.sum("words").over(each.orderBy("bucket")) - F.col("words"))
    cuts = saved(sums.where("before <= open").groupBy("source").agg(F.max("bucket").alias("cut_bucket"), F.max_by("before", "bucket").alias("before"), F.first("open").alias("open")))

    # In the bucket where the target is met, documents are taken one by one.
    near = _with_plan(ranked, cuts)
    inside = near.where(F.col("bucket") == F.col("cut_bucket")).withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    taken = inside.where("upto <= open").groupBy("source").agg(F.max("rank").alias("cut"), F.max("upto").alias("upto"))
    cuts = saved(_with_plan(cuts, taken).select("source", "cut_bucket", "cut", (F.col("open") - F.coalesce("upto", "before")).alias("gap")))

    # One more document closes the gap that is left, if one comes closer than none.
    free = _with_plan(ranked, cuts).where((F.col("bucket") > F.col("cut_bucket")) | ((F.col("bucket") == F.col("cut_bucket")) & (F.col("cut").isNull() | (F.col("rank") > F.col("cut")))))
    free = free.where((F.abs(F.col("size") - F.col("gap")) < F.col("gap")) & (F.col("whole") < most))
    last = free.groupBy("source").agg(F.min_by("rank", F.struct(F.abs(F.col("size") - F.col("gap")), "rank")).alias("last"))
    return sized, saved(_with_plan(_with_plan(plan, cuts), last).select("source", "source_size", "target", "mean_weight", "cut_bucket", "cut", "last"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join on the source, null like any other name; the plan is broadcast if it is small."""
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(maybe_broadcast(plan), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _copies(most: int) -> Column:
    whole, rank = _draw(most)
    bucket = _bucket(rank)
    drawn = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket")) & (rank <= F.col("cut"))) | (rank == F.col("last"))
    return F.least(F.lit(most), whole + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int")


def mixture_report(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, weight: str | None = None, seed: int = 17) -> DataFrame:
    """What ``mix_sources`` takes of each document: doc_id, size, source_size, target (words) and taken (words, repeats counted)."""
    sized, plan = plan_mixture(docs, weights, most, weight, seed)
    return _with_plan(sized, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * _copies(most)).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, weight: str | None = None, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share of words.

    Sources in order of their names, null last, have the weights in turn. They
    share as many words as ``docs`` (doc_id, text, source) holds; none gives over
    ``most`` times its own words, and the rest goes to the others. ``weight``
    names a column by which documents of a source are likelier to be taken.

    Returns the columns of ``docs``, one row for each copy. Equal rows are drawn
    alike, and so is a rerun. Texts without words have no size: they come with
    the documents of their rank. An empty table gives an empty one.
    """
    _, plan = plan_mixture(docs, weights, most, weight, seed)
    own = docs.select(F.struct("*").alias("_row"), "source", *[c for c in ("doc_id", "text")], *([weight] if weight and weight not in ("source", "doc_id", "text") else []))
    rows = _with_plan(_described(own, weight, seed).select("_row", "source", "_own.weight", "_own.draw"), plan).withColumn("_copies", _copies(most)).where("_copies > 0")
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
