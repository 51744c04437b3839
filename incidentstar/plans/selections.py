"""Evaluate many submitted dashboard filter selections in one pass over the view.

Applying each selection as its own filter would scan the view once per
selection. Instead the view is reduced once to *cells*, the distinct
combinations of the five filtered columns with their row counts; a selection
passes or fails whole cells, so rows and level counts per selection are sums
over passing cells. Distinct incidents are not additive over cells. For them each
incident is reduced to the set of its cells, and incidents with the same set are
counted together. A cell carries bit masks, one bit for each selection that it
passes; the masks of a set's cells are combined by ``or``, and the bits are counted
over all sets. So the incidents are shuffled once, however many selections there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentstar.operators.joins import maybe_broadcast
from incidentstar.plans.filters import FILTERS
from incidentstar.session import new_work_dir

CELL_COLUMNS = ["incident_year", "force_level", "precinct_name", "race_name", "gender_name"]
# Selection list column for each filter.
SELECTION_LISTS = {"level": "levels", "precinct": "precincts", "race": "races", "gender": "genders"}


def cell_key() -> Column:
    """Exact text key of a cell; nulls are marked so they never collide with values."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in CELL_COLUMNS]
    return F.concat_ws("\u0001", *parts)


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` written to the work folder and read back, as its users would each compute it again."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cells(view: DataFrame) -> DataFrame:
    return view.groupBy(*CELL_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).withColumn("cell", cell_key())


def selection_pass(view: DataFrame, selections: DataFrame, present: dict[str, bool],
                   bounds: tuple[int, int]) -> DataFrame:
    """``(selection_id, cell, rows, incident_year, force_level)`` for every passing cell."""
    lo_b, hi_b = bounds
    sel = selections.select(
        "selection_id",
        F.greatest(F.coalesce(F.col("year_from"), F.lit(lo_b)), F.lit(lo_b)).alias("lo"),
        F.least(F.coalesce(F.col("year_to"), F.lit(hi_b)), F.lit(hi_b)).alias("hi"),
        *[F.col(c) for c in SELECTION_LISTS.values()],
    )
    years = sel.where(F.col("lo") <= F.col("hi")).select(
        "selection_id", F.explode(F.sequence(F.col("lo").cast("long"), F.col("hi").cast("long"))).alias("incident_year")
    )
    c = stored(cells(view), "cells")
    # Few rows that each meet many cells: spread them, as the small input would leave all pairs to one task.
    years = years.repartition(view.sparkSession.sparkContext.defaultParallelism, "selection_id", "incident_year")
    pairs = years.join(maybe_broadcast(c), "incident_year")
    pairs = pairs.join(maybe_broadcast(sel.drop("lo", "hi")), "selection_id")
    ok = F.lit(True)
    for name, column in FILTERS.items():
        lst = F.col(SELECTION_LISTS[name])
        when_default = F.col(column).isNotNull() if present[name] else F.lit(True)
        member = F.coalesce(F.array_contains(lst, F.col(column)), F.lit(False))
        ok = ok & F.when(lst.isNull(), when_default).when(F.size(lst) == 0, F.lit(True)).otherwise(member)
    return pairs.where(ok).select("selection_id", "cell", "rows", "incident_year", "force_level")


def cell_sets(view: DataFrame, cell_numbers: DataFrame) -> DataFrame:
    """``(cells, incidents)``: the sets of numbered cells that incidents have rows in, and how many have each."""
    rows = view.select("incident_num", cell_key().alias("cell")).join(maybe_broadcast(cell_numbers), "cell")
    # Moved to their incident first: collecting sets before that would sort all rows twice.
    sets = rows.select("incident_num", "number").repartition("incident_num").groupBy("incident_num").agg(F.sort_array(F.collect_set("number")).alias("cells"))
    return sets.groupBy("cells").agg(F.count(F.lit(1)).alias("incidents"))


def incidents_per_selection(view: DataFrame, selections: DataFrame, passing: DataFrame) -> DataFrame:
    """Distinct incidents with a row in any passing cell, for each selection; bit b of word w is the selection numbered 64 w + b."""
    order = stored(selections.select("selection_id").distinct().coalesce(1).withColumn("place", F.monotonically_increasing_id()), "order")
    bits = passing.join(maybe_broadcast(order), "selection_id").select(
        "cell", F.expr("floor(place / 64)").alias("word"), F.expr("shiftleft(1L, cast(place % 64 AS int))").alias("bit"),
    )
    words = bits.groupBy("cell", "word").agg(F.bit_or("bit").alias("mask"))
    masks = words.groupBy("cell").agg(F.collect_list(F.struct("word", "mask")).alias("masks"))
    masks = stored(masks.withColumn("number", F.monotonically_increasing_id()), "masks")
    sets = stored(cell_sets(view, masks.select("cell", "number")).withColumn("set", F.monotonically_increasing_id()), "sets")
    members = sets.select("set", F.explode("cells").alias("number")).join(maybe_broadcast(masks.select("number", "masks")), "number")
    passed = members.select("set", F.inline("masks")).groupBy("set", "word").agg(F.bit_or("mask").alias("mask"))
    alike = passed.join(sets.select("set", "incidents"), "set").groupBy("word", "mask").agg(F.sum("incidents").alias("incidents"))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("mask", bit) == 1)
    each = alike.select("word", "incidents", F.explode(places).alias("bit"))
    counts = each.groupBy((F.col("word") * 64 + F.col("bit")).alias("place")).agg(F.sum("incidents").alias("incidents"))
    return counts.join(maybe_broadcast(order), "place").select("selection_id", "incidents")


def selection_filtered_counts(view, selections, present, bounds) -> DataFrame:
    passing = selection_pass(view, selections, present, bounds)
    rows = passing.groupBy("selection_id").agg(F.sum("rows").cast("long").alias("rows"))
    inc = incidents_per_selection(view, selections, passing)
    return (
        selections.select("selection_id")
        .join(rows, "selection_id", "left")
        .join(inc, "selection_id", "left")
        .select("selection_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"))
    )


def selection_kpis(view, selections, present, bounds) -> DataFrame:
    passing = selection_pass(view, selections, present, bounds)
    levels = passing.groupBy("selection_id").agg(
        *[F.sum(F.when(F.col("force_level") == k, F.col("rows")).otherwise(0)).cast("long").alias(f"level_{k}")
          for k in (1, 2, 3)]
    )
    inc = incidents_per_selection(view, selections, passing)
    return (
        selections.select("selection_id")
        .join(inc, "selection_id", "left")
        .join(levels, "selection_id", "left")
        .select("selection_id", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                *[F.coalesce(f"level_{k}", F.lit(0)).cast("long").alias(f"level_{k}") for k in (1, 2, 3)])
    )


def selection_counts_by_year(view, selections, present, bounds) -> DataFrame:
    passing = selection_pass(view, selections, present, bounds)
    return passing.groupBy("selection_id", "incident_year").agg(F.sum("rows").cast("long").alias("count"))
