"""What the runs say about records over time: their versions, late deliveries, and pairings stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.functions.timeparse import parse_wall_clock
from incidentstar.operators.dims import MISSING_TEXT
from incidentstar.operators.joins import maybe_broadcast
from incidentstar.schemas import FACT_FIELDS


def record_versions(cleaned: DataFrame) -> DataFrame:
    """Every state that each record had in the star, with the runs that started and ended it.

    ``cleaned`` holds the cleaned records of all successful runs, one for each
    run and key. A delivery starts a version only if some value differs from the
    one before, null being a value of its own; so a value that returns starts a
    version too, and an unchanged record none. The open versions, without
    ``to_run``, are the reporting view.

    Runs are ordered within each key, which has at most one record for each run.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(MISSING_TEXT))
    state = {
        "incident_num": text("incident_num"),
        "type_name": text("incident_type_raw"),
        "force_level": F.coalesce("force_level", F.lit(0)).cast("long"),
        "incident_date": F.col("incident_date"),
        "incident_time": F.col("incident_time"),
        "precinct_name": F.col("precinct"),
        "sector_name": F.col("sector"),
        "beat": F.col("beat"),
        "officer_id": text("officer_id"),
        "subject_id": text("subject_id"),
        "race_name": F.col("subject_race"),
        "gender_name": F.col("subject_gender"),
    }
    runs = Window.partitionBy("uniqueid").orderBy("run_no")
    states = cleaned.select("uniqueid", "run_no", F.struct(*(c.alias(name) for name, c in state.items())).alias("state"))
    changed = states.withColumn("before", F.lag("state").over(runs)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "uniqueid", F.row_number().over(runs).cast("long").alias("version"),
        F.col("run_no").alias("from_run"), F.lead("run_no").over(runs).alias("to_run"), "state.*",
    )


def watermark_gap(first_rows: DataFrame) -> DataFrame:
    """Records of each run that loading by an event-time watermark would take, and those it would miss.

    ``first_rows`` holds run_no, uniqueid and occured_date_time of the first row
    for each run and key. A run's watermark is the latest event time of all runs
    before it; only later events are taken, or all while there is no watermark.
    Missed records are new, or known from an earlier run.

    The watermarks come from one total for each run and are joined back, so only
    these totals are ordered.
    """
    rows = first_rows.select("run_no", "uniqueid", parse_wall_clock("occured_date_time").alias("event_time"))
    latest = rows.groupBy("run_no").agg(F.max("event_time").alias("latest"))
    before = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = latest.select("run_no", F.max("latest").over(before).alias("watermark"))
    firsts = rows.groupBy("uniqueid").agg(F.min("run_no").alias("run_no")).withColumn("new", F.lit(True))
    known = rows.join(firsts, ["uniqueid", "run_no"], "left").join(maybe_broadcast(watermarks), "run_no")
    taken = F.col("watermark").isNull() | F.coalesce(F.col("event_time") > F.col("watermark"), F.lit(False))
    return known.groupBy("run_no", "watermark").agg(
        F.count_if(taken).alias("taken"),
        F.count_if(~taken & F.col("new").isNotNull()).alias("missed_new"),
        F.count_if(~taken & F.col("new").isNull()).alias("missed_known"),
    )


def hidden_duplicates(fact: DataFrame) -> DataFrame:
    """Officer-subject pairings that the fact holds under several keys, and whether these rows agree otherwise.

    A pairing is one year, incident, officer and subject; missing values identify
    nothing. Rows agree if the lowest and the highest of them, compared over all
    other columns, are the same: no list of rows is built to compare them.
    """
    pairing = ["incident_year", "incident_num", "officer_id", "subject_id"]
    known = F.col("incident_year").isNotNull()
    for column in pairing[1:]:
        known = known & (F.col(column) != MISSING_TEXT)
    values = F.struct(*(c for c in FACT_FIELDS if c not in (*pairing, "uniqueid", "created_at", "updated_at")))
    groups = fact.where(known).groupBy(*pairing).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("uniqueid")).alias("keys"), F.min(values).eqNullSafe(F.max(values)).alias("same_values"),
    )
    return groups.where("copies > 1")
