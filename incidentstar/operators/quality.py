"""Data-quality checks on landed feed rows.

All checks are single aggregations grouped by run, so one scan of the key and
gender columns gives every per-run figure. They report; only a null natural
key fails a run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from incidentstar.functions.observed import observed
from incidentstar.functions.timeparse import parse_wall_clock
from incidentstar.operators.clean import EXPECTED_GENDERS, gender_label


log = logging.getLogger(__name__)


class NullKeyError(ValueError):
    """A batch holds rows without a natural key; nothing of it may be written."""


def key_checks(feed: DataFrame, key: str = "uniqueid") -> DataFrame:
    """Per run: rows, null keys, distinct non-null keys and surplus duplicate rows."""
    out = feed.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    )
    return out.withColumn("surplus", F.col("rows") - F.col("distinct_keys") - F.col("null_keys"))


def check_null_keys(feed: DataFrame, key: str = "uniqueid") -> DataFrame:
    """Per run: null natural keys and whether the run passes validation."""
    out = feed.groupBy("run_no").agg(F.count_if(F.col(key).isNull()).alias("null_keys"))
    return out.withColumn("passes", F.col("null_keys") == 0)


def check_duplicate_keys(feed: DataFrame, key: str = "uniqueid") -> DataFrame:
    """Per run: rows that repeat an earlier key of the run (a warning only)."""
    return key_checks(feed, key).select("run_no", "rows", "distinct_keys", "surplus")


def check_unexpected_values(feed: DataFrame, column: str = "subject_gender") -> DataFrame:
    """Distinct cleaned gender values outside the expected set, with their row counts."""
    value = gender_label(F.col(column))
    return (
        feed.select(value.alias("value"))
        .where(F.col("value").isNotNull() & ~F.col("value").isin(EXPECTED_GENDERS))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_status(feed: DataFrame, key: str = "uniqueid") -> list[tuple[int, int]]:
    """``(run_no, null_keys)`` for every run, in run order.

    The result has one entry per run, so it is bounded by the number of refresh
    runs rather than by data volume.
    """
    rows = check_null_keys(feed, key).orderBy("run_no").collect()
    return [(int(r["run_no"]), int(r["null_keys"])) for r in rows]


def quality_report(feed: DataFrame, key: str = "uniqueid") -> DataFrame:
    """One structured report per run: key problems, unexpected genders, unparsed times."""
    gender = gender_label(F.col("subject_gender"))
    unexpected = F.when(gender.isNotNull() & ~gender.isin(EXPECTED_GENDERS), gender)
    out = feed.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_distinct(unexpected).alias("unexpected_genders"),
        F.count_if(parse_wall_clock(F.col("occured_date_time")).isNull()).alias("unparsed_times"),
    )
    return out.select(
        "run_no",
        "rows",
        "null_keys",
        (F.col("rows") - F.col("distinct_keys") - F.col("null_keys")).alias("surplus"),
        "unexpected_genders",
        "unparsed_times",
        F.when(F.col("null_keys") > 0, "failed").otherwise("ok").alias("status"),
    )


def _warnings(batch: str, copies: int, unexpected: int, lowest: str | None, highest: str | None) -> list[str]:
    """Log what is odd about a batch; returns the messages."""
    found = []
    if copies:
        found.append(f"{batch}: {copies} rows repeat the key of an earlier one and are left out")
    if unexpected:
        found.append(f"{batch}: {unexpected} rows have an unexpected gender, from {lowest!r} to {highest!r}")
    for message in found:
        log.warning("%s", message)
    return found


def _unexpected_gender() -> Column:
    gender = gender_label(F.col("subject_gender"))
    return F.when(gender.isNotNull() & ~gender.isin(EXPECTED_GENDERS), gender)


def warn_by_run(feed: DataFrame) -> list[str]:
    """The warnings of ``LoadWarnings`` for each run of a backlog, from one aggregation."""
    odd = _unexpected_gender()
    runs = key_checks(feed).join(feed.groupBy("run_no").agg(F.count(odd).alias("odd"), F.min(odd).alias("lowest"), F.max(odd).alias("highest")), "run_no")
    return [m for r in sorted(runs.collect()) for m in _warnings(f"load {r['run_no']}", r["surplus"], r["odd"], r["lowest"], r["highest"])]


class LoadWarnings:
    """Duplicate keys and unexpected genders of a batch, counted by the pass that cleans it.

    ``delivered`` and ``cleaned`` pass a DataFrame through and note what flows
    by, so no extra scan is needed. After an action has run, ``report`` logs a
    warning for each kind found and returns the warnings.
    """

    def __init__(self, batch: str):
        self.batch = batch
        self._before, self._after = Observation(), Observation()

    def delivered(self, feed: DataFrame) -> DataFrame:
        unexpected = _unexpected_gender()
        return feed.observe(self._before, F.count(F.lit(1)).alias("rows"), F.count(unexpected).alias("unexpected"),
                            F.min(unexpected).alias("lowest"), F.max(unexpected).alias("highest"))

    def cleaned(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._after, F.count(F.lit(1)).alias("rows"))

    def report(self) -> list[str]:
        before = observed(self._before, rows=0, unexpected=0, lowest=None, highest=None)
        return _warnings(self.batch, before["rows"] - observed(self._after, rows=0)["rows"], before["unexpected"], before["lowest"], before["highest"])
