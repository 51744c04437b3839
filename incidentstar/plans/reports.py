"""Dashboard figures over the (filtered) reporting view.

Grouped counts are row counts in a column named ``count``; groups with a null
key are left out and empty groups are not filled. Ranked breakdowns carry a
``rank``: count descending, ties by key ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Breakdown name and its grouping columns, in dashboard order.
BREAKDOWNS = {
    "year": ["incident_year"],
    "level": ["force_level"],
    "precinct": ["precinct_name"],
    "hour": ["hour_of_day"],
    "weekday": ["day_of_week"],
    "race": ["race_name"],
    "race_level": ["race_name", "force_level"],
    "gender": ["gender_name"],
    "gender_level": ["gender_name", "force_level"],
}


def count_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per non-null key (combination)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return rows.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def ranked(counts: DataFrame, key: str) -> DataFrame:
    """Add ``rank``; the window runs over the grouped result, one row per key."""
    w = Window.orderBy(F.desc("count"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def kpi_distinct_incidents(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count_distinct("incident_num").alias("incidents"), F.count(F.lit(1)).alias("rows")
    )


def kpi_level_counts(rows: DataFrame) -> DataFrame:
    """Rows at levels 1, 2 and 3; ``count_if`` gives 0, not null, on empty input."""
    return rows.agg(*[F.count_if(F.col("force_level") == k).alias(f"level_{k}") for k in (1, 2, 3)])


def share_by_level(rows: DataFrame) -> DataFrame:
    counts = count_by(rows, "force_level")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def all_breakdowns(rows: DataFrame) -> DataFrame:
    """The nine breakdowns from one scan: grouping sets over the view columns."""
    cols = ["incident_year", "force_level", "precinct_name", "hour_of_day", "day_of_week", "race_name", "gender_name"]
    sets = [[F.col(c) for c in keys] for keys in BREAKDOWNS.values()]
    grouped = rows.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id(*[F.col(c) for c in cols]).alias("_gid")
    )
    name = k1 = k2 = keep = None
    for bname, keys in BREAKDOWNS.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
        hit = F.col("_gid") == gid
        ok = F.lit(True)
        for k in keys:
            ok = ok & F.col(k).isNotNull()
        second = F.col(keys[1]).cast("string") if len(keys) == 2 else F.lit(None).cast("string")
        name = F.when(hit, F.lit(bname)) if name is None else name.when(hit, F.lit(bname))
        k1 = F.when(hit, F.col(keys[0]).cast("string")) if k1 is None else k1.when(hit, F.col(keys[0]).cast("string"))
        k2 = F.when(hit, second) if k2 is None else k2.when(hit, second)
        keep = F.when(hit, ok) if keep is None else keep.when(hit, ok)
    return grouped.where(keep).select(name.alias("breakdown"), k1.alias("k1"), k2.alias("k2"), "count")


def latest_incidents(view: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest rows by date (null dates last, ties by key), with names."""
    top = view.orderBy(F.col("incident_date").desc_nulls_last(), F.col("uniqueid").asc()).limit(n)
    w = Window.orderBy(F.col("incident_date").desc_nulls_last(), F.col("uniqueid").asc())
    return top.select(
        F.row_number().over(w).cast("long").alias("pos"),
        "uniqueid", "incident_date", "type_name", "precinct_name", "race_name", "gender_name",
    )


def audit_history(update_log: DataFrame) -> DataFrame:
    """Audit rows newest first, with their 1-based position; ``log_id`` itself is left out."""
    w = Window.orderBy(F.desc("log_id"))
    return update_log.select(
        F.row_number().over(w).cast("long").alias("pos"),
        "run_timestamp", "records_fetched", "records_new", "records_updated", "errors", "status",
    )


def audit_last_refresh(update_log: DataFrame) -> DataFrame:
    """Time and status of the newest run, failed or not; no row when the log is empty."""
    return update_log.orderBy(F.desc("log_id")).limit(1).select("run_timestamp", "status")


def officer_row_counts(fact: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` officers by rows, with distinct incidents and subjects."""
    per = fact.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("incident_num").alias("incidents"),
        F.count_distinct("subject_id").alias("subjects"),
    )
    top = per.orderBy(F.desc("rows"), F.asc("officer_id")).limit(n)
    w = Window.orderBy(F.desc("rows"), F.asc("officer_id"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "officer_id", "rows", "incidents", "subjects")


def incident_size_distribution(fact: DataFrame) -> DataFrame:
    """How many incidents have 1, 2, 3, ... officer/subject rows."""
    sizes = fact.groupBy("incident_num").agg(F.count(F.lit(1)).alias("rows_per_incident"))
    return sizes.groupBy("rows_per_incident").agg(F.count(F.lit(1)).alias("incidents"))


def approx_distinct_incidents(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct incidents per year (relative error about ``rsd``)."""
    return (
        fact.where(F.col("incident_year").isNotNull())
        .groupBy("incident_year")
        .agg(F.approx_count_distinct("incident_num", rsd).cast("long").alias("approx_incidents"))
    )


def utc_date(ts_col: str):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def run_late_rows(cleaned: DataFrame, days: int = 30) -> DataFrame:
    """Per run: rows, rows describing events more than ``days`` before landing, unparsed dates."""
    lag = F.datediff(utc_date("landed_at"), F.col("incident_date"))
    return cleaned.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > days).alias("late"),
        F.count_if(F.col("incident_date").isNull()).alias("unparsed"),
    )
