"""Validation, standardisation and de-duplication of feed records.

Every function maps a DataFrame to a DataFrame with native column expressions,
so the whole cleaning chain compiles into one projection. Replacement rules
match whole values, case-sensitively, after stripping and before title-casing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.functions.text import WHITESPACE, strip, title_case
from incidentstar.functions.timeparse import calendar_columns, parse_wall_clock
from incidentstar.operators.joins import BROADCAST_LIMIT_BYTES
from incidentstar.schemas import ID_FIELDS
from incidentstar.session import new_work_dir

JURISDICTION = "Out of Jurisdiction"
JURISDICTION_CODE = "OOJ"
# Gender values the checks expect; anything else is reported, never changed.
EXPECTED_GENDERS = ["Male", "Female", "Unknown"]
# Abbreviated race label in the feed and its full form.
RACE_EXPANSIONS = {"Nat Hawaiian/Oth Pac Islander": "Native Hawaiian/Other Pacific Islander"}
RACE_MISSING = "Not Specified"
GENDER_PLACEHOLDERS = ["-", ""]
BEAT_PLACEHOLDERS = ["-", "99", ""]
LOCATION_PLACEHOLDERS = ["-", ""]

# Size of a broadcast hash.
HASH_BYTES = 16

# 'level' then optional whitespace then digits, anywhere and in any case.
LEVEL_PATTERN = "(?i)level[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]*([0-9]+)"


def _null_str() -> Column:
    return F.lit(None).cast("string")


def ids_to_string(df: DataFrame, columns: list[str] = ID_FIELDS) -> DataFrame:
    """Carry the identifier columns as text, unchanged (no trimming)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).cast("string") for c in present})


def _tmp(name: str) -> str:
    return f"__{name}_stripped"


def location_rule(stripped: Column) -> Column:
    """Placeholders to null, jurisdiction code expanded, anything else title-cased."""
    return (
        F.when(stripped.isin(LOCATION_PLACEHOLDERS), _null_str())
        .when(stripped == JURISDICTION_CODE, F.lit(JURISDICTION))
        .otherwise(title_case(stripped))
    )


def jurisdiction_fix(titled: Column) -> Column:
    """Any spelling of 'out of jurisdiction' becomes the canonical label."""
    return F.when(F.lower(titled) == JURISDICTION.lower(), F.lit(JURISDICTION)).otherwise(titled)


def location_label(col: Column) -> Column:
    """Precinct/sector rule as one expression (for use outside a DataFrame chain)."""
    return jurisdiction_fix(location_rule(strip(col)))


def _clean_location(df: DataFrame, column: str) -> DataFrame:
    # Each step is its own projection so the optimizer keeps the stripped and
    # title-cased values as columns instead of repeating their computation.
    tmp = _tmp(column)
    return (
        df.withColumn(tmp, strip(F.col(column)))
        .withColumn(tmp, location_rule(F.col(tmp)))
        .withColumn(column, jurisdiction_fix(F.col(tmp)))
        .drop(tmp)
    )


def clean_precinct(df: DataFrame, column: str = "precinct") -> DataFrame:
    """Strip; '-' and '' to null; 'OOJ' to 'Out of Jurisdiction'; title-case the rest."""
    return _clean_location(df, column)


def clean_sector(df: DataFrame, column: str = "sector") -> DataFrame:
    """The precinct rule applied to sectors."""
    return _clean_location(df, column)


def beat_rule(stripped: Column) -> Column:
    return F.when(~stripped.isin(BEAT_PLACEHOLDERS), stripped)


def beat_label(col: Column) -> Column:
    return beat_rule(strip(col))


def clean_beat(df: DataFrame, column: str = "beat") -> DataFrame:
    """Strip; '-', '99' and '' become null; case is kept."""
    tmp = _tmp(column)
    return df.withColumn(tmp, strip(F.col(column))).withColumn(column, beat_rule(F.col(tmp))).drop(tmp)


def gender_rule(stripped: Column) -> Column:
    return F.when(stripped.isin(GENDER_PLACEHOLDERS), F.lit("Unknown")).otherwise(stripped)


def gender_label(col: Column) -> Column:
    return gender_rule(strip(col))


def clean_gender(df: DataFrame, column: str = "subject_gender") -> DataFrame:
    """Strip; '-' and '' become 'Unknown'; null stays null; other values kept."""
    tmp = _tmp(column)
    return df.withColumn(tmp, strip(F.col(column))).withColumn(column, gender_rule(F.col(tmp))).drop(tmp)


def race_rule(stripped: Column) -> Column:
    expanded = stripped
    for short, full in RACE_EXPANSIONS.items():
        expanded = F.when(stripped == short, F.lit(full)).otherwise(expanded)
    return F.coalesce(F.nullif(expanded, F.lit("")), F.lit(RACE_MISSING))


def race_label(col: Column) -> Column:
    return race_rule(strip(col))


def clean_race(df: DataFrame, column: str = "subject_race") -> DataFrame:
    """Strip, expand the abbreviated label, fill null and '' with 'Not Specified'."""
    tmp = _tmp(column)
    return df.withColumn(tmp, strip(F.col(column))).withColumn(column, race_rule(F.col(tmp))).drop(tmp)


def extract_force_level(df: DataFrame, column: str = "incident_type") -> DataFrame:
    """Add incident_type_raw (stripped), force_level and force_level_label.

    The level is the number after the first 'level' (any case, optional
    whitespace); no match gives null, never an error.
    """
    digits = "__level_digits"
    return (
        df.withColumn("incident_type_raw", strip(F.col(column)))
        .withColumn(digits, F.regexp_extract(F.col("incident_type_raw"), LEVEL_PATTERN, 1))
        .withColumn("force_level", F.when(F.col(digits) != "", F.col(digits).try_cast("long")))
        .withColumn("force_level_label", F.concat(F.lit("Level "), F.col("force_level").cast("string")))
        .drop(digits)
    )


def parse_dates(df: DataFrame, column: str = "occured_date_time") -> DataFrame:
    """Replace the event text by the six calendar columns (null when unparseable)."""
    ts = "__event_ts"
    return (
        df.withColumn(ts, parse_wall_clock(F.col(column)))
        .withColumns(calendar_columns(F.col(ts)))
        .drop(ts, column)
    )


def standardise(df: DataFrame) -> DataFrame:
    """All row-wise cleaning steps (no checks, no de-duplication).

    The same rules as the single-column functions above, written as three
    projections: stripped values, then the rules, then the final fixes. Few
    projections keep plan analysis cheap, and staging keeps each stripped or
    title-cased value computed once per row.
    """
    df = ids_to_string(df)
    text = ["precinct", "sector", "beat", "subject_gender", "subject_race", "incident_type"]
    others = [c for c in df.columns if c not in text and c != "occured_date_time"]
    s1 = df.select(
        *others,
        "incident_type",
        *[strip(F.col(c)).alias(_tmp(c)) for c in text],
        parse_wall_clock(F.col("occured_date_time")).alias("__event_ts"),
    )
    st = {c: F.col(_tmp(c)) for c in text}
    s2 = s1.select(
        *others,
        "incident_type",
        location_rule(st["precinct"]).alias("precinct"),
        location_rule(st["sector"]).alias("sector"),
        beat_rule(st["beat"]).alias("beat"),
        gender_rule(st["subject_gender"]).alias("subject_gender"),
        race_rule(st["subject_race"]).alias("subject_race"),
        *[e.alias(n) for n, e in calendar_columns(F.col("__event_ts")).items()],
        st["incident_type"].alias("incident_type_raw"),
        F.regexp_extract(st["incident_type"], LEVEL_PATTERN, 1).alias("__level_digits"),
    )
    level = F.when(F.col("__level_digits") != "", F.col("__level_digits").try_cast("long"))
    s3 = s2.select(
        *[c for c in s2.columns if c not in ("precinct", "sector", "__level_digits")],
        jurisdiction_fix(F.col("precinct")).alias("precinct"),
        jurisdiction_fix(F.col("sector")).alias("sector"),
        level.alias("force_level"),
    )
    out = s3.withColumn("force_level_label", F.concat(F.lit("Level "), F.col("force_level").cast("string")))
    order = [c for c in others] + [
        "incident_type", "precinct", "sector", "beat", "subject_gender", "subject_race",
        "incident_date", "incident_time", "incident_year", "incident_month", "day_of_week", "hour_of_day",
        "incident_type_raw", "force_level", "force_level_label",
    ]
    return out.select(*[c for c in order if c in out.columns])


def first_per_key(
    df: DataFrame, keys: list[str], order_col: str = "ingest_seq", count_col: str | None = None
) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key, even if later copies differ.

    Implemented as one hash-partitioned aggregation: ``min`` over a struct that
    leads with the order column picks the first row, and Spark combines on the
    map side, so a key repeated in every partition is reduced before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [F.min(F.struct(F.col(order_col), *[F.col(c) for c in payload])).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_first." + order_col).alias(order_col)]
    cols += [F.col("_first." + c).alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def dedup_keep_first(df: DataFrame, key: str = "uniqueid", partition_cols: list[str] = ("run_no",)) -> DataFrame:
    """Keep the first row per natural key (within each run) by ``ingest_seq``.

    A ``row_number() = 1`` filter, which Spark plans as a partial group limit
    before the shuffle: each map task keeps one row per key, so even a key
    repeated in a third of all rows moves one row per task across the network.
    """
    w = Window.partitionBy(*partition_cols, key).orderBy("ingest_seq")
    return df.withColumn("__first", F.row_number().over(w)).where(F.col("__first") == 1).drop("__first")


def drop_copies(df: DataFrame, key: str = "uniqueid") -> DataFrame:
    """The rows of ``dedup_keep_first`` for many runs at once, of which few are copies.

    A narrow aggregation finds the hashes of run and key that occur more than
    once. Rows with another hash have no copy and stay where they are; only the
    rest is shuffled and compared. With too many copies to broadcast their
    hashes, all rows are compared.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "repeated")
    hashed = F.xxhash64("run_no", key)
    df.groupBy(hashed.alias("__hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash").write.parquet(path)
    repeated = spark.read.schema("__hash bigint").parquet(path)
    size = repeated.count() * HASH_BYTES
    if size > BROADCAST_LIMIT_BYTES:
        return dedup_keep_first(df, key)
    rows, repeated = df.withColumn("__hash", hashed), F.broadcast(repeated)
    compared = dedup_keep_first(rows.join(repeated, "__hash", "left_semi").drop("__hash"), key)
    return rows.join(repeated, "__hash", "left_anti").drop("__hash").unionByName(compared)


def clean_records(feed: DataFrame, ok_runs: list[int] | None = None) -> DataFrame:
    """Cleaned record set the loader receives: first row per (run, key), standardised.

    ``ok_runs`` restricts the feed to runs that passed validation; the filter is
    pushed to the scan. De-duplication runs before standardisation because the
    cleaning is row-wise: the survivors are the same, and only they are cleaned.
    """
    rows = feed if ok_runs is None else feed.where(F.col("run_no").isin(ok_runs))
    return standardise(dedup_keep_first(rows))


def clean_runs(feed: DataFrame, ok_runs: list[int] | None = None) -> DataFrame:
    """``clean_records`` for a feed of many runs, without shuffling the rows that have no copy."""
    return standardise(drop_copies(feed if ok_runs is None else feed.where(F.col("run_no").isin(ok_runs))))
