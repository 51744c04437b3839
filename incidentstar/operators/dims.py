"""Label dimensions with stable surrogate keys (get-or-create).

All five dimensions are handled as one long table ``(dim, dim_key, name,
force_level)``: a cleaned record contributes one candidate label per dimension,
and a single aggregation finds each label's first appearance. Keys count from 1
per dimension in order of first appearance (run, then feed position); existing
keys and attributes never change and nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text stored for a missing type, incident number, officer or subject.
MISSING_TEXT = "None"


@dataclass(frozen=True)
class Dimension:
    table: str  # stored table name
    key: str  # surrogate key column
    name: str  # label column
    fact_key: str  # key column in the fact
    view_name: str  # label column in the reporting view


DIMENSIONS = [
    Dimension("incident_types", "type_id", "type_name", "type_id", "type_name"),
    Dimension("precincts", "precinct_id", "precinct_name", "precinct_id", "precinct_name"),
    Dimension("sectors", "sector_id", "sector_name", "sector_id", "sector_name"),
    Dimension("races", "race_id", "race_name", "race_id", "race_name"),
    Dimension("genders", "gender_id", "gender_name", "gender_id", "gender_name"),
]
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}

DIMENSIONS_SCHEMA = T.StructType(
    [
        T.StructField("dim", T.StringType(), False),
        T.StructField("dim_key", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("force_level", T.LongType()),
    ]
)

# Feed positions whose new labels are numbered together.
POSITIONS_PER_BUCKET = 1_000_000


def label_expressions(missing_text: str = MISSING_TEXT) -> dict[str, Column]:
    """Label of each dimension taken from a cleaned record."""
    return {
        "incident_types": F.coalesce(F.col("incident_type_raw"), F.lit(missing_text)),
        "precincts": F.col("precinct"),
        "sectors": F.col("sector"),
        "races": F.col("subject_race"),
        "genders": F.col("subject_gender"),
    }


def label_candidates(records: DataFrame, missing_text: str = MISSING_TEXT) -> DataFrame:
    """First appearance of every non-null label: ``(dim, name, first_run, first_seq, force_level)``.

    One row per record and dimension is reduced to the first position of each
    label in each run. This aggregation keeps numbers only, so it hashes labels
    and never sorts rows; a dominant label costs one row per partition and run
    before the shuffle.
    """
    labels = label_expressions(missing_text)
    level = F.coalesce(F.col("force_level"), F.lit(0)).cast("long")
    pairs = []
    for table, expr in labels.items():
        lvl = level if table == "incident_types" else F.lit(None).cast("long")
        pairs.append(F.struct(F.lit(table).alias("dim"), expr.alias("name"), lvl.alias("force_level")))
    exploded = records.select(
        F.col("run_no"), F.col("ingest_seq"), F.explode(F.array(*pairs)).alias("c")
    ).where(F.col("c.name").isNotNull())
    by_run = exploded.groupBy("run_no", "c.dim", "c.name", "c.force_level").agg(F.min("ingest_seq").alias("ingest_seq"))
    first = by_run.groupBy("dim", "name").agg(F.min(F.struct("run_no", "ingest_seq", "force_level")).alias("f"))
    return first.select(
        "dim",
        "name",
        F.col("f.run_no").alias("first_run"),
        F.col("f.ingest_seq").alias("first_seq"),
        F.col("f.force_level").alias("force_level"),
    )


def extend_dimensions(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Add unseen labels after the existing keys; returns the full long dimension table.

    New labels are numbered in order of first appearance. They are counted by
    dimension and bucket of feed positions; the counts of earlier buckets give
    each bucket its first number, so that no task orders a whole dimension.
    """
    spark = candidates.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], DIMENSIONS_SCHEMA)
    new = candidates.join(existing.select("dim", "name"), ["dim", "name"], "left_anti")
    new = new.withColumn("_bucket", F.floor(F.col("first_seq") / POSITIONS_PER_BUCKET))
    bucket = ["dim", "first_run", "_bucket"]
    earlier = Window.partitionBy("dim").orderBy("first_run", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = new.groupBy(*bucket).agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    bases = existing.groupBy("dim").agg(F.max("dim_key").alias("_base"))
    offsets = offsets.join(bases, "dim", "left").select(*bucket, (F.col("_before") + F.coalesce("_base", F.lit(0))).alias("_before"))
    joined = new.alias("n").join(offsets.alias("o"), [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in bucket])
    own = Window.partitionBy(*(f"n.{c}" for c in bucket)).orderBy("first_seq", "name")
    numbered = joined.withColumn("dim_key", F.col("_before") + F.row_number().over(own))
    return existing.unionByName(numbered.select("n.dim", "dim_key", "name", "force_level"))


def dimension_table(dims: DataFrame, table: str) -> DataFrame:
    """One dimension in its declared shape, e.g. ``incident_types(type_id, type_name, force_level)``."""
    d = DIMENSION_BY_TABLE[table]
    cols = [F.col("dim_key").alias(d.key), F.col("name").alias(d.name)]
    if table == "incident_types":
        cols.append(F.col("force_level"))
    return dims.where(F.col("dim") == table).select(*cols)
