"""Raw JSON landings of feed records.

A landing keeps records unmodified: JSON Lines with every field written, nulls
as JSON ``null``, text byte-identical, plus ``ingest_seq`` so delivery order
survives the trip. Each landing goes to a fresh folder and a small append-only
log names the newest one, so writing a landing replaces the previous one for
every reader without deleting anything another job might still read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentstar.schemas import RAW_FIELDS, RAW_SCHEMA
from incidentstar.sources.pages import array_length

LANDED_SCHEMA = T.StructType([T.StructField("ingest_seq", T.LongType()), *RAW_SCHEMA.fields])
LANDING_LOG_SCHEMA = T.StructType(
    [T.StructField("landing_no", T.LongType()), T.StructField("path", T.StringType()),
     T.StructField("records", T.LongType())]
)


class Landing:
    """Raw landings below ``root``; ``latest()`` reads the newest one back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_landings"

    def _log(self) -> DataFrame:
        self.spark.createDataFrame([], LANDING_LOG_SCHEMA).coalesce(1).write.mode("ignore").parquet(self.log_path)
        return self.spark.read.schema(LANDING_LOG_SCHEMA).parquet(self.log_path)

    def write(self, records: DataFrame) -> str:
        """Land ``records`` (ingest_seq plus the eleven fields) and make it the newest landing."""
        log = self._log()
        last = log.agg(F.max("landing_no")).collect()[0][0]
        number = 1 if last is None else int(last) + 1
        path = f"{self.root}/landing-{number:06d}-{uuid.uuid4().hex[:12]}"
        cols = [F.col("ingest_seq").cast("long")] + [F.col(c).cast("string") for c in RAW_FIELDS]
        data = records.select(*cols)
        data.write.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
        count = self.spark.read.schema(LANDED_SCHEMA).json(path).count()
        self.spark.createDataFrame([(number, path, count)], LANDING_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.log_path)
        return path

    def latest_path(self) -> str | None:
        rows = self._log().orderBy(F.desc("landing_no")).limit(1).collect()
        return rows[0]["path"] if rows else None

    def latest(self) -> DataFrame:
        """Read the newest landing with the declared all-text schema (no inference)."""
        path = self.latest_path()
        if path is None:
            return self.spark.createDataFrame([], LANDED_SCHEMA)
        return read_landing(self.spark, path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines landing with identifiers kept as text."""
    return spark.read.schema(LANDED_SCHEMA).option("mode", "FAILFAST").json(path)


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files whose root is a JSON array of record objects.

    Each file is one array; rows keep the file order, then the array order, in
    ``ingest_seq``. A file whose root is not an array is rejected, because the
    JSON reader would otherwise accept a lone object as one record.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value").alias("body")
    )
    bad = files.where(array_length("body").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"raw input must be a JSON array of records: {bad[0]['file']}")
    parsed = files.select(
        "file", F.posexplode(F.from_json("body", T.ArrayType(RAW_SCHEMA))).alias("pos", "r")
    )
    # One row per file: numbering files by name needs no more than that.
    ordered = files.select("file").select("file", F.row_number().over(Window.orderBy("file")).alias("file_no"))
    return (
        parsed.join(ordered, "file")
        .select(
            (F.col("file_no") * F.lit(1 << 32) + F.col("pos")).alias("ingest_seq"),
            *[F.col("r." + c).alias(c) for c in RAW_FIELDS],
        )
    )

