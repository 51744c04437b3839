"""The landed feed table and the other input tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentstar.schemas import FEED_SCHEMA

FEED_TABLE = "uof_feed"
FETCH_REQUESTS_TABLE = "fetch_requests"
PAGE_RESPONSES_TABLE = "page_responses"
SOURCE_REFRESHES_TABLE = "source_refreshes"
SOURCE_REPLIES_TABLE = "source_replies"
FILTER_SELECTIONS_TABLE = "filter_selections"
SQL_REQUESTS_TABLE = "sql_requests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema=FEED_SCHEMA) -> DataFrame:
    """Select the declared columns with their declared types; absent columns are null."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed rows with every record field as text (no inference)."""
    return conform(spark.read.parquet(table_path(base_dir, FEED_TABLE)))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
