"""Keep one star current from many sources, and find what a source no longer delivers.

Each refresh reads its source from the first page, lands the raw records, and
loads them like a run of the feed, with an audit row of its own. A source whose
page fails three times, or that delivers a record without a key, changes nothing.

Layout below the store root, beside the star::

    raw/run_no=<n>/    the records of each refresh as delivered, as JSON
    refreshes/         number, source and outcome of each refresh
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentstar.plans.backfill import publish_each
from incidentstar.plans.refresh import missing_key_message
from incidentstar.plans.store import StarStore
from incidentstar.plans.view import incident_view
from incidentstar.schemas import FEED_SCHEMA, RAW_FIELDS

REFRESH_SCHEMA = "run_no int, refresh_id bigint, endpoint string, started_at timestamp, failed_offset bigint, error string"


def refresh_from_sources(spark: SparkSession, refreshes: DataFrame, pages: DataFrame, store: StarStore) -> DataFrame:
    """Load the pages read by each refresh into ``store``, in order of started_at and refresh_id.

    ``refreshes`` has refresh_id, started_at, endpoint and page_limit; ``pages``
    is what the paged reader brought for them, up to the end of each source.
    Returns the audit row of every refresh with its refresh_id and failed_offset.
    """
    records = pages.where("ingest_seq IS NOT NULL")
    outcome = pages.groupBy("refresh_id").agg(
        F.first(F.col("failed_page") * F.col("page_limit")).alias("failed_offset"),
        F.count_if(F.col("ingest_seq").isNotNull() & F.col("uniqueid").isNull()).alias("nulls"),
    )
    # One row for each refresh, as in the audit log.
    known = refreshes.join(outcome, "refresh_id", "left").select("started_at", "refresh_id", "endpoint", "failed_offset", "nulls").collect()
    rows = []
    for run_no, r in enumerate(sorted(known, key=lambda r: (r["started_at"], r["refresh_id"])), 1):
        error = None
        if r["failed_offset"] is not None:
            error = f"no usable page at offset {r['failed_offset']}"
        elif r["nulls"]:
            error = missing_key_message(r["nulls"])
        rows.append((run_no, r["refresh_id"], r["endpoint"], r["started_at"], r["failed_offset"], error))
    spark.createDataFrame(rows, REFRESH_SCHEMA).coalesce(1).write.parquet(f"{store.root}/refreshes")
    order = spark.read.schema(REFRESH_SCHEMA).parquet(f"{store.root}/refreshes")

    landed = records.join(F.broadcast(order.select("refresh_id", "run_no")), "refresh_id")  # a row for each refresh
    landed.select("run_no", "ingest_seq", *RAW_FIELDS).write.partitionBy("run_no").option("ignoreNullFields", "false").json(f"{store.root}/raw")
    publish_each(spark, landed_records(spark, store), store, [(r[0], r[3], r[5]) for r in rows])
    audit = store.update_log().join(order, F.col("log_id") == F.col("run_no"))
    return audit.select("log_id", "refresh_id", "run_timestamp", "records_fetched", "records_new", "records_updated", "failed_offset", "errors", "status")


def landed_records(spark: SparkSession, store: StarStore) -> DataFrame:
    """The raw records of all refreshes, read back as a feed whose runs are the refreshes."""
    order = spark.read.schema(REFRESH_SCHEMA).parquet(f"{store.root}/refreshes")
    schema = ", ".join(["run_no int", "ingest_seq bigint", *(f"{c} string" for c in RAW_FIELDS)])
    raw = spark.read.schema(schema).json(f"{store.root}/raw")
    stamped = raw.join(F.broadcast(order.select("run_no", F.col("started_at").alias("landed_at"))), "run_no")
    return stamped.select(*FEED_SCHEMA.fieldNames())


def vanished_records(spark: SparkSession, store: StarStore) -> DataFrame:
    """Records of the star that the last successful refresh of their source did not deliver.

    A record's source is the one that delivered it last. Refreshes never delete,
    so reports still count these records. A failed refresh makes nothing vanish,
    and one that finds its source empty makes all of its records vanish.
    """
    order = spark.read.schema(REFRESH_SCHEMA).parquet(f"{store.root}/refreshes").where("error IS NULL")
    newest = order.groupBy("endpoint").agg(F.max("run_no").alias("newest_run"))
    last_seen = landed_records(spark, store).select("uniqueid", "run_no").join(F.broadcast(order.select("run_no")), "run_no").groupBy("uniqueid").agg(F.max("run_no").alias("run_no"))
    gone = last_seen.join(F.broadcast(order.join(newest, "endpoint")), "run_no").where("run_no < newest_run")
    head = store.head()
    view = incident_view(store.fact(head), store.dimensions(head), head.dim_bytes if head else {}, only=["precinct_name"])
    gone = gone.select("uniqueid", "endpoint", F.col("refresh_id").alias("last_refresh_id"), F.col("started_at").alias("last_seen"))
    return gone.join(view.select("uniqueid", "incident_num", "type_name", "force_level", "incident_date", "precinct_name"), "uniqueid")
