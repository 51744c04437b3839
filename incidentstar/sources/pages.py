"""Paged feed fetches, rebuilt from the log of every HTTP attempt.

A fetch asks a feed endpoint for pages of ``page_limit`` records at offsets
0, L, 2L, ... At each offset it tries up to three times; an attempt succeeds
when the status is 2xx and the body is a JSON array (an object or cut-off text
is a failure and is retried). Three failures end the fetch as failed at that
offset. Otherwise records accumulate in page order until a page holds fewer
than L records, or until ``max_records`` are held (exactly the first
``max_records`` are kept). Pages logged after the end are ignored.

Every body is parsed once, where it is read, for its length. What follows works
on those lengths: one aggregation per (fetch, offset) and one window per fetch
to find where it ended. Only the bodies of pages that a successful fetch used
are then joined back and exploded. Nothing is walked page by page on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentstar.schemas import RAW_FIELDS, RAW_SCHEMA
from incidentstar.session import new_work_dir

MAX_ATTEMPTS = 3
RECORDS_SCHEMA = T.ArrayType(RAW_SCHEMA)
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


#: What tells one logged body from another; log rows equal in these are copies of one attempt.
BODY_KEY = ["fetch_id", "page_offset", "attempt", "body_hash"]


def array_length(body: str) -> Column:
    """Records of a body that is a JSON array, and nothing else; null for any other text.

    Spark's functions for arrays read on leniently after one has begun. In
    brackets of its own, only a well-formed body is the single element.
    """
    boxed = F.concat(F.lit("["), F.col(body), F.lit("]"))
    strict = (F.json_array_length(boxed) == 1) & F.try_parse_json(boxed).isNotNull()
    return F.when(strict, F.json_array_length(body)).cast("long")


def scan_json_pages(page_responses: DataFrame) -> DataFrame:
    """Per attempt: whether the body is a JSON array, its length, null keys and numeric officer ids."""
    length = array_length("body")
    arr = length.isNotNull()
    records = F.from_json(F.col("body"), RECORDS_SCHEMA)
    raw = F.from_json(F.col("body"), T.ArrayType(T.StringType()))
    numeric = F.aggregate(
        raw,
        F.lit(0).cast("long"),
        lambda acc, e: acc + F.when(
            F.coalesce(F.schema_of_variant(F.try_variant_get(F.try_parse_json(e), "$.officer_id", "variant"))
                       .rlike(NUMERIC_VARIANT), F.lit(False)), 1).otherwise(0),
    )
    null_keys = F.size(F.filter(records, lambda r: r["uniqueid"].isNull())).cast("long")
    facts = page_responses.select(
        "response_id",
        arr.alias("is_array"),
        length.alias("records"),
        F.when(arr, null_keys).alias("null_keys"),
        F.when(arr, numeric).alias("numeric_ids"),
    )
    return facts.dropDuplicates(["response_id"])  # copies of one attempt


def page_attempts(fetch_requests: DataFrame, page_responses: DataFrame) -> DataFrame:
    """One row per (fetch, page number): the attempt it used, its record count and its retries, but no body."""
    req = fetch_requests.select("fetch_id", F.col("page_limit").alias("limit"), "max_records")
    n = F.when(F.col("http_status").between(200, 299), array_length("body"))
    attempts = page_responses.where(F.col("attempt").between(1, MAX_ATTEMPTS)).select(
        "fetch_id", "page_offset", "attempt", F.xxhash64("body").alias("body_hash"), n.alias("n")
    )
    attempts = attempts.join(req, "fetch_id").where(
        (F.col("page_offset") >= 0) & (F.col("page_offset") % F.col("limit") == 0)
    )
    per_page = attempts.groupBy("fetch_id", "page_offset").agg(
        F.first("limit").alias("limit"),
        F.first("max_records").alias("max_records"),
        F.min(F.when(F.col("n").isNotNull(), F.struct("attempt", "body_hash", "n"))).alias("used"),
        F.size(F.collect_set("attempt")).alias("tried"),
    )
    return per_page.select(
        "fetch_id",
        "page_offset",
        (F.col("page_offset") / F.col("limit")).cast("long").alias("page_no"),
        "limit",
        "max_records",
        F.col("used").isNotNull().alias("ok"),
        "used.attempt",
        "used.body_hash",
        "used.n",
        (F.coalesce(F.col("used.attempt"), F.col("tried")) - 1).cast("long").alias("retries"),
    )


def fetch_pages(fetch_requests: DataFrame, page_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pages, outcomes)``: the pages each fetch used, and one outcome row per fetch."""
    stored = new_work_dir(fetch_requests.sparkSession, "page-attempts")
    page_attempts(fetch_requests, page_responses).write.parquet(stored)
    pages = fetch_requests.sparkSession.read.parquet(stored)
    w = Window.partitionBy("fetch_id").orderBy("page_no")
    before = F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pages = pages.withColumns({"before": before, "expected": F.row_number().over(w) - 1})
    capped = F.col("max_records").isNotNull() & (F.col("before") + F.col("n") >= F.col("max_records"))
    short = F.col("n") < F.col("limit")
    # The first page that ends the fetch: a gap (missing offset), a failure, or a last page.
    gap = F.col("page_no") != F.col("expected")
    end_page = F.when(gap, F.col("expected")).when(~F.col("ok"), F.col("page_no")).when(short | capped, F.col("page_no"))
    end_kind = F.when(gap | ~F.col("ok"), F.lit(0)).when(short | capped, F.lit(1))
    marks = pages.select("fetch_id", end_page.alias("end_page"), end_kind.alias("end_ok"),
                         F.col("page_no"), F.col("expected"))
    firsts = marks.where(F.col("end_page").isNotNull()).groupBy("fetch_id").agg(
        F.min(F.struct("end_page", "end_ok")).alias("e"), F.max("page_no").alias("last_page")
    )
    tails = marks.groupBy("fetch_id").agg(F.max("page_no").alias("last_page"))
    req = fetch_requests.select("fetch_id", "max_records", F.col("page_limit").alias("limit"))
    ends = (
        req.join(tails, "fetch_id", "left")
        .join(firsts.select("fetch_id", "e"), "fetch_id", "left")
        .select(
            "fetch_id",
            "max_records",
            "limit",
            # No ending page logged: the fetch failed at the first offset it could not read.
            F.coalesce(F.col("e.end_page"), F.coalesce(F.col("last_page") + 1, F.lit(0))).alias("end_page"),
            F.coalesce(F.col("e.end_ok"), F.lit(0)).alias("end_ok"),
        )
    )
    used = pages.join(ends.select("fetch_id", "end_page", "end_ok"), "fetch_id").where(
        F.col("page_no") <= F.col("end_page")
    )
    stats = used.groupBy("fetch_id").agg(
        F.sum("retries").alias("retries"),
        F.count_if(F.col("ok")).alias("ok_pages"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("held"),
    )
    outcomes = ends.join(stats, "fetch_id", "left").select(
        "fetch_id",
        F.when(F.col("end_ok") == 1, "success").otherwise("failed").alias("status"),
        F.when(
            F.col("end_ok") == 1,
            F.least(F.coalesce("held", F.lit(0)), F.coalesce("max_records", F.coalesce("held", F.lit(0)))),
        ).otherwise(0).cast("long").alias("records"),
        F.when(F.col("end_ok") == 1, F.col("end_page") + 1).otherwise(F.col("end_page")).cast("long").alias("pages"),
        F.when(F.col("end_ok") == 0, F.col("end_page") * F.col("limit")).cast("long").alias("failed_offset"),
        F.coalesce("retries", F.lit(0)).cast("long").alias("retries"),
    )
    good = used.where(F.col("end_ok") == 1).select(*BODY_KEY, "before", "max_records")
    return good, outcomes


def raw_records(pages: DataFrame, page_responses: DataFrame) -> DataFrame:
    """The records that each successful fetch kept, as delivered: ``fetch_id``, 0-based ``seq`` and the JSON text."""
    bodies = page_responses.withColumn("body_hash", F.xxhash64("body")).select(*BODY_KEY, "body")
    used = bodies.join(pages, BODY_KEY).dropDuplicates(BODY_KEY)
    rec = used.select(
        "fetch_id", "before", "max_records",
        F.posexplode(F.from_json("body", T.ArrayType(T.StringType()))).alias("pos", "record"),
    )
    rec = rec.withColumn("seq", (F.col("before") + F.col("pos")).cast("long"))
    rec = rec.where(F.col("max_records").isNull() | (F.col("seq") < F.col("max_records")))
    return rec.select("fetch_id", "seq", "record")


def parse_records(landed: DataFrame) -> DataFrame:
    """The eleven fields of landed raw records, as text."""
    parsed = landed.select("fetch_id", "seq", F.from_json("record", RAW_SCHEMA).alias("r"))
    return parsed.select("fetch_id", "seq", *[F.col("r." + c).alias(c) for c in RAW_FIELDS])


def failed_fetches(outcomes: DataFrame) -> DataFrame:
    """A message for each fetch that failed, with the offset where no attempt gave records."""
    return outcomes.where("status = 'failed'").select(
        "fetch_id", "failed_offset",
        F.format_string("fetch %s stopped: no usable page at offset %s", "fetch_id", "failed_offset").alias("message"),
    )


def fetch_outcomes(fetch_requests: DataFrame, page_responses: DataFrame) -> DataFrame:
    return fetch_pages(fetch_requests, page_responses)[1]


def fetch_retry_summary(fetch_requests: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Per endpoint: fetches, failed fetches, records kept and retries."""
    out = fetch_outcomes(fetch_requests, page_responses).join(
        fetch_requests.select("fetch_id", "endpoint"), "fetch_id"
    )
    return out.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum("records").cast("long").alias("records"),
        F.sum("retries").cast("long").alias("retries"),
    )
