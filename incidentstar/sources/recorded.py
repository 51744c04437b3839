"""Read sources whose answers are recorded, with the same reader as live ones.

A recorded source has a reply for each request that a refresh could make: by
refresh, offset and number of the attempt. It stands in for the network, so that
a refresh can be rehearsed or examined later; pages, retries, waits and the end of
the feed are those of the live reader.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentstar.session import new_work_dir
from incidentstar.sources.paged_source import SCHEMA, TIMEOUT_SECONDS, read_pages, up_to_the_end

#: Pages that one task reads in a row, as a partition of the live reader does.
PAGES_PER_TASK = 64


class RecordedSource:
    """Answers the requests of one reader from recorded replies; of several to one request the lowest ``reply_id``."""

    def __init__(self, replies: list[dict]):
        self.replies = {}
        for r in sorted((r for r in replies if r["reply_id"] is not None), key=lambda r: r["reply_id"]):
            self.replies.setdefault((r["page_offset"], r["attempt"]), r)

    def ask(self, offset: int, attempt: int) -> str:
        reply = self.replies.get((offset, attempt))
        if reply is None or reply["answer_ms"] is None or reply["answer_ms"] > 1000 * TIMEOUT_SECONDS:
            raise TimeoutError("no answer in time")
        if reply["error"] is not None:
            raise OSError(reply["error"])
        if reply["http_status"] is None or not 200 <= reply["http_status"] < 300:
            raise OSError(f"HTTP status {reply['http_status']}")
        if reply["body"] is None:
            raise ValueError("no body")
        return reply["body"]


def read_recorded(refreshes: DataFrame, replies: DataFrame) -> DataFrame:
    """Attempts and records of each refresh up to the end of its source, stored below the work folder.

    ``refreshes`` has refresh_id and page_limit, ``replies`` the recorded answers.
    Returns refresh_id, page_limit, the columns of the paged reader and
    ``failed_page``. As with a live source, blocks of pages are read at once and
    what lies past the end is dropped. A page without replies is asked for and fails.
    """
    own = refreshes.select("refresh_id", "page_limit")
    last = replies.groupBy("refresh_id").agg(F.max("page_offset").alias("last"))
    pages = own.join(last, "refresh_id", "left").select(
        "refresh_id", "page_limit", F.explode(F.sequence(F.lit(0), F.floor(F.coalesce("last", F.lit(0)) / F.col("page_limit")) + 1)).alias("page_no")
    )
    asked = pages.withColumn("page_offset", F.col("page_no") * F.col("page_limit")).join(replies, ["refresh_id", "page_offset"], "left")
    names = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
    target = pa.schema([("refresh_id", pa.int64()), ("page_limit", pa.int64()), *((c.split(" ")[0], kinds[c.split(" ")[1]]) for c in SCHEMA.split(", "))])

    def read(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        refresh, limit = rows[0]["refresh_id"], rows[0]["page_limit"]
        found = list(read_pages(sorted({r["page_no"] for r in rows}), limit, RecordedSource(rows).ask, wait=lambda seconds: None))
        columns = zip(*found, strict=True)
        return pa.Table.from_arrays([pa.array([refresh] * len(found), pa.int64()), pa.array([limit] * len(found), pa.int64()), *(pa.array(c, target.field(n).type) for n, c in zip(names, columns, strict=True))], schema=target)

    stored = new_work_dir(refreshes.sparkSession, "recorded")
    blocks = asked.groupBy("refresh_id", F.floor(F.col("page_no") / PAGES_PER_TASK).alias("block"))
    blocks.applyInArrow(read, f"refresh_id bigint, page_limit bigint, {SCHEMA}").write.parquet(stored)
    return up_to_the_end(refreshes.sparkSession.read.parquet(stored), "refresh_id")


def request_log(refreshes: DataFrame, rows: DataFrame) -> DataFrame:
    """Each request that counted: whether it succeeded, its records and the wait due after it."""
    log = rows.where("attempt IS NOT NULL").join(refreshes.select("refresh_id", "endpoint"), "refresh_id")
    return log.select("refresh_id", "endpoint", (F.col("page_no") * F.col("page_limit")).alias("page_offset"), "attempt", "ok", "records", F.col("wait_seconds").cast("long").alias("wait_seconds"))
