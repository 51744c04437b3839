"""Parallel reader of paged REST feeds, as a Spark Python data source.

A feed serves records by ``$limit`` and ``$offset``; its total is unknown up
front. Partition ``i`` of ``P`` reads pages ``i, i + P, i + 2P, ...`` on an
executor, so ``P`` requests are in flight at once instead of one. A page is asked
for up to ``attempts`` times, with waits of ``backoff * 2**(k-1)`` seconds between.
Network errors, HTTP errors, transfers that are cut short, bodies that are not
JSON and JSON that is not an array all count as failures.

A feed ends at its first page that is short or that every attempt fails to get.
Requests past that page are speculative, and what they bring doesn't matter. So
a partition reports a failed page as rows and never fails itself; whether the
feed as a whole failed is known when all partitions are read.

Each attempt is a row of the result, beside the records: the reader's own log.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from incidentstar.schemas import RAW_FIELDS
from incidentstar.session import new_work_dir

SOURCE_NAME = "paged_feed"
#: An attempt has the first columns, a record page_no, ingest_seq (offset and place in the page) and the feed's fields.
SCHEMA = "page_no bigint, attempt int, ok boolean, records bigint, wait_seconds double, ends boolean, error string, ingest_seq bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
ATTEMPTS, BACKOFF_SECONDS, TIMEOUT_SECONDS = 3, 2, 30


class Number(str):
    """A JSON number, spelled as it was delivered."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_page(body: str) -> list:
    """The records of a page; numbers keep their spelling."""
    page = json.loads(body, parse_float=Number, parse_int=Number, parse_constant=_refuse)
    if not isinstance(page, list):
        raise ValueError("the body holds no JSON array")
    return page


def _json(value) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def field_text(value) -> str | None:
    """A field of a record as text: strings as they are, anything else as its JSON."""
    return value if value is None or isinstance(value, str) else _json(value)


def read_pages(pages: Iterable[int], limit: int, ask: Callable[[int, int], str], attempts: int = ATTEMPTS,
               backoff: float = BACKOFF_SECONDS, wait: Callable[[float], None] = time.sleep) -> Iterator[tuple]:
    """Read ``pages`` up to the first that ends the feed: rows by ``SCHEMA``.

    ``ask`` takes an offset and the number of the attempt and returns the body, or
    raises. ``wait`` is called with the seconds due before a page is asked for again.
    """
    no_record = (None,) * (1 + len(RAW_FIELDS))
    for page_no in pages:
        offset = page_no * limit
        for attempt in range(1, attempts + 1):
            try:
                found, error = parse_page(ask(offset, attempt)), None
                break
            except (OSError, ValueError, http.client.HTTPException) as exc:
                found, error = None, str(exc)
            last = attempt == attempts
            due = None if last else float(backoff * 2 ** (attempt - 1))
            yield (page_no, attempt, False, None, due, last, error, *no_record)
            if due:
                wait(due)
        if found is None:
            return
        short = len(found) < limit
        yield (page_no, attempt, True, len(found), None, short, None, *no_record)
        for place, record in enumerate(found):
            record = record if isinstance(record, dict) else {}
            yield (page_no, None, None, None, None, None, None, offset + place, *(field_text(record.get(c)) for c in RAW_FIELDS))
        if short:
            return


def up_to_the_end(rows: DataFrame, source: str | None = None) -> DataFrame:
    """``rows`` of the reader without those past the page that ended their feed.

    ``source`` names the column that tells several feeds apart. Adds
    ``failed_page``: the page that ended the feed as no attempt got it, else null.
    """
    feed = F.lit(0) if source is None else F.col(source)
    ends = rows.where("ends").groupBy(feed.alias("_feed")).agg(F.min(F.struct("page_no", F.when(~F.col("ok"), F.col("page_no")).alias("failed"))).alias("_end"))
    kept = rows.withColumn("_feed", feed).join(ends, "_feed", "left").where("_end IS NULL OR page_no <= _end.page_no")
    return kept.withColumn("failed_page", F.col("_end.failed")).drop("_feed", "_end")


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.limit = int(options.get("page_size", 1000))
        if self.limit <= 0:
            raise ValueError("page_size must be positive")
        cap = options.get("max_records")
        self.cap = None if cap in (None, "", "None") else int(cap)
        self.parts = int(options.get("partitions", 8))
        self.attempts = int(options.get("attempts", ATTEMPTS))
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        self.backoff = float(options.get("backoff", BACKOFF_SECONDS))
        self.order = options.get("order")

    def partitions(self):
        return [InputPartition(i) for i in range(self.parts)]

    def _address(self, offset: int) -> str:
        if "{offset}" in self.url:
            return self.url.replace("{offset}", str(offset))
        params = {"$limit": self.limit, "$offset": offset}
        if self.order:
            params["$order"] = self.order
        return self.url + ("&" if "?" in self.url else "?") + urllib.parse.urlencode(params)

    def _get(self, url: str) -> str:
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")

    def _pages(self, first: int) -> Iterator[int]:
        page_no = first
        while self.cap is None or page_no == 0 or page_no * self.limit < self.cap:
            yield page_no
            page_no += self.parts

    def read(self, partition):
        return read_pages(self._pages(partition.value), self.limit, lambda offset, _: self._get(self._address(offset)), self.attempts, self.backoff)


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(dict(self.options))


def read_feed_pages(spark: SparkSession, url: str, page_size: int = 1000, max_records: int | None = None,
                    partitions: int = 8, **options) -> DataFrame:
    """Attempts and records of a feed up to its end, by the reader's ``SCHEMA`` and ``failed_page``.

    The feed is read when this is called, each page once, into a fresh folder
    below the session's work folder; the result reads that folder.
    """
    spark.dataSource.register(PagedFeedSource)
    reader = spark.read.format(SOURCE_NAME).options(url=url, page_size=page_size, partitions=partitions, **options)
    if max_records is not None:
        reader = reader.option("max_records", max_records)
    stored = new_work_dir(spark, "pages")
    reader.load().write.parquet(stored)
    return up_to_the_end(spark.read.parquet(stored))


def fetch_feed(spark: SparkSession, url: str, page_size: int = 1000, max_records: int | None = None,
               partitions: int = 8, **options) -> DataFrame:
    """Records of the feed in delivery order: ``ingest_seq`` plus the eleven fields as text.

    An empty feed gives no rows. A page that every attempt fails to get raises,
    unless the feed has ended before it.
    """
    rows = read_feed_pages(spark, url, page_size, max_records, partitions, **options)
    failed = rows.where("page_no = failed_page AND ends").select("page_no", "attempt", "error").first()
    if failed:
        raise RuntimeError(f"no usable page at offset {failed['page_no'] * page_size} after {failed['attempt']} attempts: {failed['error']}")
    kept = rows.where("ingest_seq IS NOT NULL")
    if max_records is not None:
        kept = kept.where(F.col("ingest_seq") < max_records)
    return kept.select("ingest_seq", *RAW_FIELDS)
