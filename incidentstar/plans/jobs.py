"""Jobs over a folder of input tables, one per report or check.

Each job takes a Spark session and the folder holding the input tables
(``uof_feed``, ``fetch_requests``, ``page_responses``, ``filter_selections``,
``sql_requests``; one Parquet file each) and returns a DataFrame. Jobs that
need the star build it below the session's shared work folder
(``spark.checkpoint.dir``): once per session and input folder for the reports,
fresh for the jobs whose purpose is the refresh itself.
"""

from __future__ import annotations

import logging
import threading
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentstar.operators import clean as C
from incidentstar.operators import quality as Q
from incidentstar.operators.constraints import check_constraints as constraint_counts
from incidentstar.operators.dims import DIMENSIONS_SCHEMA
from incidentstar.operators.facts import resolve_foreign_keys as resolve_keys
from incidentstar.operators.quality import NullKeyError
from incidentstar.plans import filters as FL
from incidentstar.plans import history as H
from incidentstar.plans import reports as R
from incidentstar.plans import selections as SEL
from incidentstar.plans.backfill import backfill
from incidentstar.plans.refresh import load_feed_batch, refresh_runs
from incidentstar.plans.source_refresh import refresh_from_sources
from incidentstar.plans.source_refresh import vanished_records as gone_from_sources
from incidentstar.plans.store import STAR_TABLES, StarStore
from incidentstar.plans.view import incident_view as build_view
from incidentstar.schemas import CALENDAR_FIELDS
from incidentstar.sources import pages as P
from incidentstar.plans import sql as SQ
from incidentstar.session import new_work_dir
from incidentstar.sources import feed as S
from incidentstar.sources.csv_files import read_csv_text, write_csv
from incidentstar.sources.landing import Landing
from incidentstar.sources.recorded import read_recorded, request_log

CLEAN_ALL_FIELDS = [
    "run_no", "uniqueid", "incident_num", "incident_type", "precinct", "sector", "beat", "officer_id",
    "subject_id", "subject_race", "subject_gender", "incident_date", "incident_time", "incident_year",
    "incident_month", "day_of_week", "hour_of_day", "incident_type_raw", "force_level", "force_level_label",
]

log = logging.getLogger(__name__)
_lock = threading.Lock()
_stars: dict[tuple, str] = {}


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return S.read_feed(spark, tables)


def feed_key(spark: SparkSession, tables: str) -> tuple:
    """Names this session and the feed's files with their times and sizes, so that a changed feed gets a new star."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(S.table_path(tables, S.FEED_TABLE))
    found = files.agg(F.count(F.lit(1)), F.max("modificationTime"), F.sum("length")).first()
    return (spark.sparkContext.applicationId, tables, *found)


def star(spark: SparkSession, tables: str) -> StarStore:
    """The star after every landed run, built once per session and state of the feed."""
    key = feed_key(spark, tables)
    with _lock:
        root = _stars.get(key)
        if root is None:
            root = new_work_dir(spark, "star")
            backfill(spark, feed(spark, tables), StarStore(spark, root))
            _stars[key] = root
    return StarStore(spark, root)


def view(spark: SparkSession, tables: str) -> DataFrame:
    store = star(spark, tables)
    head = store.head()
    return build_view(store.fact(head), store.dimensions(head), head.dim_bytes if head else {})


def default_rows(spark: SparkSession, tables: str) -> DataFrame:
    v = view(spark, tables)
    return FL.filter_view(v, FL.options_present(v))


# -- row-wise cleaning ------------------------------------------------------

def ids_to_string(spark, tables):
    """Identifier columns as delivered: text, untrimmed, leading zeros kept."""
    return C.ids_to_string(feed(spark, tables)).select("ingest_seq", "uniqueid", "incident_num", "officer_id", "subject_id")


def parse_dates(spark, tables):
    """Calendar columns parsed from the wall-clock event text."""
    return C.parse_dates(feed(spark, tables)).select("ingest_seq", *CALENDAR_FIELDS)


def clean_precinct(spark, tables):
    return C.clean_precinct(feed(spark, tables)).select("ingest_seq", "precinct")


def clean_sector(spark, tables):
    return C.clean_sector(feed(spark, tables)).select("ingest_seq", "sector")


def clean_beat(spark, tables):
    return C.clean_beat(feed(spark, tables)).select("ingest_seq", "beat")


def clean_gender(spark, tables):
    return C.clean_gender(feed(spark, tables)).select("ingest_seq", "subject_gender")


def clean_race(spark, tables):
    return C.clean_race(feed(spark, tables)).select("ingest_seq", "subject_race")


def extract_force_level(spark, tables):
    return C.extract_force_level(feed(spark, tables)).select(
        "ingest_seq", "incident_type_raw", "force_level", "force_level_label"
    )


# -- checks -----------------------------------------------------------------

def check_null_keys(spark, tables):
    """Null natural keys per run; a run passes when it has none."""
    return Q.check_null_keys(feed(spark, tables))


def check_duplicate_keys(spark, tables):
    return Q.check_duplicate_keys(feed(spark, tables))


def check_unexpected_values(spark, tables):
    return Q.check_unexpected_values(feed(spark, tables))


def quality_report(spark, tables):
    return Q.quality_report(feed(spark, tables))


def dedup_keep_first(spark, tables):
    """First row per key within each run that passes validation, with the copies removed."""
    f = feed(spark, tables)
    ok = [r for r, n in Q.run_status(f) if n == 0]
    kept = C.first_per_key(f.where(F.col("run_no").isin(ok)).select("run_no", "uniqueid", "ingest_seq"),
                           ["run_no", "uniqueid"], count_col="n")
    return kept.select("run_no", "uniqueid", "ingest_seq", (F.col("n") - 1).alias("removed"))


def _cleaned(spark, tables):
    f = feed(spark, tables)
    ok = [r for r, n in Q.run_status(f) if n == 0]
    return f.where(F.col("run_no").isin(ok))


def clean_all(spark, tables):
    """The cleaned record set the loader receives, per run (failed runs yield nothing).

    The records are stored as they are cleaned, and duplicate keys and unexpected
    genders are logged as warnings.
    """
    stored, warnings = new_work_dir(spark, "cleaned"), Q.LoadWarnings("all runs")
    delivered = _cleaned(spark, tables)
    warnings.delivered(delivered).select("run_no").write.format("noop").mode("overwrite").save()
    cleaned = warnings.cleaned(C.clean_runs(delivered))
    cleaned.select(*CLEAN_ALL_FIELDS).write.parquet(stored)
    warnings.report()
    return spark.read.parquet(stored)


def run_late_rows(spark, tables):
    f = feed(spark, tables)
    ok = [r for r, n in Q.run_status(f) if n == 0]
    return R.run_late_rows(C.clean_runs(f, ok))


# -- the star ---------------------------------------------------------------

def star_fact_final(spark, tables):
    """The fact table after every landed run."""
    return star(spark, tables).fact()


def star_dimensions(spark, tables):
    """The five label dimensions in long form: (dim, dim_key, name, force_level)."""
    return star(spark, tables).dimensions()


def record_versions(spark, tables):
    """Every state each record had in the star, and from which run to which."""
    return H.record_versions(C.clean_runs(_cleaned(spark, tables)))


def watermark_load_gap(spark, tables):
    """Records that loading only what is later than the last event time would miss, by run."""
    return H.watermark_gap(C.dedup_keep_first(_cleaned(spark, tables).select("run_no", "uniqueid", "ingest_seq", "occured_date_time")))


def hidden_duplicates(spark, tables):
    """Officer-subject pairings stored under several keys."""
    return H.hidden_duplicates(star(spark, tables).fact())


def resolve_foreign_keys(spark, tables):
    """Cleaned records with their five labels swapped for the final dimension keys."""
    store = star(spark, tables)
    head = store.head()
    cleaned = C.clean_runs(_cleaned(spark, tables))
    out = resolve_keys(cleaned, store.dimensions(head), head.dim_bytes if head else None)
    return out.select("run_no", "uniqueid", "type_id", "precinct_id", "sector_id", "race_id", "gender_id",
                      F.coalesce("stored_level", F.lit(0)).cast("long").alias("stored_level"))


def check_constraints(spark, tables):
    store = star(spark, tables)
    head = store.head()
    return constraint_counts(store.fact(head), store.dimensions(head))


def scan_table(spark, tables):
    """Row counts of the seven star tables read back through their views."""
    store = star(spark, tables)
    views = store.register_views()
    counts = [(name, views[name].count()) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def batch_refresh_runs(spark, tables):
    """Apply every landed run in order to a fresh star; the audit row of each run.

    All runs are pending, so they are absorbed as a backlog; each has its own
    checkpoint, version and audit row.
    """
    store = StarStore(spark, new_work_dir(spark, "refresh"))
    return refresh_runs(spark, feed(spark, tables), store, mode="backlog")


def audit_history(spark, tables):
    return R.audit_history(star(spark, tables).update_log())


def audit_last_refresh(spark, tables):
    return R.audit_last_refresh(star(spark, tables).update_log())


def refresh_restart_resume(spark, tables, stop_after: int = 20):
    """Stop after committing run ``stop_after``, leave a half-written run behind, restart.

    Both legs absorb their pending runs as a backlog (one pass each); the audit
    rows are those of an uninterrupted run-by-run refresh.
    """
    f = feed(spark, tables)
    store = StarStore(spark, new_work_dir(spark, "restart"))
    refresh_runs(spark, f, store, stop_after=stop_after, mode="backlog")
    # A run interrupted mid-write: its version folder exists but was never committed.
    head = store.head()
    if head is not None:
        store.write_recent(store.fact(head), store.new_load(head.version + 1))
    log = refresh_runs(spark, f, store, mode="backlog")
    return log.select("log_id", "run_timestamp", "records_fetched", "records_new", "records_updated", "status")


def daily_refresh_cost(spark, tables):
    """Apply the newest run to a stored star of all earlier ones, and time it from reading its rows to its publication."""
    f = feed(spark, tables)
    last = f.agg(F.max("run_no")).first()[0]
    schema = "run_no int, fact_rows_before bigint, records_fetched bigint, records_new bigint, records_updated bigint, fact_rows_after bigint, status string, seconds double"
    if last is None:
        return spark.createDataFrame([], schema)
    store = backfill(spark, f.where(F.col("run_no") < last), StarStore(spark, new_work_dir(spark, "daily")))
    head = store.head()
    before, start = head.fact_rows if head else 0, time.perf_counter()
    refresh_runs(spark, f.where(F.col("run_no") == last), store)
    seconds = time.perf_counter() - start
    run, head = store.commit_rows()[-1], store.head()
    row = (last, before, run["records_fetched"], run["records_new"], run["records_updated"], head.fact_rows if head else 0, run["status"], seconds)
    return spark.createDataFrame([row], schema)


def load_feed_file(spark, tables):
    """Load the whole feed as one file into an empty star; no row when a key is null."""
    store = StarStore(spark, new_work_dir(spark, "load"))
    schema = "total bigint, new bigint, updated bigint"
    try:
        counts = load_feed_batch(store, feed(spark, tables), datetime.now(timezone.utc))
    except NullKeyError:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(counts["total"], counts["new"], counts["updated"])], schema)


def upsert_first_two_runs(spark, tables):
    """Load run 1 then upsert run 2; each key's winning labels and where it came from."""
    f = feed(spark, tables).where(F.col("run_no").isin(1, 2))
    store = StarStore(spark, new_work_dir(spark, "upsert"))
    refresh_runs(spark, f, store)
    head = store.head()
    if head is None:
        return spark.createDataFrame(
            [], "uniqueid string, origin string, precinct_name string, type_name string, created_run int, updated_run int"
        )
    stamps = f.groupBy("run_no").agg(F.min("landed_at").alias("ts"))
    v = build_view(store.fact(head), store.dimensions(head), head.dim_bytes, only=["precinct_name"])
    fact = store.fact(head).select("uniqueid", "created_at", "updated_at")
    out = (
        v.select("uniqueid", "precinct_name", "type_name")
        .join(fact, "uniqueid")
        .join(F.broadcast(stamps.select(F.col("ts").alias("created_at"), F.col("run_no").alias("created_run"))), "created_at")
        .join(F.broadcast(stamps.select(F.col("ts").alias("updated_at"), F.col("run_no").alias("updated_run"))), "updated_at")
    )
    origin = (
        F.when(F.col("created_run") != F.col("updated_run"), "updated")
        .when(F.col("created_run") == 1, "run1")
        .otherwise("new")
    )
    return out.select("uniqueid", origin.alias("origin"), "precinct_name", "type_name",
                      F.col("created_run").cast("int"), F.col("updated_run").cast("int"))


# -- raw landings and checkpoints -------------------------------------------

def land_raw_json(spark, tables, run: int | None = None):
    """Land every run's raw rows in turn (each landing replaces the last); read back ``run``."""
    f = feed(spark, tables)
    runs = [r for r, _ in Q.run_status(f)]
    if run is None:
        run = max(runs)
    landing = Landing(spark, new_work_dir(spark, "landing"))
    landing.write(f.where(F.col("run_no") == run))
    return landing.latest()


def clean_csv_checkpoint(spark, tables, run: int = 1):
    """Write run ``run``'s cleaned rows as a CSV checkpoint and read them back as text."""
    f = feed(spark, tables).where(F.col("run_no") == run)
    nulls = f.agg(F.count_if(F.col("uniqueid").isNull())).collect()[0][0]
    cleaned = C.clean_runs(f.where(F.lit(nulls == 0)))
    cols = [c for c in CLEAN_ALL_FIELDS]
    path = write_csv(cleaned.select(*cols), new_work_dir(spark, "checkpoint"))
    back = read_csv_text(spark, path, cols)
    return back.select("uniqueid", "precinct", "sector", "beat", "subject_race", "subject_gender",
                       "incident_date", "incident_time", "force_level", "force_level_label")


def filtered_csv_export(spark, tables):
    """Export the default-filtered view as CSV and read the export back as text."""
    rows = default_rows(spark, tables)
    path = write_csv(rows, new_work_dir(spark, "export"))
    back = read_csv_text(spark, path, rows.columns)
    return back.select("uniqueid", "precinct_name", "incident_date", "force_level")


# -- view, filters and reports ----------------------------------------------

def incident_view(spark, tables):
    return view(spark, tables)


def filter_options(spark, tables):
    return FL.filter_options(view(spark, tables))


def filter_year_bounds(spark, tables):
    return FL.year_bounds(view(spark, tables))


def filter_default_rows(spark, tables):
    return default_rows(spark, tables)


def filter_year_range(spark, tables, lo: int = 2018, hi: int = 2021):
    return FL.year_range(view(spark, tables), lo, hi).select("uniqueid", "incident_year")


def filter_in_lists(spark, tables):
    """Levels 1 and 2, precincts North and Out of Jurisdiction, races off, genders Male and Female."""
    rows = FL.in_lists(view(spark, tables), level=[1, 2], precinct=["North", "Out of Jurisdiction"],
                       race=[], gender=["Male", "Female"])
    return rows.select("uniqueid", "force_level", "precinct_name")


def kpi_distinct_incidents(spark, tables):
    return R.kpi_distinct_incidents(default_rows(spark, tables))


def kpi_level_counts(spark, tables):
    return R.kpi_level_counts(default_rows(spark, tables))


def count_by_year(spark, tables):
    return R.count_by(default_rows(spark, tables), "incident_year")


def count_by_level(spark, tables):
    return R.count_by(default_rows(spark, tables), "force_level")


def share_by_level(spark, tables):
    return R.share_by_level(default_rows(spark, tables))


def count_by_precinct(spark, tables):
    return R.ranked(R.count_by(default_rows(spark, tables), "precinct_name"), "precinct_name")


def count_by_hour(spark, tables):
    return R.count_by(default_rows(spark, tables), "hour_of_day")


def count_by_weekday(spark, tables):
    return R.ranked(R.count_by(default_rows(spark, tables), "day_of_week"), "day_of_week")


def count_by_race(spark, tables):
    return R.ranked(R.count_by(default_rows(spark, tables), "race_name"), "race_name")


def count_race_by_level(spark, tables):
    return R.count_by(default_rows(spark, tables), "race_name", "force_level")


def count_by_gender(spark, tables):
    return R.count_by(default_rows(spark, tables), "gender_name")


def count_gender_by_level(spark, tables):
    return R.count_by(default_rows(spark, tables), "gender_name", "force_level")


def report_all_breakdowns(spark, tables):
    return R.all_breakdowns(default_rows(spark, tables))


def latest_incidents(spark, tables):
    return R.latest_incidents(view(spark, tables))


def officer_row_counts(spark, tables):
    return R.officer_row_counts(star(spark, tables).fact())


def incident_size_distribution(spark, tables):
    return R.incident_size_distribution(star(spark, tables).fact())


def approx_distinct_incidents(spark, tables):
    return R.approx_distinct_incidents(star(spark, tables).fact())


def _selection_inputs(spark, tables):
    v = view(spark, tables)
    present = FL.options_present(v)
    b = FL.year_bounds(v).collect()[0]
    sel = S.read_table(spark, tables, S.FILTER_SELECTIONS_TABLE)
    return v, sel, present, (int(b["min_year"]), int(b["max_year"]))


def selection_filtered_counts(spark, tables):
    return SEL.selection_filtered_counts(*_selection_inputs(spark, tables))


def selection_kpis(spark, tables):
    return SEL.selection_kpis(*_selection_inputs(spark, tables))


def selection_counts_by_year(spark, tables):
    return SEL.selection_counts_by_year(*_selection_inputs(spark, tables))


# -- paged fetches ------------------------------------------------------------

def _fetch_tables(spark, tables):
    return (S.read_table(spark, tables, S.FETCH_REQUESTS_TABLE), S.read_table(spark, tables, S.PAGE_RESPONSES_TABLE))


def scan_json_pages(spark, tables):
    """Per logged attempt: is the body a JSON array, and how many records, null keys, numeric ids."""
    return P.scan_json_pages(S.read_table(spark, tables, S.PAGE_RESPONSES_TABLE))


def paged_fetch_replay(spark, tables):
    """Each successful fetch's raw records, landed once per fetch and read back.

    Fetches that failed are reported beside the landing, in ``failed``, and their
    number in the log.
    """
    requests, responses = _fetch_tables(spark, tables)
    pages, outcomes = P.fetch_pages(requests, responses)
    path = new_work_dir(spark, "fetched")
    P.failed_fetches(outcomes).write.json(f"{path}/failed")
    failed = spark.read.schema("message string").json(f"{path}/failed")
    if count := failed.count():
        log.warning("%d fetches failed, the first: %s (all in %s/failed)", count, failed.agg(F.min("message")).first()[0], path)
    P.raw_records(pages, responses).write.partitionBy("fetch_id").json(f"{path}/records")
    return P.parse_records(spark.read.schema("seq bigint, record string, fetch_id bigint").json(f"{path}/records"))


def fetch_outcomes(spark, tables):
    """Per fetch: success or the offset that failed three times, records kept, pages used, retries."""
    return P.fetch_outcomes(*_fetch_tables(spark, tables))


def fetch_retry_summary(spark, tables):
    return P.fetch_retry_summary(*_fetch_tables(spark, tables))


def _source_tables(spark, tables):
    return (S.read_table(spark, tables, S.SOURCE_REFRESHES_TABLE), S.read_table(spark, tables, S.SOURCE_REPLIES_TABLE))


def live_paged_source_log(spark, tables):
    """Every request that the paged reader makes of each source, its outcome and the wait due after it."""
    refreshes, replies = _source_tables(spark, tables)
    return request_log(refreshes, read_recorded(refreshes, replies))


def source_refresh_audit(spark, tables):
    """Refresh one star from every source, page by page; the audit row of each refresh."""
    refreshes, replies = _source_tables(spark, tables)
    store = StarStore(spark, new_work_dir(spark, "sources"))
    return refresh_from_sources(spark, refreshes, read_recorded(refreshes, replies), store)


def vanished_records(spark, tables):
    """Records of the star built from all sources that their source no longer delivers."""
    refreshes, replies = _source_tables(spark, tables)
    store = StarStore(spark, new_work_dir(spark, "sources"))
    refresh_from_sources(spark, refreshes, read_recorded(refreshes, replies), store)
    return gone_from_sources(spark, store)


# -- read-only SQL ------------------------------------------------------------

def sql_gate(spark, tables):
    """Which submitted SQL texts the read-only SQL tab accepts."""
    requests = S.read_table(spark, tables, S.SQL_REQUESTS_TABLE)
    return SQ.gate(spark, requests)


def sql_read_only(spark, tables):
    """Every submitted text's result rows (as JSON) or its refusal or error, over the star."""
    requests = S.read_table(spark, tables, S.SQL_REQUESTS_TABLE)
    star(spark, tables).register_views()
    return SQ.run_requests(spark, requests, new_work_dir(spark, "sql"))


def _sql_feature(spark, tables, feature: str) -> DataFrame:
    """Submitted texts using ``feature`` plus built-in conformance queries for it, run over the star."""
    requests = S.read_table(spark, tables, S.SQL_REQUESTS_TABLE).where(
        F.col("sql_text").rlike("(?is)" + SQ.FEATURE_PATTERNS[feature])
    ).select("request_id", "sql_text")
    own = spark.createDataFrame([(-(i + 1), t) for i, t in enumerate(SQ.CONFORMANCE_SQL[feature])],
                                "request_id bigint, sql_text string")
    star(spark, tables).register_views()
    return SQ.run_requests(spark, requests.unionByName(own), new_work_dir(spark, "sql"))


def sql_cte(spark, tables):
    return _sql_feature(spark, tables, "sql_cte")


def sql_subqueries(spark, tables):
    return _sql_feature(spark, tables, "sql_subqueries")


def sql_joins(spark, tables):
    return _sql_feature(spark, tables, "sql_joins")


def sql_aggregates(spark, tables):
    return _sql_feature(spark, tables, "sql_aggregates")


def sql_windows(spark, tables):
    return _sql_feature(spark, tables, "sql_windows")


def sql_set_ops(spark, tables):
    return _sql_feature(spark, tables, "sql_set_ops")


def sql_scalars(spark, tables):
    return _sql_feature(spark, tables, "sql_scalars")


def sql_order_page(spark, tables):
    return _sql_feature(spark, tables, "sql_order_page")


# -- streaming ----------------------------------------------------------------

_streams: dict[tuple, str] = {}


def streamed_star(spark: SparkSession, tables: str) -> StarStore:
    """The star kept current by the streaming refresh over the landed feed (once per session)."""
    from incidentstar.streaming.incremental import land_runs, stream_refresh

    key = feed_key(spark, tables)
    with _lock:
        root = _streams.get(key)
        if root is None:
            root = new_work_dir(spark, "stream")
            store = StarStore(spark, root)
            land_runs(feed(spark, tables), f"{root}/landed")
            stream_refresh(spark, f"{root}/landed", store, f"{root}/_stream_checkpoint")
            _streams[key] = root
    return StarStore(spark, root)


def incremental_refresh_stream(spark, tables):
    """The fact after the streaming refresh has applied every landed run."""
    fact = streamed_star(spark, tables).fact()
    return fact.select("uniqueid", "incident_num", "type_id", "incident_date", "incident_year", "precinct_id",
                       "officer_id", "updated_at")


def stream_run_counts(spark, tables):
    """Fact size and level 1-3 counts after each streamed run; a failed run repeats the last figures."""
    from pyspark.sql import Window

    commits = streamed_star(spark, tables).commits().where(F.col("kind") == "refresh")
    w = Window.orderBy("log_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = ["fact_rows", "level_1", "level_2", "level_3"]
    return commits.select(
        "run_no", *[F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(0)).cast("long").alias(c) for c in cols]
    )
