"""Refresh jobs: apply landed runs to the star one at a time, all or nothing.

For every run, in run order: validate its keys (a null key fails the run before
anything is written), clean it, write the cleaned rows as a CSV checkpoint,
extend the dimensions if it brings new labels, write its fact rows, and append
the commit row that both publishes them and records the audit row. A failed run
appends only its audit row. Runs already in the commit log are skipped, so a
stopped job restarts where it left off.

A run reads the keys of the fact and writes and checks its own rows only.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from incidentstar.functions.observed import observed
from incidentstar.operators.clean import clean_records
from incidentstar.operators.constraints import assert_batch, assert_dimensions, unresolved_labels
from incidentstar.operators.dims import DIMENSIONS, dimension_table, extend_dimensions, label_candidates, label_expressions
from incidentstar.operators.facts import matched_rows, project_fact, resolve_foreign_keys, upsert_rows
from incidentstar.operators.joins import BROADCAST_LIMIT_BYTES, ROW_OVERHEAD_BYTES, maybe_broadcast
from incidentstar.operators.quality import LoadWarnings, NullKeyError
from incidentstar.plans.store import MERGE_LOADS, MERGE_SHARE, WRITE_OPTIONS, Head, StarStore
from incidentstar.sources.csv_files import write_csv

DIMENSION_TABLES = [d.table for d in DIMENSIONS]


def dimension_bytes(dims: DataFrame) -> dict[str, int]:
    """Estimated size of each dimension, from one small aggregation."""
    rows = dims.groupBy("dim").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("name")).alias("b")
    ).collect()
    return {r["dim"]: int(r["n"]) * 48 + int(r["b"] or 0) for r in rows}


def missing_key_message(records: int) -> str:
    return f"uniqueid is missing in {records} records"


def _failed_record(run_no, run_ts, null_keys: int, log_id: int, commit_id: int) -> dict:
    return {
        "commit_id": commit_id,
        "kind": "refresh",
        "log_id": log_id,
        "run_no": run_no,
        "run_timestamp": run_ts,
        "records_fetched": 0,
        "records_new": 0,
        "records_updated": 0,
        "errors": missing_key_message(null_keys),
        "status": "failed",
    }


def load_batch(store: StarStore, landed: DataFrame, run_ts, head: Head | None, name: str) -> dict:
    """Clean the landed rows of one batch and write what they add to or replace in the star.

    Duplicate keys and unexpected genders are reported as warnings. Returns the
    commit fields of the new version and the load counts; the caller publishes
    them. Until then nothing of it is visible to readers. A batch that breaks an
    integrity rule raises, so it is never published.
    """
    warnings, sizes, figures = LoadWarnings(f"load {name}"), Observation(), Observation()
    cleaned = warnings.cleaned(clean_records(warnings.delivered(landed))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_bytes = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in label_expressions().values())
        sized = cleaned.observe(sizes, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("uniqueid")), F.lit(0)).alias("keys"), F.coalesce(F.sum(label_bytes), F.lit(0)).alias("labels"))
        write_csv(sized.drop("landed_at"), store.checkpoint_path(name), options=WRITE_OPTIONS)
        warnings.report()
        size = observed(sizes, rows=0, keys=0, labels=0)
        rows, keys_bytes = size["rows"], size["rows"] * ROW_OVERHEAD_BYTES + size["keys"]

        version = head.version + 1 if head else 1
        load = store.new_load(version)
        new = replace(head, version=version) if head else Head(version, load)
        labels, dims = label_candidates(cleaned), store.dimensions(head) if head else None
        if dims is None or not labels.join(dims, ["dim", "name"], "left_anti").isEmpty():
            dims = store.write_dimensions(extend_dimensions(dims, labels), load)
            assert_dimensions(dims)
            # Upper bound of each dimension: its old size and every label the batch carries.
            grow = rows * ROW_OVERHEAD_BYTES + size["labels"]
            new.dims_load, new.dim_bytes = load, {d: new.dim_bytes.get(d, 0) + grow for d in DIMENSION_TABLES}
            if max(new.dim_bytes.values()) > BROADCAST_LIMIT_BYTES:  # the bound no longer proves them small: measure
                new.dim_bytes = dimension_bytes(dims)

        stamped = resolve_foreign_keys(cleaned, dims, new.dim_bytes).withColumn("_ts", F.lit(run_ts).cast("timestamp"))
        batch = project_fact(stamped.withColumn("unresolved", unresolved_labels()), "_ts", "_ts", extra=("stored_level", "unresolved"))
        types = dimension_table(dims, "incident_types").select(F.col("type_id").alias("old_type_id"), F.col("force_level").alias("old_level"))
        fresh = upsert_rows(batch, matched_rows(store.fact(head), cleaned, keys_bytes)).join(maybe_broadcast(types, new.dim_bytes["incident_types"]), "old_type_id", "left")
        change = [(F.count_if(F.col("stored_level") == k) - F.count_if(F.col("old_level") == k)).alias(f"level_{k}") for k in (1, 2, 3)]
        store.write_recent(fresh.observe(figures, F.count_if("known").alias("known"), F.count_if("unresolved").alias("unresolved"), *change), load)
        found = observed(figures, known=0, unresolved=0, level_1=0, level_2=0, level_3=0)
        new.recent = [*new.recent, load]
        assert_batch(store.recent_load(load), found["unresolved"])
    finally:
        cleaned.unpersist()

    new.recent_rows += rows
    new.recent_key_bytes += keys_bytes
    new.fact_rows += rows - found["known"]
    new.levels = tuple(n + found[f"level_{k}"] for k, n in enumerate(new.levels, 1))
    if new.recent_rows * MERGE_SHARE > new.fact_rows or len(new.recent) > MERGE_LOADS:
        new = store.merge_recent(new)
    return new.fields() | {"records_fetched": rows, "records_new": rows - found["known"], "records_updated": found["known"]}


def apply_run(store: StarStore, run_rows: DataFrame, run_no: int, run_ts, null_keys: int,
              head: Head | None, log_id: int, commit_id: int) -> dict:
    """Apply one landed run and publish it with its audit row; returns the commit row."""
    if null_keys > 0:
        record = _failed_record(run_no, run_ts, null_keys, log_id, commit_id)
    else:
        record = load_batch(store, run_rows, run_ts, head, f"{run_no}")
        record.update(
            commit_id=commit_id, kind="refresh", log_id=log_id, run_no=run_no,
            run_timestamp=run_ts, errors=None, status="success",
        )
    store.append_commits([record])
    return record


def pending_runs(feed: DataFrame) -> list[tuple[int, int, object]]:
    """``(run_no, null_keys, landed_at)`` of every run in ``feed``, in order; as many as there are runs."""
    found = feed.groupBy("run_no").agg(F.count_if(F.col("uniqueid").isNull()).alias("nulls"), F.min("landed_at").alias("at")).collect()
    return sorted((int(r["run_no"]), int(r["nulls"]), r["at"]) for r in found)


def refresh_runs(spark: SparkSession, feed: DataFrame, store: StarStore, stop_after: int | None = None,
                 mode: str = "each") -> DataFrame:
    """Apply every landed run not yet committed, in run order; returns the audit log.

    ``mode="each"`` commits one new version per run. ``mode="backlog"`` applies
    all pending runs in one pass and then publishes them one by one (same star and
    audit rows), the cheap way to absorb many runs at once. ``stop_after`` ends the job after
    committing that run (a restart continues with the next one). Validation of
    all pending runs is one aggregation over the feed, done before any write.
    """
    if mode == "backlog":
        from incidentstar.plans.backfill import publish_each

        done = [c["run_no"] for c in store.init().commit_rows() if c["kind"] == "refresh"]
        pending = feed.where(~F.col("run_no").isin(done)) if done else feed
        runs = [(run_no, at, missing_key_message(nulls) if nulls else None) for run_no, nulls, at in pending_runs(pending) if stop_after is None or run_no <= stop_after]
        publish_each(spark, pending, store, runs)
        return store.update_log()
    if mode != "each":
        raise ValueError(f"unknown refresh mode {mode!r}")
    store.init()
    commits = store.commit_rows()
    done = {c["run_no"] for c in commits if c["kind"] == "refresh"}
    log_id = max([c["log_id"] or 0 for c in commits], default=0)
    commit_id = max([c["commit_id"] or 0 for c in commits], default=0)
    feed = feed.where(~F.col("run_no").isin(sorted(done))) if done else feed
    head = Head.of(commits)
    for run_no, null_keys, run_ts in pending_runs(feed):
        log_id += 1
        commit_id += 1
        run_rows = feed.where(F.col("run_no") == run_no)
        record = apply_run(store, run_rows, run_no, run_ts, null_keys, head, log_id, commit_id)
        head = Head.of([record | {"version": record.get("version")}]) or head
        if stop_after is not None and run_no >= stop_after:
            break
    return store.update_log()


def load_feed_batch(store: StarStore, feed: DataFrame, run_ts) -> dict:
    """Load a whole landed file as one batch, without fetching or auditing.

    The batch is validated first: a null key raises before anything is written.
    Returns ``total``, ``new`` and ``updated``.
    """
    nulls = feed.agg(F.count_if(F.col("uniqueid").isNull())).collect()[0][0]
    if nulls:
        raise NullKeyError(missing_key_message(nulls))
    store.init()
    one_batch = feed.withColumn("run_no", F.lit(0))
    if "landed_at" not in one_batch.columns:
        one_batch = one_batch.withColumn("landed_at", F.lit(run_ts).cast("timestamp"))
    commits = store.commit_rows()
    commit_id = max([c["commit_id"] or 0 for c in commits], default=0) + 1
    record = load_batch(store, one_batch, run_ts, Head.of(commits), "file")
    record.update(commit_id=commit_id, kind="load", run_timestamp=run_ts, status="success")
    store.append_commits([record])
    return {"total": record["records_fetched"], "new": record["records_new"], "updated": record["records_updated"]}


def error_message(exc: BaseException) -> str:
    """A one-line message for an audit row: the innermost ``...Error: text`` line if any."""
    lines = [line.strip() for line in str(exc).splitlines() if line.strip()]
    named = [line for line in lines if re.match(r"^[\w.]+(Error|Exception): ", line)]
    text = (named[-1] if named else (lines[0] if lines else type(exc).__name__))
    return text


def refresh_from_feed(spark: SparkSession, fetch: Callable[[], DataFrame], store: StarStore, landing, run_ts) -> dict:
    """One refresh from a live feed: land, read the landing back, validate, load, audit.

    ``fetch`` returns the records, for example by ``fetch_feed(...)``, and is
    called once. The refresh becomes the next run. A feed without records is a
    success with zero counts. Any error, a failed fetch included, is audited as
    a failed run with zero counts and its message.
    Returns the audit fields of the run.
    """
    store.init()
    commits = store.commit_rows()
    run_no = max([c["run_no"] or 0 for c in commits], default=0) + 1
    log_id = max([c["log_id"] or 0 for c in commits], default=0) + 1
    commit_id = max([c["commit_id"] or 0 for c in commits], default=0) + 1
    try:
        landing.write(fetch())
        rows = landing.latest().withColumn("run_no", F.lit(run_no)).withColumn(
            "landed_at", F.lit(run_ts).cast("timestamp")
        )
        if rows.isEmpty():
            record = _failed_record(run_no, run_ts, 0, log_id, commit_id)
            store.append_commits([record | {"errors": None, "status": "success"}])
        else:
            refresh_runs(spark, rows, store)
    except Exception as exc:
        record = _failed_record(run_no, run_ts, 0, log_id, commit_id)
        record["errors"] = error_message(exc)
        store.append_commits([record])
    row = store.update_log().where(F.col("log_id") == log_id).collect()[0]
    return row.asDict()


def load_json_file(spark: SparkSession, path: str, store: StarStore, run_ts) -> dict:
    """Load landed JSON array files (no fetch, no audit row); errors propagate."""
    from incidentstar.sources.landing import read_json_array_files

    return load_feed_batch(store, read_json_array_files(spark, path), run_ts)
