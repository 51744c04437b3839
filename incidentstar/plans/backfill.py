"""Catch-up: apply every pending landed run to the star in one pass.

Applying runs one after another rewrites the fact once per run. When several
runs are pending, the end state has a closed form: per key, the first row of
the latest successful pending run that carried it replaces the stored row;
``created_at`` stays if the key existed, else comes from the key's earliest
pending run; new labels get keys after the existing ones in order of first
appearance (run, then feed position). The audit rows follow too: a run's new
records are the keys first seen in it and absent from the star before. So the
backlog is a few aggregations and one window over its de-duplicated rows, one
new version and a single append of one commit row per run, with the same star
and audit log as the run-by-run refresh. All pending runs commit together or
not at all. On an empty store this is the initial backfill.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from incidentstar.functions.observed import observed
from incidentstar.operators.clean import clean_runs
from incidentstar.operators.constraints import assert_constraints, assert_dimensions, assert_loads, unresolved_labels
from incidentstar.operators.dims import dimension_table, extend_dimensions, label_candidates
from incidentstar.operators.facts import matched_rows, project_fact, resolve_foreign_keys, upsert_rows
from incidentstar.operators.joins import estimate_bytes, maybe_broadcast
from incidentstar.operators.quality import warn_by_run
from incidentstar.plans.refresh import _failed_record, dimension_bytes, pending_runs
from incidentstar.plans.store import MERGE_LOADS, MERGE_SHARE, WRITE_OPTIONS, Head, StarStore, up_to
from incidentstar.schemas import FACT_FIELDS
from incidentstar.session import few_rows


def by_run() -> WindowSpec:
    """The rows of each key in run order. It moves rows to their key before they are sorted, in parts of even size."""
    return Window.partitionBy("uniqueid").orderBy("run_no")


def with_created_at(rows: DataFrame) -> DataFrame:
    """Fact rows of many runs, each created when its key was first delivered."""
    return rows.withColumn("created_at", F.first("updated_at").over(by_run()))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per key: the fact row of its latest run, created when the key was first delivered."""
    return with_created_at(rows).withColumn("_next", F.lead("run_no").over(by_run())).where("_next IS NULL").drop("_next")


def run_figures(cleaned: DataFrame, matched_levels: DataFrame | None = None, head: Head | None = None) -> dict[int, dict]:
    """Per pending successful run: fetched, new, updated, and fact size and level counts after it.

    ``matched_levels`` holds ``(uniqueid, old_level)`` for backlog keys already
    in the star: they are not new, and their stored row stops counting at its
    level when the key's first pending run replaces it.
    """
    level, before = F.coalesce("force_level", F.lit(0)).alias("level"), F.lag("level").over(by_run())
    steps = cleaned.select("uniqueid", "run_no", level).withColumn("replaced", before)
    steps = steps.withColumn("new", F.col("replaced").isNull())
    if matched_levels is not None:
        stored = matched_levels.withColumn("stored", F.lit(True))
        steps = steps.join(stored, "uniqueid", "left").withColumns({
            "replaced": F.coalesce("replaced", "old_level"), "new": F.col("new") & F.col("stored").isNull(),
        })
    # A key's row counts at its level from its run until the key's next run.
    change = [(F.count_if(F.col("level") == k) - F.count_if(F.col("replaced") == k)).alias(f"level_{k}") for k in (1, 2, 3)]
    found = {r["run_no"]: r for r in steps.groupBy("run_no").agg(F.count(F.lit(1)).alias("fetched"), F.count_if("new").alias("new"), *change).collect()}
    out = {}
    rows = head.fact_rows if head else 0
    levels = list(head.levels) if head else [0, 0, 0]
    for run_no in sorted(found):
        run = found[run_no]
        rows += run["new"]
        for k in (1, 2, 3):
            levels[k - 1] += run[f"level_{k}"]
        out[run_no] = {
            "records_fetched": run["fetched"],
            "records_new": run["new"],
            "records_updated": run["fetched"] - run["new"],
            "fact_rows": rows,
            "level_1": levels[0],
            "level_2": levels[1],
            "level_3": levels[2],
        }
    return out


def catch_up(spark: SparkSession, feed: DataFrame, store: StarStore, verify: bool = True) -> StarStore:
    """Apply every run of ``feed`` not yet committed to ``store``, in one pass and one commit.

    With ``verify`` the new version's integrity rules (keys, uniqueness,
    required columns, foreign keys) are checked before it is published; a
    version that breaks one is never committed.
    """
    store.init()
    commits = store.commit_rows()
    done = {c["run_no"] for c in commits if c["kind"] == "refresh"}
    log_id = max([c["log_id"] or 0 for c in commits], default=0)
    commit_id = max([c["commit_id"] or 0 for c in commits], default=0)
    pending = [run for run in pending_runs(feed) if run[0] not in done]
    status, stamps = [(r, nulls) for r, nulls, _ in pending], {r: at for r, _, at in pending}
    if not status:
        return store
    if done and min(r for r, _ in status) < max(done):
        raise ValueError("a pending run is older than a committed one; runs must be applied in order")
    pending_ok = [r for r, nulls in status if nulls == 0]
    head = Head.of(commits)
    records = []
    if pending_ok:
        staged = store.checkpoint_path("backlog")
        clean_runs(feed, pending_ok).write.options(**WRITE_OPTIONS).parquet(staged)
        cleaned = spark.read.parquet(staged)

        version = head.version + 1 if head else 1
        load = store.new_load(version)
        dims = extend_dimensions(store.dimensions(head) if head else None, label_candidates(cleaned))
        dims = store.write_dimensions(dims, load)
        new = replace(head, version=version, dims_load=load) if head else Head(version, load)
        new.dim_bytes = dimension_bytes(dims)

        # Labels become keys before rows are shuffled: these are much smaller.
        delivered = project_fact(resolve_foreign_keys(cleaned, dims, new.dim_bytes), "landed_at", "landed_at", extra=("run_no",))
        batch = latest_per_key(delivered).select(*FACT_FIELDS)
        if head is None:
            figures = run_figures(cleaned)
            new.years = store.write_years(batch, load, max((f["fact_rows"] for f in figures.values()), default=0))
        else:
            keys_bytes = estimate_bytes(cleaned.select("uniqueid"))
            matched = matched_rows(store.fact(head), cleaned, keys_bytes)
            types = dimension_table(dims, "incident_types").select("type_id", F.col("force_level").alias("old_level"))
            levels = matched.join(maybe_broadcast(types, new.dim_bytes.get("incident_types")), "type_id", "left")
            figures = run_figures(cleaned, levels.select("uniqueid", "old_level"), head)
            store.write_recent(upsert_rows(batch, matched), load)
            new.recent = [*new.recent, load]
            new.recent_rows += sum(f["records_fetched"] for f in figures.values())
            new.recent_key_bytes += keys_bytes
            if new.recent_rows * MERGE_SHARE > new.fact_rows or len(new.recent) > MERGE_LOADS:
                new = store.merge_recent(new)
        if verify:
            assert_constraints(store.fact(new), dims)
    for run_no, nulls in status:
        log_id += 1
        commit_id += 1
        if nulls > 0:
            records.append(_failed_record(run_no, stamps[run_no], nulls, log_id, commit_id))
            continue
        rec = new.fields() | figures[run_no]
        rec.update(
            commit_id=commit_id, kind="refresh", log_id=log_id, run_no=run_no, run_timestamp=stamps[run_no],
            errors=None, status="success",
        )
        records.append(rec)
    store.append_commits(records)
    return store


def backfill(spark: SparkSession, feed: DataFrame, store: StarStore) -> StarStore:
    """Build the star and audit log of an empty store from every landed run at once."""
    store.init()
    if store.commit_rows():
        raise ValueError("backfill needs an empty store; use catch_up or the run-by-run refresh to continue one")
    return catch_up(spark, feed, store)


def publish_each(spark: SparkSession, feed: DataFrame, store: StarStore, runs: list[tuple[int, object, str | None]]) -> None:
    """Apply pending runs in one pass; each is published by a commit row and version of its own.

    The rows are appended at once, as an append for each run would take longer
    than the work itself when many are pending.
    """
    store.append_commits(prepare_runs(spark, feed, store, runs))
    merge_when_due(store)


def prepare_runs(spark: SparkSession, feed: DataFrame, store: StarStore, runs: list[tuple[int, object, str | None]]) -> list[dict]:
    """Write pending runs in one pass and return the commit row of each, to be appended in this order.

    ``runs`` lists number, time and error of every pending run; one with an error
    changes nothing and one without rows in ``feed`` adds nothing, but both get
    their audit row. The fact rows of all runs make up one load, in which each row
    has the step of its run. The version of a run takes the load up to its step,
    so that a commit row stays small however many runs are pending. New labels
    are stored with the first run.
    """
    store.init()
    commits = store.commit_rows()
    log_id = max([c["log_id"] or 0 for c in commits], default=0)
    commit_id = max([c["commit_id"] or 0 for c in commits], default=0)
    head = Head.of(commits)
    version = head.version if head else 0
    good = [run_no for run_no, _, error in runs if error is None]
    load = store.new_load(version + 1)
    figures, new = {}, head
    if good:
        warn_by_run(feed.where(F.col("run_no").isin(good)))
        staged = store.checkpoint_path("backlog")
        cleaned = clean_runs(feed, good)
        cleaned.write.options(**WRITE_OPTIONS).parquet(staged)
        cleaned = spark.read.schema(cleaned.schema).parquet(staged)
        dims = store.write_dimensions(extend_dimensions(store.dimensions(head) if head else None, label_candidates(cleaned)), load)
        assert_dimensions(dims)
        new = replace(head, dims_load=load) if head else Head(version, load)
        new.dim_bytes = dimension_bytes(dims)

        keys_bytes = estimate_bytes(cleaned.select("uniqueid"))
        matched = matched_rows(store.fact(head), cleaned, keys_bytes)
        types = dimension_table(dims, "incident_types").select("type_id", F.col("force_level").alias("old_level"))
        levels = matched.join(maybe_broadcast(types, new.dim_bytes.get("incident_types")), "type_id", "left")
        figures = run_figures(cleaned, levels.select("uniqueid", "old_level"), head)

        steps = maybe_broadcast(few_rows(spark, [(run_no, step) for step, run_no in enumerate(good, 1)], "run_no int, step int"))
        resolved = resolve_foreign_keys(cleaned.join(steps, "run_no"), dims, new.dim_bytes).withColumn("unresolved", unresolved_labels())
        rows = with_created_at(project_fact(resolved, "landed_at", "landed_at", extra=("run_no", "step", "unresolved"))).drop("run_no")
        seen = Observation()
        store.write_recent(upsert_rows(rows, matched).observe(seen, F.count_if("unresolved").alias("unresolved")), load, "step")
        assert_loads(store.loads([load]).withColumn("load", F.col("step")), observed(seen, unresolved=0)["unresolved"])
    records, before = [], list(head.recent) if head else []
    fetched = sum(f["records_fetched"] for f in figures.values())
    for run_no, at, error in runs:
        log_id += 1
        commit_id += 1
        if error is not None:
            records.append(_failed_record(run_no, at, 0, log_id, commit_id) | {"errors": error})
            continue
        own = figures.get(run_no, {"records_fetched": 0, "records_new": 0, "records_updated": 0})
        new = replace(new, version=new.version + 1)
        if run_no in figures:
            new.recent = [*before, up_to(load, good.index(run_no) + 1)]
            new.recent_rows += own["records_fetched"]
            new.recent_key_bytes += -(-keys_bytes * own["records_fetched"] // fetched)
            new.fact_rows, new.levels = own["fact_rows"], tuple(own[f"level_{k}"] for k in (1, 2, 3))
        records.append(new.fields() | own | {"commit_id": commit_id, "kind": "refresh", "log_id": log_id, "run_no": run_no, "run_timestamp": at, "status": "success"})
    return records


def merge_when_due(store: StarStore) -> None:
    """Merge the recent rows of the newest version into their years if they have become many; its content stays the same."""
    commits = store.commit_rows()
    head = Head.of(commits)
    if head and (head.recent_rows * MERGE_SHARE > head.fact_rows or len(head.recent) > MERGE_LOADS):
        store.append_commits([store.merge_recent(head).fields() | {"commit_id": max(c["commit_id"] for c in commits) + 1, "kind": "merge"}])
