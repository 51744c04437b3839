"""Run-by-run refresh, restart, streaming and one-pass backfill build the same star."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from incidentstar.plans.backfill import backfill, catch_up
from incidentstar.plans.refresh import refresh_runs
from incidentstar.plans.store import Head, StarStore
from incidentstar.session import new_work_dir
from incidentstar.sources.feed import read_feed
from incidentstar.streaming.incremental import land_runs, stream_refresh

# A few runs, one of them failing validation (it holds a null key).
RUNS = [1, 2, 3, 9, 10]


@pytest.fixture(scope="module")
def feed(spark):
    f = read_feed(spark, data_dir("sf0.001")).where(F.col("run_no").isin(RUNS))
    assert f.where("run_no = 9 AND uniqueid IS NULL").count() > 0
    return f


@pytest.fixture(scope="module")
def backfilled(spark, feed):
    return backfill(spark, feed, StarStore(spark, new_work_dir(spark, "bf")))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def assert_same_star(x: StarStore, y: StarStore):
    assert same(x.fact(), y.fact())
    assert same(x.dimensions(), y.dimensions())
    assert same(x.update_log(), y.update_log())
    tallies = ["run_no", "fact_rows", "level_1", "level_2", "level_3"]
    assert same(x.commits().where("status = 'success'").select(tallies),
                y.commits().where("status = 'success'").select(tallies))


def test_refresh_equals_backfill(spark, feed, backfilled):
    store = StarStore(spark, new_work_dir(spark, "seq"))
    log = refresh_runs(spark, feed, store).orderBy("log_id").collect()
    assert [r["status"] for r in log] == ["success", "success", "success", "failed", "success"]
    failed = log[3]
    assert (failed["records_fetched"], failed["records_new"], failed["records_updated"]) == (0, 0, 0)
    assert failed["errors"] == "uniqueid is missing in 1 records"
    assert sum(r["records_new"] for r in log) == store.fact().count()
    for r in log:
        assert r["records_new"] + r["records_updated"] == r["records_fetched"]
    assert_same_star(store, backfilled)


def test_restart_after_stop_and_interrupted_write(spark, feed, backfilled):
    store = StarStore(spark, new_work_dir(spark, "restart"))
    refresh_runs(spark, feed, store, stop_after=2)
    assert [r["run_no"] for r in store.update_log().select("log_id", "run_timestamp").join(
        store.commits().select("log_id", "run_no"), "log_id").orderBy("log_id").collect()] == [1, 2]
    # A run that died mid-write: a version folder exists but no commit row names it.
    head = store.head()
    store.write_recent(store.fact(head).limit(3), store.new_load(head.version + 1))
    assert store.head().version == head.version
    refresh_runs(spark, feed, store)
    log = store.update_log().orderBy("log_id").collect()
    assert [r["log_id"] for r in log] == [1, 2, 3, 4, 5]
    assert_same_star(store, backfilled)
    # Applying the same feed again changes nothing: every run is already committed.
    refresh_runs(spark, feed, store)
    assert store.update_log().count() == 5


def test_backlog_publishes_each_run(spark, feed, backfilled):
    store = StarStore(spark, new_work_dir(spark, "backlog"))
    refresh_runs(spark, feed, store, stop_after=2, mode="backlog")
    assert store.update_log().count() == 2
    refresh_runs(spark, feed, store, mode="backlog")
    assert_same_star(store, backfilled)
    versions = store.commits().where("kind = 'refresh' AND status = 'success'").select("version").distinct().count()
    assert versions == 4


def test_stream_equals_backfill(spark, feed, backfilled, tmp_path):
    landing = str(tmp_path / "landed")
    land_runs(feed.repartition(3), landing)  # the rows of a run lie in several files
    store = StarStore(spark, new_work_dir(spark, "stream"))
    stream_refresh(spark, landing, store, str(tmp_path / "checkpoint"))
    assert_same_star(store, backfilled)
    assert store.commits().where("version IS NOT NULL").select("version").distinct().count() == 4


def test_counts_of_a_load_in_several_files(spark, monkeypatch):
    from datetime import datetime

    from incidentstar.plans import store as store_module
    from incidentstar.plans.refresh import load_feed_batch
    from incidentstar.schemas import FEED_SCHEMA

    monkeypatch.setattr(store_module, "ROWS_PER_FILE", 30)
    # Made-up rows: 100 keys with 150 gender labels between two loads.
    row = lambda i, g: (i, 0, datetime(2026, 8, 1), f"K{i}", "1", "Level 1", "2020-01-01", "North", "S", "B1", "7", "8", "White", f"G{g}")
    store = StarStore(spark, new_work_dir(spark, "files"))
    counts = load_feed_batch(store, spark.createDataFrame([row(i, i) for i in range(100)], FEED_SCHEMA), datetime(2026, 8, 1))
    assert counts == {"total": 100, "new": 100, "updated": 0}
    assert store.head().fact_rows == 100 and store.head().levels[0] == 100
    again = load_feed_batch(store, spark.createDataFrame([row(i, i + 50) for i in range(100)], FEED_SCHEMA), datetime(2026, 8, 2))
    assert again == {"total": 100, "new": 0, "updated": 100}
    genders = store.tables()["genders"].orderBy("gender_id").collect()
    assert [g["gender_id"] for g in genders] == list(range(1, 151)) and len({g["gender_name"] for g in genders}) == 150


def test_catch_up_on_a_started_star_equals_backfill(spark, feed, backfilled):
    store = StarStore(spark, new_work_dir(spark, "catchup"))
    refresh_runs(spark, feed, store, stop_after=2)
    catch_up(spark, feed, store)
    assert_same_star(store, backfilled)
    assert [r["log_id"] for r in store.update_log().orderBy("log_id").collect()] == [1, 2, 3, 4, 5]


def test_a_version_breaking_a_rule_is_not_published(spark):
    from datetime import datetime

    from incidentstar.operators.constraints import ConstraintError, check_constraints
    from incidentstar.plans.refresh import load_feed_batch
    from incidentstar.schemas import FEED_SCHEMA

    # Made-up rows: the same key twice, which the loader de-duplicates, so the load passes.
    rows = [(i, 0, datetime(2026, 8, 1), "K1", "1", "Level 1", "2020-01-01", "North", "S", "B1", "7", "8", "White",
             "Male") for i in range(2)]
    store = StarStore(spark, new_work_dir(spark, "rules"))
    assert load_feed_batch(store, spark.createDataFrame(rows, FEED_SCHEMA), datetime(2026, 8, 1))["total"] == 1
    assert {r["violations"] for r in check_constraints(store.fact(), store.dimensions()).collect()} == {0}
    # A fact row pointing at a missing precinct key breaks a foreign-key rule.
    bad = store.fact().withColumn("precinct_id", F.lit(99).cast("long"))
    with pytest.raises(ConstraintError):
        from incidentstar.operators.constraints import assert_constraints

        assert_constraints(bad, store.dimensions())


def folders(path):
    return sorted(p.name for p in Path(path.removeprefix("file:")).iterdir() if p.is_dir())


def test_a_backlog_is_one_load_and_one_append(spark, feed):
    store = StarStore(spark, new_work_dir(spark, "backlog"))
    refresh_runs(spark, feed, store, mode="backlog")
    commits = [c for c in store.commit_rows() if c["kind"] == "refresh"]
    assert len(commits) == len(RUNS) and all(len(c["recent"]) == 1 for c in commits if c["version"])
    assert len(folders(f"{store.root}/recent")) == 1
    assert store.commits().where("kind = 'refresh'").select(F.input_file_name()).distinct().count() == 1
    # Each version holds the runs up to its own.
    assert all(store.fact(Head.of([c])).count() == c["fact_rows"] for c in commits if c["version"])


def test_a_stream_writes_landed_runs_in_one_pass_and_publishes_each(spark, feed, tmp_path):
    landing, store = str(tmp_path / "landed"), StarStore(spark, new_work_dir(spark, "stream"))
    land_runs(feed, landing)
    stream_refresh(spark, landing, store, str(tmp_path / "checkpoint"))
    assert len(folders(f"{store.root}/recent")) == 1
    assert store.commits().where("kind = 'refresh'").select(F.input_file_name()).distinct().count() == len(RUNS)


def test_one_job_writes_the_manifests_of_all_runs(spark, feed, tmp_path):
    land_runs(feed, str(tmp_path))
    files = sorted((tmp_path / "manifests").glob("part-*"))
    assert [spark.read.parquet(str(f)).first()["run_no"] for f in files] == RUNS
    assert len({f.name[: len("part-00000-") + 36] for f in files}) == 1  # the names hold the id of their job


def test_a_stream_applies_runs_in_order_whichever_manifest_comes_first(spark, feed, backfilled, tmp_path):
    landing, store = str(tmp_path / "landed"), StarStore(spark, new_work_dir(spark, "stream"))
    land_runs(feed, landing)
    for age, manifest in enumerate(sorted(Path(f"{landing}/manifests").glob("part-*"))):
        os.utime(manifest, (1_700_000_000 - 60 * age,) * 2)
    stream_refresh(spark, landing, store, str(tmp_path / "checkpoint"))
    assert_same_star(store, backfilled)
