"""A daily run writes its own rows, whatever years they describe, and reports what it finds. Feed rows are made up."""

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from incidentstar.plans import jobs
from incidentstar.plans import store as S
from incidentstar.plans.refresh import refresh_runs
from incidentstar.schemas import FEED_SCHEMA
from incidentstar.session import new_work_dir


def row(seq, run, key, year, gender="Male", kind="Level 1"):
    return (seq, run, datetime(2026, 8, run), key, "1", kind, f"{year}-03-01" if year else "TBD", "North", "S", "B1", "7", "8", "White", gender)


@pytest.fixture
def store(spark, monkeypatch):
    monkeypatch.setattr("incidentstar.plans.refresh.MERGE_SHARE", 2)
    store = S.StarStore(spark, new_work_dir(spark, "daily"))
    first = [row(i, 1, f"K{i}", 2010 + i % 3) for i in range(30)] + [row(40, 1, "K40", None)]
    refresh_runs(spark, spark.createDataFrame(first, FEED_SCHEMA), store)
    return store


def years(store):
    return {r[0]: r[1] for r in store.fact().select("uniqueid", "incident_year").collect()}


def test_a_run_leaves_whole_years_alone(spark, store):
    before = store.head()
    assert set(before.years) == {"2010", "2011", "2012", S.NO_YEAR} and not before.recent
    # K0 moves to another year, K40 gets one, K1 comes again as it was, K50 is new.
    run = [row(50, 2, "K0", 2012), row(51, 2, "K40", 2010), row(52, 2, "K1", 2011), row(53, 2, "K50", 2011, kind="Level 2")]
    refresh_runs(spark, spark.createDataFrame(run, FEED_SCHEMA), store)
    head = store.head()
    assert head.years == before.years and len(head.recent) == 1 and head.dims_load != before.dims_load
    assert (head.fact_rows, head.levels) == (32, (31, 1, 0))
    found = years(store)
    assert len(found) == store.fact().count() == 32
    assert (found["K0"], found["K40"], found["K1"], found["K50"]) == (2012, 2010, 2011, 2011)
    created = {r[0]: (r[1].day, r[2].day) for r in store.fact().select("uniqueid", "created_at", "updated_at").collect()}
    assert created["K0"] == (1, 2) and created["K50"] == (2, 2) and created["K2"] == (1, 1)


def test_merging_writes_touched_years_only(spark, store):
    before = store.head()
    refresh_runs(spark, spark.createDataFrame([row(50, 2, "K0", 2012), row(51, 2, "K40", 2012)], FEED_SCHEMA), store)
    head, fact = store.head(), {tuple(r) for r in store.fact().collect()}
    merged = store.merge_recent(head)
    assert {y for y in before.years if merged.years.get(y) != before.years[y]} == {"2010", "2012", S.NO_YEAR}
    assert S.NO_YEAR not in merged.years and not merged.recent  # its only row has moved
    assert {tuple(r) for r in store.fact(merged).collect()} == fact
    # A run that makes up a large part of the fact is merged before it is published.
    refresh_runs(spark, spark.createDataFrame([row(60 + i, 3, f"N{i}", 2013) for i in range(40)], FEED_SCHEMA), store)
    assert not store.head().recent and len(years(store)) == 71


def test_warnings_come_from_the_load(spark, store, caplog):
    run = [row(50, 2, "K0", 2012, "X"), row(51, 2, "K0", 2013), row(52, 2, "K0", 2013, "robot"), row(53, 2, "K3", 2013)]
    with caplog.at_level(logging.WARNING):
        refresh_runs(spark, spark.createDataFrame(run, FEED_SCHEMA), store)
    assert "load 2: 2 rows repeat the key of an earlier one and are left out" in caplog.messages
    assert "load 2: 2 rows have an unexpected gender, from 'X' to 'robot'" in caplog.messages


def test_clean_all_reports_warnings(spark, caplog):
    tables = data_dir("sf0.001")
    with caplog.at_level(logging.WARNING):
        cleaned = jobs.clean_all(spark, tables)
    ok = jobs.check_null_keys(spark, tables).where("passes").select("run_no")
    surplus = jobs.check_duplicate_keys(spark, tables).join(ok, "run_no").agg(F.sum("surplus")).first()[0]
    assert f"all runs: {surplus} rows repeat the key of an earlier one and are left out" in caplog.messages
    assert any("unexpected gender" in m for m in caplog.messages) and cleaned.count() > 0


def test_daily_refresh_cost(spark):
    tables = data_dir("sf0.001")
    [cost] = jobs.daily_refresh_cost(spark, tables).collect()
    audit = jobs.audit_history(spark, tables).orderBy(F.desc("log_id")).first()
    assert (cost["records_fetched"], cost["records_new"], cost["records_updated"], cost["status"]) == (audit["records_fetched"], audit["records_new"], audit["records_updated"], audit["status"])
    assert cost["fact_rows_after"] == cost["fact_rows_before"] + cost["records_new"] == jobs.star_fact_final(spark, tables).count()
    assert cost["seconds"] > 0


def test_an_empty_batch(spark, store):
    from incidentstar.plans.refresh import load_feed_batch

    assert load_feed_batch(store, spark.createDataFrame([], FEED_SCHEMA), datetime(2026, 8, 3)) == {"total": 0, "new": 0, "updated": 0}
    fresh = S.StarStore(spark, new_work_dir(spark, "empty"))
    assert load_feed_batch(fresh, spark.createDataFrame([], FEED_SCHEMA), datetime(2026, 8, 3)) == {"total": 0, "new": 0, "updated": 0}
    assert fresh.fact().count() == 0 and store.fact().count() == 31
