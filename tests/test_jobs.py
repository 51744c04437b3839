"""Registered jobs over a folder with a few runs of the feed, one of which fails."""

import json
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import TABLES, data_dir, duck, duck_rows, norm_rows, spark_rows
from incidentstar.plans import duckdb_sql as D
from incidentstar.plans import jobs

RUNS = (1, 2, 9, 10)


def folder_with(condition: str) -> str:
    out = tempfile.mkdtemp(prefix="run-few-")
    for t in TABLES:
        rows = f" WHERE {condition}" if t == "uof_feed" else ""
        duckdb.execute(f"COPY (SELECT * FROM '{data_dir('sf0.001')}/{t}.parquet'{rows}) TO '{out}/{t}.parquet' (FORMAT PARQUET)")
    return out


@pytest.fixture(scope="module")
def tables():
    return folder_with(f"run_no IN {RUNS}")


def same(df, con, sql):
    assert norm_rows(spark_rows(df)) == norm_rows(duck_rows(con, sql))


def test_runs_one_by_one(spark, tables):
    same(jobs.batch_refresh_runs(spark, tables), duck(tables), D.AUDIT_ROWS_SQL)


def test_restart(spark, tables):
    log = jobs.refresh_restart_resume(spark, tables, stop_after=2)
    same(log, duck(tables), f"SELECT log_id, run_timestamp, records_fetched, records_new, records_updated, status FROM ({D.AUDIT_ROWS_SQL})")


def test_stream(spark, tables):
    fact = jobs.incremental_refresh_stream(spark, tables)
    same(fact, duck(tables), f"SELECT {', '.join(fact.columns)} FROM ({D.STAR_FACT_SQL})")
    counts = [tuple(r) for r in jobs.stream_run_counts(spark, tables).orderBy("run_no").collect()]
    assert [r[0] for r in counts] == list(RUNS) and counts[2][1:] == counts[1][1:]  # the failed run repeats the last figures
    for k, run_no in enumerate(RUNS):
        upto = duck(folder_with(f"run_no <= {run_no} AND run_no IN {RUNS}"))
        sql = D.STAR_CTE + " SELECT count(*), " + ", ".join(f"count(*) FILTER (WHERE force_level = {n})" for n in (1, 2, 3)) + " FROM v"
        assert counts[k][1:] == upto.execute(f"WITH {sql}").fetchone()


def test_first_two_runs(spark, tables):
    same(jobs.upsert_first_two_runs(spark, tables), duck(folder_with("run_no <= 2")), f"""WITH {D.STAR_CTE}
        SELECT v.uniqueid, CASE WHEN c.run_no <> u.run_no THEN 'updated' WHEN c.run_no = 1 THEN 'run1' ELSE 'new' END, precinct_name, type_name, c.run_no, u.run_no
        FROM v JOIN fact f USING (uniqueid) JOIN runs c ON c.landed_at = f.created_at JOIN runs u ON u.landed_at = f.updated_at""")


def test_file_load(spark, tables):
    assert jobs.load_feed_file(spark, tables).collect() == []  # a null key refuses the whole file
    good = folder_with("run_no IN (1, 2)")
    keys = duck(good).execute("SELECT count(DISTINCT uniqueid) FROM uof_feed").fetchone()[0]
    assert [tuple(r) for r in jobs.load_feed_file(spark, good).collect()] == [(keys, keys, 0)]


def test_raw_landing(spark, tables):
    landed = jobs.land_raw_json(spark, tables)
    same(landed, duck(tables), f"SELECT {', '.join(landed.columns)} FROM uof_feed WHERE run_no = 10")


def test_star_tables_and_audit(spark, tables):
    con = duck(tables)
    want = dict(con.execute(f"SELECT dim, count(*) FROM ({D.STAR_DIMENSIONS_SQL}) GROUP BY dim").fetchall())
    want |= {"incidents": con.execute(f"SELECT count(*) FROM ({D.STAR_FACT_SQL})").fetchone()[0], "update_log": len(RUNS)}
    assert {r[0]: r[1] for r in jobs.scan_table(spark, tables).collect()} == want
    same(jobs.audit_last_refresh(spark, tables), con, f"SELECT run_timestamp, status FROM ({D.AUDIT_ROWS_SQL}) ORDER BY log_id DESC LIMIT 1")
    exact = dict(con.execute(f"SELECT incident_year, count(DISTINCT incident_num) FROM ({D.STAR_FACT_SQL}) GROUP BY 1").fetchall())
    rough = {r[0]: r[1] for r in jobs.approx_distinct_incidents(spark, tables).collect()}
    assert set(rough) <= set(exact) and all(abs(n - exact[y]) <= max(2, 0.1 * exact[y]) for y, n in rough.items())


def test_retry_summary(spark, tables):
    per_fetch = jobs.fetch_outcomes(spark, tables).join(spark.read.parquet(f"{tables}/fetch_requests.parquet").select("fetch_id", "endpoint"), "fetch_id").collect()
    want = {}
    for r in per_fetch:
        n = want.setdefault(r["endpoint"], [0, 0, 0, 0])
        for k, v in enumerate((1, r["status"] == "failed", r["records"], r["retries"])):
            n[k] += v
    assert {r[0]: list(r[1:]) for r in jobs.fetch_retry_summary(spark, tables).collect()} == want


def plain(value):
    """A result value as both engines write it in JSON."""
    if isinstance(value, bool) or value is None:
        return value
    return round(float(value), 6) if isinstance(value, (int, float)) or type(value).__name__ == "Decimal" else str(value)


def test_changed_tables_get_a_new_star(spark):
    folder = folder_with("run_no = 1")
    before = jobs.star_fact_final(spark, folder).count()
    duckdb.execute(f"COPY (SELECT * FROM '{data_dir('sf0.001')}/uof_feed.parquet' WHERE run_no <= 2) TO '{folder}/uof_feed.parquet' (FORMAT PARQUET)")
    assert jobs.star_fact_final(spark, folder).count() > before
