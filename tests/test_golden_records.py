"""Six hand-worked records through cleaning, a first load and an upsert."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from incidentstar.operators.clean import standardise
from incidentstar.plans import filters as FL
from incidentstar.plans import reports as R
from incidentstar.plans.refresh import refresh_runs
from incidentstar.plans.store import StarStore
from incidentstar.plans.view import incident_view
from incidentstar.schemas import FEED_SCHEMA
from incidentstar.session import new_work_dir

# Invented records for the test; A appears twice (the second copy is dropped).
RECORDS = [
    ("A", "100", "Level 1 - Use of Force", "2016-01-08T00:13:00.000", "Southwest", "FRANK", "F3", "11", "21", "White", "Male"),
    ("B", "100", " Level 2 - Use of Force ", "2016-03-13T02:30:00.000", "OOJ", "OOJ", "99", "0042", "22",
     "Nat Hawaiian/Oth Pac Islander", "-"),
    ("A", "999", "Level 3 - Use of Force", "2019-01-01T12:00:00.000", "North", "BOY", "B1", "12", "23", "White", "X"),
    ("C", "101", "LEVEL03 - Other", "2020-02-29T23:59:59.000", "-", None, "-", "11", "24", "", "Female"),
    ("D", "102", "Unclassified", "not a date", "\twest ", "king-EAST", " b1 ", "13", "25", "-", "male"),
    ("E", "103", None, "2021-07-04T09:05:00.000", "ooj", "OUT OF JURISDICTION", "OOJ", None, "26", None, None),
]
RUN1 = datetime(2026, 7, 1, 6, 0)
RUN2 = datetime(2026, 7, 2, 6, 0)


def feed(spark, rows, run_no, landed, start=0):
    data = [(start + i, run_no, landed, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_cleaning(spark):
    out = standardise(feed(spark, RECORDS, 1, RUN1)).orderBy("ingest_seq").collect()
    got = {r["ingest_seq"]: r for r in out}
    b = got[1]
    assert (b["incident_date"], b["incident_time"], b["day_of_week"], b["hour_of_day"]) == (
        date(2016, 3, 13), "02:30", "Sunday", 2)
    assert (b["precinct"], b["sector"], b["beat"]) == ("Out of Jurisdiction", "Out of Jurisdiction", None)
    assert (b["subject_race"], b["subject_gender"], b["force_level"], b["force_level_label"]) == (
        "Native Hawaiian/Other Pacific Islander", "Unknown", 2, "Level 2")
    assert b["incident_type_raw"] == "Level 2 - Use of Force"
    c = got[3]
    assert (c["precinct"], c["sector"], c["beat"], c["subject_race"], c["force_level"]) == (None, None, None,
                                                                                              "Not Specified", 3)
    assert (c["incident_date"], c["incident_time"], c["day_of_week"]) == (date(2020, 2, 29), "23:59", "Saturday")
    d = got[4]
    assert (d["incident_date"], d["incident_year"], d["day_of_week"], d["hour_of_day"]) == (None, None, None, None)
    assert (d["precinct"], d["sector"], d["beat"], d["subject_race"], d["subject_gender"]) == (
        "West", "King-East", "b1", "-", "male")
    assert d["force_level"] is None and d["force_level_label"] is None
    e = got[5]
    assert (e["precinct"], e["sector"], e["beat"], e["subject_race"], e["subject_gender"]) == (
        "Ooj", "Out of Jurisdiction", "OOJ", "Not Specified", None)
    a = got[0]
    assert (a["sector"], a["day_of_week"], a["hour_of_day"]) == ("Frank", "Friday", 0)


@pytest.fixture(scope="module")
def loaded(spark):
    second = [
        ("A", "100", "Level 1 - Use of Force", "2016-01-08T00:13:00.000", "-", "FRANK", "F3", "11", "21", "White",
         "Male"),
        RECORDS[1],
        ("F", "104", "Level 1 - Use of Force", "2022-05-05T10:00:00.000", "East", "FRANK", "F1", "14", "27", "White",
         "Female"),
    ]
    rows = feed(spark, RECORDS, 1, RUN1).unionByName(feed(spark, second, 2, RUN2, start=10))
    store = StarStore(spark, new_work_dir(spark, "golden"))
    refresh_runs(spark, rows.where("run_no = 1"), store)
    first_head = store.head()
    first_fact = store.fact(first_head)
    first_dims = store.dimensions(first_head)
    first = (first_fact.collect(), first_dims.collect(), incident_view(first_fact, first_dims).collect())
    refresh_runs(spark, rows, store)
    return store, first


def test_first_load(spark, loaded):
    store, (fact, dims, _) = loaded
    log = store.update_log().orderBy("log_id").collect()
    assert (log[0]["records_fetched"], log[0]["records_new"], log[0]["records_updated"]) == (5, 5, 0)
    by_key = {r["uniqueid"]: r for r in fact}
    assert by_key["B"]["officer_id"] == "0042"
    assert by_key["E"]["officer_id"] == "None"
    names = {}
    for r in sorted(dims, key=lambda r: (r["dim"], r["dim_key"])):
        names.setdefault(r["dim"], []).append((r["name"], r["force_level"]))
    assert names["incident_types"] == [("Level 1 - Use of Force", 1), ("Level 2 - Use of Force", 2),
                                       ("LEVEL03 - Other", 3), ("Unclassified", 0), ("None", 0)]
    assert [n for n, _ in names["precincts"]] == ["Southwest", "Out of Jurisdiction", "West", "Ooj"]
    assert [n for n, _ in names["sectors"]] == ["Frank", "Out of Jurisdiction", "King-East"]
    assert [n for n, _ in names["races"]] == ["White", "Native Hawaiian/Other Pacific Islander", "Not Specified", "-"]
    assert [n for n, _ in names["genders"]] == ["Male", "Unknown", "Female", "male"]


def test_default_and_cleared_filters(spark, loaded):
    store, (fact, dims, view_rows) = loaded
    view = spark.createDataFrame(view_rows)
    present = FL.options_present(view)
    d = FL.filter_view(view, present)
    assert sorted(r["uniqueid"] for r in d.collect()) == ["A", "B"]
    assert R.kpi_distinct_incidents(d).collect()[0]["incidents"] == 1
    assert tuple(R.kpi_level_counts(d).collect()[0]) == (1, 1, 0)
    cleared = FL.filter_view(view, present, level=[], precinct=[], race=[], gender=[])
    assert sorted(r["uniqueid"] for r in cleared.collect()) == ["A", "B", "C", "E"]
    assert R.kpi_distinct_incidents(cleared).collect()[0]["incidents"] == 3
    assert tuple(R.kpi_level_counts(cleared).collect()[0]) == (1, 1, 1)


def test_second_load(spark, loaded):
    store, (first_fact, _, _) = loaded
    log = store.update_log().orderBy("log_id").collect()
    assert (log[1]["records_fetched"], log[1]["records_new"], log[1]["records_updated"]) == (3, 1, 2)
    fact = {r["uniqueid"]: r for r in store.fact().collect()}
    assert len(fact) == 6
    assert fact["A"]["precinct_id"] is None
    dims = store.dimensions().where("dim = 'precincts'").collect()
    assert {r["name"]: r["dim_key"] for r in dims}["East"] == 5
    before = {r["uniqueid"]: r for r in first_fact}
    for k in ("A", "B"):
        assert fact[k]["created_at"] == before[k]["created_at"]
        assert fact[k]["updated_at"] != before[k]["updated_at"]
    for k in ("C", "D", "E"):
        assert fact[k] == before[k]
    view = incident_view(store.fact(), store.dimensions())
    options = FL.filter_options(view).where("filter = 'precinct'").collect()
    assert "Southwest" not in {r["value"] for r in options}


def test_only_rows_that_may_have_copies_are_compared(spark, monkeypatch):
    from incidentstar.operators import clean as C

    # Made-up rows: every tenth key comes twice in its run, two rows have no key.
    keys = [(i, i % 3, f"K{i}") for i in range(300)] + [(1000 + i, i % 3, f"K{i}") for i in range(0, 300, 10)] + [(2000, 0, None), (2001, 0, None)]
    rows = spark.createDataFrame(keys, "ingest_seq long, run_no int, uniqueid string")
    compared, dedup = [], C.dedup_keep_first
    monkeypatch.setattr(C, "dedup_keep_first", lambda df, *a: compared.append(df.count()) or dedup(df, *a))
    found = C.drop_copies(rows)
    assert compared == [62]
    assert sorted(found.collect(), key=str) == sorted(dedup(rows).collect(), key=str)
    monkeypatch.setattr(C, "BROADCAST_LIMIT_BYTES", 0)
    assert C.drop_copies(rows).count() == 301 and compared == [62, 332]
