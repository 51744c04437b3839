"""Versions, watermarks and hidden duplicates on small cases. All records are made up for the tests."""

from incidentstar.plans.history import hidden_duplicates, record_versions, watermark_gap
from incidentstar.schemas import FACT_FIELDS, FACT_SCHEMA

CLEANED = "run_no int, uniqueid string, incident_num string, incident_type_raw string, force_level long, incident_date date, incident_time string, precinct string, sector string, beat string, officer_id string, subject_id string, subject_race string, subject_gender string"


def test_a_value_that_returns_starts_a_version(spark):
    precincts = {1: "North", 2: "North", 4: None, 5: None, 7: "North", 8: "north"}
    rows = [(run, "K", "1", None, None, None, None, p, "S", "B", "7", None, "White", "Male") for run, p in precincts.items()]
    found = record_versions(spark.createDataFrame(rows, CLEANED)).orderBy("version").collect()
    assert [(r["version"], r["from_run"], r["to_run"], r["precinct_name"]) for r in found] == [(1, 1, 4, "North"), (2, 4, 7, None), (3, 7, 8, "North"), (4, 8, None, "north")]
    assert (found[0]["type_name"], found[0]["force_level"], found[0]["subject_id"]) == ("None", 0, "None")


def test_watermark_never_falls(spark):
    rows = [
        (1, "a", "TBD"), (2, "b", "2020-01-05"), (2, "c", "2020-01-01"), (3, "d", "2020-01-05T00:00:00.0000009"), (3, "b", "2020-01-06"), (3, "e", None),
        (4, "f", "2020-01-02"), (4, "a", "2020-01-06 00:00"), (6, "g", "2020-01-06T00:00:00.000001"),
    ]
    found = watermark_gap(spark.createDataFrame(rows, "run_no int, uniqueid string, occured_date_time string")).orderBy("run_no").collect()
    assert [(r[0], r[1] and r[1].day, *r[2:]) for r in found] == [(1, None, 1, 0, 0), (2, None, 2, 0, 0), (3, 5, 1, 2, 0), (4, 6, 0, 1, 1), (6, 6, 1, 0, 0)]


def test_missing_values_identify_nothing(spark):
    def row(key, year=2020, officer="7", beat="B", precinct=1):
        own = {"uniqueid": key, "incident_year": year, "incident_num": "1", "officer_id": officer, "subject_id": "8", "beat": beat, "precinct_id": precinct, "type_id": 1}
        return tuple(own.get(c) for c in FACT_FIELDS)

    rows = [row("b"), row("a"), row("Z", beat=None), row("c", 2021, beat=None), row("d", 2021, beat=None), row("e", None), row("f", None), row("g", officer="None"), row("h", officer="None"), row("i", officer="007")]
    found = {r["incident_year"]: (r["copies"], r["keys"], r["same_values"]) for r in hidden_duplicates(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert found == {2020: (3, ["Z", "a", "b"], False), 2021: (2, ["c", "d"], True)}
