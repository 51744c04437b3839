"""Landings, CSV checkpoints, JSON page bodies and the paged-fetch replay."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from incidentstar.plans import jobs
from incidentstar.schemas import RAW_FIELDS
from incidentstar.session import new_work_dir
from incidentstar.sources.feed import read_feed, read_table
from incidentstar.sources.landing import Landing, read_json_array_files


def test_landing_is_byte_identical_and_replaces(spark):
    feed = read_feed(spark, data_dir("odd"))
    landing = Landing(spark, new_work_dir(spark, "landing"))
    landing.write(feed.where("run_no = 1"))
    landing.write(feed.where("run_no = 2"))
    back = landing.latest()
    cols = ["ingest_seq", *RAW_FIELDS]
    want = feed.where("run_no = 2").select(*cols)
    assert back.schema["officer_id"].dataType.simpleString() == "string"
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0


def test_json_array_files(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    # Made-up records for the test.
    (good / "a.json").write_text(json.dumps([{"uniqueid": "A", "officer_id": "0042"}, {"uniqueid": "B"}]))
    rows = read_json_array_files(spark, str(good)).orderBy("ingest_seq").collect()
    assert [r["uniqueid"] for r in rows] == ["A", "B"]
    assert rows[0]["officer_id"] == "0042" and rows[1]["officer_id"] is None
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "b.json").write_text(json.dumps({"uniqueid": "A"}))
    with pytest.raises(ValueError):
        read_json_array_files(spark, str(bad))


def test_clean_csv_checkpoint_round_trip(spark):
    tables = data_dir("sf0.001")
    back = jobs.clean_csv_checkpoint(spark, tables)
    cleaned = jobs.clean_all(spark, tables).where("run_no = 1")
    cols = back.columns
    as_text = cleaned.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])
    assert as_text.exceptAll(back).count() == 0 and back.exceptAll(as_text).count() == 0


def test_filtered_csv_export_round_trip(spark):
    tables = data_dir("odd")
    back = jobs.filtered_csv_export(spark, tables)
    rows = jobs.filter_default_rows(spark, tables).select(
        "uniqueid", "precinct_name", F.col("incident_date").cast("string"), F.col("force_level").cast("string"))
    assert rows.exceptAll(back).count() == 0 and back.exceptAll(rows).count() == 0


def _replay_in_python(requests, responses):
    """Plain-Python replay of the paging rules over collected log rows (small test data)."""
    by_id = {}
    for r in responses:
        by_id[r["response_id"]] = r
    pages = {}
    for r in by_id.values():
        pages.setdefault((r["fetch_id"], r["page_offset"]), []).append(r)
    records, outcomes = {}, {}
    for q in requests:
        fid, limit, cap = q["fetch_id"], q["page_limit"], q["max_records"]
        held, offset, retries, used = [], 0, 0, 0
        while True:
            attempts = sorted(pages.get((fid, offset), []), key=lambda r: r["attempt"])
            attempts = [a for a in attempts if 1 <= a["attempt"] <= 3]
            body = None
            tried = 0
            for a in attempts:
                tried += 1
                ok_status = a["http_status"] is not None and 200 <= a["http_status"] <= 299
                try:
                    parsed = json.loads(a["body"]) if a["body"] is not None else None
                except ValueError:
                    parsed = None
                if ok_status and isinstance(parsed, list):
                    body = parsed
                    break
            retries += max(tried - 1, 0)
            if body is None:
                outcomes[fid] = ("failed", 0, used, offset, retries)
                break
            used += 1
            held.extend(body)
            if cap is not None and len(held) >= cap:
                held = held[:cap]
                outcomes[fid] = ("success", len(held), used, None, retries)
                break
            if len(body) < limit:
                outcomes[fid] = ("success", len(held), used, None, retries)
                break
            offset += limit
        if outcomes[fid][0] == "success":
            records[fid] = held
    return records, outcomes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_paged_replay_matches_plain_replay(spark, folder):
    tables = data_dir(folder)
    requests = read_table(spark, tables, "fetch_requests").collect()
    responses = read_table(spark, tables, "page_responses").collect()
    want_records, want_outcomes = _replay_in_python(requests, responses)
    got = {r["fetch_id"]: (r["status"], r["records"], r["pages"], r["failed_offset"], r["retries"])
           for r in jobs.fetch_outcomes(spark, tables).collect()}
    assert got == want_outcomes
    rows = jobs.paged_fetch_replay(spark, tables).collect()
    got_records = {}
    for r in sorted(rows, key=lambda r: (r["fetch_id"], r["seq"])):
        got_records.setdefault(r["fetch_id"], []).append(r["uniqueid"])
    assert {k: v for k, v in got_records.items()} == {
        k: [rec.get("uniqueid") for rec in v] for k, v in want_records.items() if v
    }


def test_scan_json_pages_matches_python(spark):
    tables = data_dir("odd")
    responses = {r["response_id"]: r for r in read_table(spark, tables, "page_responses").collect()}
    got = {r["response_id"]: tuple(r[1:]) for r in jobs.scan_json_pages(spark, tables).collect()}
    for rid, r in responses.items():
        try:
            parsed = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            parsed = None
        if isinstance(parsed, list):
            want = (True, len(parsed), sum(1 for x in parsed if x.get("uniqueid") is None),
                    sum(1 for x in parsed if isinstance(x.get("officer_id"), (int, float))
                        and not isinstance(x.get("officer_id"), bool)))
        else:
            want = (False, None, None, None)
        assert got[rid] == want, rid


def test_only_whole_json_arrays_count(spark):
    from incidentstar.sources.pages import array_length

    # Made-up bodies for the test.
    bodies = {'[{"uniqueid": "a"}]': 1, " [] \n": 0, '[1, "x", null]': 3, '[{"uniqueid": "a"}] oops': None, '[{"a": 1}][1]': None, "['a']": None,
              '[{"uniqueid": "a"}': None, '{"a": []}': None, "[1],[2]": None, "": None, None: None}
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", array_length("body")).collect()
    assert dict(map(tuple, found)) == bodies
