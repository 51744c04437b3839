"""The parallel paged feed reader over a recorded feed (``file:`` addresses, no network)."""

import http.client
import json

import pytest
from pyspark.sql.datasource import InputPartition

from incidentstar.sources.landing import Landing
from incidentstar.sources.paged_source import PagedFeedReader, fetch_feed, parse_page, read_feed_pages, read_pages
from incidentstar.session import new_work_dir


def record_feed(folder, n, page, extra=None):
    # Made-up records for the test.
    recs = [{"uniqueid": f"U{i}", "officer_id": f"{i:04d}" if i % 2 else i} for i in range(n)]
    offset = 0
    while True:
        body = recs[offset:offset + page]
        (folder / f"{offset}.json").write_text(json.dumps(body))
        if len(body) < page:
            break
        offset += page
    for past in range(1, 9):  # other partitions ask for pages past the end
        (folder / f"{offset + past * page}.json").write_text("[]")
    for name, text in (extra or {}).items():
        (folder / name).write_text(text)
    return recs


def fetch(spark, folder, page, **options):
    return fetch_feed(spark, f"file://{folder}/{{offset}}.json", page_size=page, backoff=0, **options)


def read(spark, folder, page, cap=None, parts=3):
    df = fetch(spark, folder, page, max_records=cap, partitions=parts)
    return [tuple(r) for r in df.orderBy("ingest_seq").collect()]


@pytest.mark.parametrize("n,page", [(25, 10), (20, 10), (0, 10), (7, 3)])
def test_reads_every_record_once_in_order(spark, tmp_path, n, page):
    recs = record_feed(tmp_path, n, page)
    rows = read(spark, tmp_path, page)
    assert [r[0] for r in rows] == list(range(n))
    assert [r[1] for r in rows] == [r["uniqueid"] for r in recs]
    # Numbers arrive as their JSON text; strings keep their leading zeros.
    assert all(r[8] == (f"{i:04d}" if i % 2 else str(i)) for i, r in enumerate(rows))


def test_cap_keeps_the_first_records(spark, tmp_path):
    record_feed(tmp_path, 25, 10)
    assert [r[0] for r in read(spark, tmp_path, 10, cap=12)] == list(range(12))
    assert read(spark, tmp_path, 10, cap=0) == []


def test_retries_broken_and_cut_off_pages():
    reader = PagedFeedReader({"url": "https://example.invalid/feed", "page_size": 10, "backoff": 0, "partitions": 1})
    # Made-up answers: an object, a body cut off in its text, then a transfer cut short, then a page.
    broken = ['{"error": "busy"}', '[{"uniqueid": ', http.client.IncompleteRead(b"[")]
    asked = []

    def answer(answers):
        def get(url):
            asked.append(url)
            found = answers.pop(0)
            if isinstance(found, Exception):
                raise found
            return found

        return get

    reader._get = answer([*broken])
    log = [r[:6] for r in reader.read(InputPartition(1))]
    assert log == [(1, k, False, None, 0.0 if k < 3 else None, k == 3) for k in (1, 2, 3)]
    reader._get = answer([*broken[1:], '[{"uniqueid": "U1"}]'])
    log = list(reader.read(InputPartition(1)))
    assert [r[2] for r in log] == [False, False, True, None] and log[-1][7:9] == (10, "U1")
    assert asked == ["https://example.invalid/feed?%24limit=10&%24offset=10"] * 6


def test_waits_grow_and_are_kept():
    waited = []
    body = lambda offset, attempt: "[]" if attempt == 3 else "{}"
    log = list(read_pages([0], 5, body, wait=waited.append))
    assert waited == [2, 4] and [r[4] for r in log] == [2, 4, None]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_errors_past_the_end_do_not_matter(spark, tmp_path, partitions):
    record_feed(tmp_path, 7, 10)
    for offset in range(10, 90, 10):
        (tmp_path / f"{offset}.json").write_text("out of range")
    assert [r[0] for r in read(spark, tmp_path, 10, parts=partitions)] == list(range(7))
    log = read_feed_pages(spark, f"file://{tmp_path}/{{offset}}.json", 10, partitions=partitions, backoff=0).where("attempt IS NOT NULL")
    assert [tuple(r) for r in log.select("page_no", "attempt", "ok", "records").collect()] == [(0, 1, True, 7)]


def test_numbers_keep_their_spelling(spark, tmp_path):
    record = '{"uniqueid": 1.50, "incident_num": 1e3, "officer_id": 007, "beat": true}'.replace("007", "-0.0")
    (tmp_path / "0.json").write_text(f'[{record}, {{"beat": {{"a": [1.0, "1.0", null]}}, "sector": "é"}}]')
    first, second = read(spark, tmp_path, 10, parts=1)
    assert (first[1], first[2], first[8], first[7]) == ("1.50", "1e3", "-0.0", "true")
    assert (second[7], second[6]) == ('{"a":[1.0,"1.0",null]}', "é")
    for text in ("[NaN]", '[{"uniqueid": "a"}] oops', "[1][2]", "['a']"):
        with pytest.raises(ValueError):
            parse_page(text)


def test_each_page_is_requested_once(spark, tmp_path):
    record_feed(tmp_path, 25, 10)
    rows = fetch(spark, tmp_path, 10)
    record_feed(tmp_path, 3, 10)  # the feed changes after the fetch
    assert rows.count() == 25 and rows.count() == 25


def test_three_failures_name_the_offset(spark, tmp_path):
    record_feed(tmp_path, 25, 10, {"10.json": '{"error": "down"}'})
    with pytest.raises(Exception, match="offset 10"):
        read(spark, tmp_path, 10)


def test_pages_past_the_end_are_dropped(spark, tmp_path):
    record_feed(tmp_path, 15, 10)
    (tmp_path / "20.json").write_text(json.dumps([{"uniqueid": "late"}] * 10))  # grew after the short page
    (tmp_path / "30.json").write_text("[]")
    assert [r[1] for r in read(spark, tmp_path, 10, parts=4)] == [f"U{i}" for i in range(15)]


def test_land_once_and_read_back(spark, tmp_path):
    record_feed(tmp_path, 13, 5)
    landing = Landing(spark, new_work_dir(spark, "fetch"))
    landing.write(fetch(spark, tmp_path, 5))
    assert landing.latest().count() == 13


def test_refresh_from_feed_audits_success_and_failure(spark, tmp_path):
    from datetime import datetime

    from incidentstar.plans.refresh import refresh_from_feed
    from incidentstar.plans.store import StarStore

    good = tmp_path / "good"
    good.mkdir()
    record_feed(good, 12, 5)
    store = StarStore(spark, new_work_dir(spark, "live"))
    landing = Landing(spark, new_work_dir(spark, "live-landing"))
    src = lambda: fetch(spark, good, 5)
    first = refresh_from_feed(spark, src, store, landing, datetime(2026, 8, 1, 6))
    assert (first["status"], first["records_fetched"], first["records_new"]) == ("success", 12, 12)
    again = refresh_from_feed(spark, src, store, landing, datetime(2026, 8, 2, 6))
    assert (again["records_new"], again["records_updated"]) == (0, 12)
    bad = tmp_path / "bad"
    bad.mkdir()
    record_feed(bad, 12, 5, {"5.json": "not json"})
    failed = refresh_from_feed(spark, lambda: fetch(spark, bad, 5), store, landing, datetime(2026, 8, 3, 6))
    assert failed["status"] == "failed" and "offset 5" in failed["errors"]
    assert (failed["records_fetched"], failed["records_new"], failed["records_updated"]) == (0, 0, 0)
    assert store.fact().count() == 12
    assert store.update_log().count() == 3
    none = tmp_path / "none"
    none.mkdir()
    record_feed(none, 0, 5)
    empty = refresh_from_feed(spark, lambda: fetch(spark, none, 5), store, landing, datetime(2026, 8, 4, 6))
    assert (empty["status"], empty["errors"], empty["records_fetched"]) == ("success", None, 0)
    assert store.fact().count() == 12


def test_load_json_file_twice(spark, tmp_path):
    from datetime import datetime

    from incidentstar.plans.refresh import load_json_file
    from incidentstar.plans.store import StarStore

    recs = [{"uniqueid": f"K{i}", "incident_num": "1", "precinct": "NORTH"} for i in range(4)]  # made up
    (tmp_path / "raw.json").write_text(json.dumps(recs))
    store = StarStore(spark, new_work_dir(spark, "file"))
    assert load_json_file(spark, str(tmp_path), store, datetime(2026, 8, 1)) == {"total": 4, "new": 4, "updated": 0}
    assert load_json_file(spark, str(tmp_path), store, datetime(2026, 8, 2)) == {"total": 4, "new": 0, "updated": 4}
    assert {r["precinct_name"] for r in store.tables()["precincts"].collect()} == {"North"}
