"""Refreshes of many recorded sources into one star. Sources, replies and records are made up for the tests."""

import json
from datetime import datetime

import pytest

from incidentstar.plans.source_refresh import refresh_from_sources, vanished_records
from incidentstar.plans.store import StarStore
from incidentstar.session import new_work_dir
from incidentstar.sources import recorded
from incidentstar.sources.recorded import read_recorded, request_log

REFRESHES = "refresh_id long, started_at timestamp, endpoint string, page_limit long"
REPLIES = "reply_id long, refresh_id long, page_offset long, attempt int, answer_ms long, http_status int, error string, body string"


def page(*keys, precinct="North"):
    return json.dumps([{"uniqueid": k, "incident_num": "1", "precinct": precinct, "occured_date_time": "2020-01-02", "subject_gender": "Male"} for k in keys])


class Sources:
    """Collects refreshes and their replies: for each offset the answers in order of the attempts."""

    def __init__(self):
        self.refreshes, self.replies = [], []

    def refresh(self, endpoint, *pages, limit=2):
        number = len(self.refreshes) + 1
        self.refreshes.append((100 - number, datetime(2026, 8, number), endpoint, limit))
        for k, answers in enumerate(pages):
            for attempt, answer in enumerate(answers, 1):
                answer = {"answer_ms": 10, "http_status": 200, "error": None, **(answer if isinstance(answer, dict) else {"body": answer})}
                self.replies.append((len(self.replies), 100 - number, k * limit, attempt, answer["answer_ms"], answer["http_status"], answer["error"], answer.get("body")))

    def frames(self, spark):
        return spark.createDataFrame(self.refreshes, REFRESHES), spark.createDataFrame(self.replies, REPLIES).repartition(3)


@pytest.mark.parametrize("block", [1, 64])
def test_log_ends_with_the_feed(spark, monkeypatch, block):
    monkeypatch.setattr(recorded, "PAGES_PER_TASK", block)
    busy, late, cut = {"http_status": 503, "body": "[]"}, {"answer_ms": 30_001, "body": "[]"}, page("x")[:-3]
    s = Sources()
    s.refresh("a", [busy, cut, page("a1", "a2")], [page("a3")], [busy] * 3)  # errors past the end don't matter
    s.refresh("b", [page("b1", "b2")], [late, {"error": "reset", "body": "[]"}, "{}", page("b3")], ["[]"])  # a fourth attempt is never made
    s.refresh("c", [page("c1", "c2")])  # nothing answers for the next page
    s.refresh("d", ["[]"])
    refreshes, replies = s.frames(spark)
    log = request_log(refreshes, read_recorded(refreshes, replies))
    assert {tuple(r) for r in log.collect()} == {
        (99, "a", 0, 1, False, None, 2), (99, "a", 0, 2, False, None, 4), (99, "a", 0, 3, True, 2, None), (99, "a", 2, 1, True, 1, None),
        (98, "b", 0, 1, True, 2, None), (98, "b", 2, 1, False, None, 2), (98, "b", 2, 2, False, None, 4), (98, "b", 2, 3, False, None, None),
        (97, "c", 0, 1, True, 2, None), (97, "c", 2, 1, False, None, 2), (97, "c", 2, 2, False, None, 4), (97, "c", 2, 3, False, None, None),
        (96, "d", 0, 1, True, 0, None),
    }


def test_refreshes_and_vanished_records(spark, caplog):
    bad = {"http_status": 500}
    s = Sources()
    s.refresh("a", [page("a1", "a2")], [page("a3")])
    s.refresh("b", [page("b1", "b2")], [page("shared")])
    s.refresh("a", [page("a1", "a1", precinct="SOUTH")], [page("a4")])  # a2 and a3 are gone
    s.refresh("b", [page("b1", "b2")], [bad] * 3)  # fails: nothing vanishes
    s.refresh("c", [page("shared")])  # from now on a record of c
    s.refresh("a", [page("a2", "a1")], ["[]"])  # a2 is back, a4 gone
    s.refresh("c", ["[]"])  # c has lost all its records
    s.refresh("b", ['[{"uniqueid": null}]'])
    refreshes, replies = s.frames(spark)
    store = StarStore(spark, new_work_dir(spark, "sources"))
    audit = refresh_from_sources(spark, refreshes, read_recorded(refreshes, replies), store).orderBy("log_id").collect()
    assert [(r[0], r[1], r[3], r[4], r[5], r[6], r[8]) for r in audit] == [
        (1, 99, 3, 3, 0, None, "success"), (2, 98, 3, 3, 0, None, "success"), (3, 97, 2, 1, 1, None, "success"), (4, 96, 0, 0, 0, 2, "failed"),
        (5, 95, 1, 0, 1, None, "success"), (6, 94, 2, 0, 2, None, "success"), (7, 93, 0, 0, 0, None, "success"), (8, 92, 0, 0, 0, None, "failed"),
    ]
    assert [r["errors"] for r in audit if r["errors"]] == ["no usable page at offset 2", "uniqueid is missing in 1 records"]
    assert "load 3: 1 rows repeat the key of an earlier one and are left out" in caplog.messages
    assert store.fact().count() == 7
    # Each refresh is a version of its own: readers of an earlier one still see that.
    versions = {c["log_id"]: type(store.head()).of([c]) for c in store.commit_rows() if c["version"]}
    assert [store.fact(versions[k]).count() for k in (1, 2, 3, 7)] == [3, 6, 7, 7]
    gone = {(r["uniqueid"], r["endpoint"], r["last_refresh_id"], r["last_seen"].day, r["precinct_name"]) for r in vanished_records(spark, store).collect()}
    assert gone == {("a3", "a", 99, 1, "North"), ("a4", "a", 97, 3, "North"), ("shared", "c", 95, 5, "North")}
