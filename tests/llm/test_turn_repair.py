"""Repaired conversations against a search that tries every sequence of edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from incidentstar.llm.turn_repair import SPACES, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string, chunk string"


def cheapest(rows):
    """Faults, cost, audit and repaired turns of a conversation, by uniform-cost search."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = (text or "").strip(SPACES)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return faults, cost, audit, "\n".join(out)
        due = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(heap, (cost + 3, audit + "I", i, due, (*out, f"{name}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
            if faults[i] in ("", "truncated"):
                cost += 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + 3, audit + "R", i + 1, due, (*out, f"{name}:{text}")))
                if role and (role[0] == due or (role[0] == "s" and not state)):
                    heapq.heappush(heap, (cost, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))


def expected(rows):
    conversations = defaultdict(list)
    for conv, *row in rows:
        if conv is not None:
            conversations[conv].append(tuple(row[:3]))
    out = {}
    for conv, turns in conversations.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        faults, cost, audit, text = cheapest(turns)
        numbers = {r[0] for r in turns if r[0] is not None}
        initials = [(r[1] or "")[:1] for r in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n\t", None, "Well. ", "so\x0b"]
    roles = ["user", "assistant", "system", "tool", "", None, "agent"]
    out = []
    for conv in range(60):
        for turn in rng.sample(range(12), rng.randint(1, 9)):
            text = rng.choice(texts)
            out.append((conv, turn, rng.choices(roles, (6, 6, 2, 1, 1, 1, 1))[0], f"{turn} {text}" if text and rng.random() < 0.7 else text))
    # Long conversations over all partitions: an ordinary one, one of system turns only, and one that says the same all along.
    out += [(100, t, rng.choice(roles[:2]), f"{t}{rng.choice(('.', ''))}") for t in range(400)]
    out += [(101, t, "system", f"{t}.") for t in range(301)]
    out += [(102, t, "user", "Again.") for t in range(200)] + [(102, 200, "assistant", "Done.")]
    # A repeated row, only null numbers, an empty conversation after its repair, and rows of no conversation.
    out += [(103, 1, "user", "Hi.")] * 3 + [(104, None, "user", "Hi."), (105, 3, "system", None), (None, 1, "user", "Hi.")]
    return [(*row, "x", "y") for row in out]


def test_repairs_are_the_cheapest(spark, rows):
    found = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
