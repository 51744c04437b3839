"""Repair the turns of conversations at the least cost, by a Viterbi search that runs in parallel along long ones.

Turns are dealt to partitions in their order, so that a long conversation is cut
into chunks. The search runs backwards: from the costs of what follows a turn in
each state it finds those before it. A chunk starts from speculative costs, as
if the conversation ended there. Fix-up passes run it again from the costs that
the next chunk has found, until no chunk's costs change by more than a constant:
only differences decide. Then the edits are traced forwards in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.llm.components import saved

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
SPACES = " \t\n\x0b\f\r"

# States: nothing so far, or the last turn was the system's, the user's or the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that each state calls for.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Edits that complete a conversation from each state, and their costs.
LAST_EDITS = ("", "II", "I", "")
END = tuple(INSERT * len(edits) for edits in LAST_EDITS)


@lru_cache(100_000)
def before_turn(costs: tuple[int, ...], turn: str) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Costs in each state before a turn, less the lowest of them, and the best edits up to this turn.

    ``costs`` are those after it. ``turn`` is the initial of its role, a capital
    if the text is cut off, or ``-`` if it has to go. Of equal edits the first by
    alphabet is best.
    """
    extra = CUT_OFF * turn.isupper()
    own = []
    for state in range(4):
        choices = [(DELETE + costs[state], "D")]
        if turn != "-":
            choices.append((REROLE + extra + costs[FOLLOWING[state]], "R"))
            if state in KEPT.get(turn.lower(), {}):
                choices.append((extra + costs[KEPT[turn.lower()][state]], "K"))
        own.append(min(choices))
    best = own
    for _ in range(2):  # a third insertion would come back to the same state
        best = [min(own[s], (INSERT + best[FOLLOWING[s]][0], "I" + best[FOLLOWING[s]][1])) for s in range(4)]
    low = min(cost for cost, _ in best)
    return tuple(cost - low for cost, _ in best), tuple(edits for _, edits in best)


def costs_before(turns: str, costs: list[int]) -> list[int]:
    """Costs before the first of ``turns`` in each state, less the lowest of them, from those after the last."""
    now = tuple(costs)
    for turn in reversed(turns):
        now, _ = before_turn(now, turn)
    return list(now)


def trace(turns: str, costs: list[int], state: int, last: bool) -> tuple[list[tuple[str, str | None, int | None]], int, int]:
    """Edits (initial, role to write, place of the turn), their cost and the state after them."""
    now, best = tuple(costs), []
    for turn in reversed(turns):
        now, edits = before_turn(now, turn)
        best.append(edits)
    out, cost = [], 0
    for place, turn in enumerate([*turns, ""] if last else turns):
        for edit in best[-1 - place][state] if turn else LAST_EDITS[state]:
            if edit == "K":
                state = KEPT[turn.lower()][state]
            elif edit != "D":
                state = FOLLOWING[state]
            out.append((edit, ROLES[state] if edit in "IR" else None, None if edit == "I" else place))
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + CUT_OFF * (edit in "KR" and turn.isupper())
    return out, cost, state


def _costs_before(turns: Column, costs: Column) -> Column:
    return F.udf(lambda turns, costs: None if turns is None else costs_before(turns, costs), "array<int>", useArrow=True)(turns, costs)


def _state_after(turns: Column, costs: Column, state: Column) -> Column:
    return F.udf(lambda turns, costs, state: None if turns is None else trace(turns, costs, state, False)[2], "int", useArrow=True)(turns, costs, state)


def _trace(*inputs: Column) -> Column:
    found = "struct<edits array<struct<edit string, role string, place int>>, cost long>"
    return F.udf(lambda turns, costs, state, last: trace(turns, costs, state, last)[:2], found, useArrow=True)(*inputs)


def _settled(chunks: DataFrame, given: str, found: str, first: Column, run: Callable[[Column, Column], Column], order: Column) -> DataFrame:
    """Run every chunk from ``first``, then again from what its neighbour has found, until that stays the same."""
    neighbour = F.coalesce(F.lag(found).over(Window.partitionBy("conv_id").orderBy(order)), first)
    chunks = saved(chunks.withColumn(given, first).withColumn(found, run(F.col("codes"), F.col(given))))
    while True:
        now = chunks.withColumn("now", neighbour)
        changed = F.col("now") != F.col(given)
        if now.where(changed).isEmpty():
            return chunks
        again = run(F.when(changed, F.col("codes")), F.col("now"))
        chunks = saved(now.withColumn(found, F.coalesce(again, found)).withColumn(given, F.col("now")).drop("now"))


def _keyed(turns: DataFrame) -> DataFrame:
    """Rows of a conversation, with a key that only equal rows share."""
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    return turns.withColumn("key", F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text"))))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest edits of each chunk of a conversation: see ``repair_report``.

    Returns conv_id, chunk, turns (an array of key, role's initial and fault),
    before (the initial before the chunk), edits (an array of edit, role to write
    and place in turns) and cost.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    initial = F.lower(F.left("role", F.lit(1)))
    rows = _keyed(turns).select(
        "conv_id", "turn", "key", F.md5(F.to_json(F.struct("role", "text"))).alias("said"), F.rand(7).alias("spread"),
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(text == "", "blank").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    # Equal rows may come in any order, so the random number can share out even those.
    order = ["conv_id", F.asc_nulls_first("turn"), "key", "spread"]
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    firsts = rows.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") == "blank") | F.col("first"), F.col("fault")).otherwise("duplicate")
    rows = rows.join(firsts, "at", "left").select("conv_id", F.shiftright("at", 33).alias("chunk"), F.struct("at", "key", "initial", fault.alias("fault")).alias("row"))
    code = lambda r: F.when(r["fault"].isin("blank", "duplicate"), "-").when(r["fault"] == "truncated", F.upper(r["initial"])).otherwise(r["initial"])
    chunks = rows.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    each = Window.partitionBy("conv_id")  # a conversation has at most one chunk in each partition
    chunks = saved(chunks.withColumns({
        "codes": F.array_join(F.transform("turns", code), ""),
        "before": F.lag(F.element_at("turns", -1)["initial"]).over(each.orderBy("chunk")),
        "parts": F.count("*").over(each),
        "last": F.col("chunk") == F.max("chunk").over(each),
    }))
    end, start = F.array(*map(F.lit, END)), F.lit(START)
    spread = _settled(chunks.where("parts > 1"), "costs", "costs_before", end, _costs_before, F.desc("chunk"))
    spread = _settled(spread, "state", "state_after", start, lambda codes, state: _state_after(codes, F.col("costs"), state), F.asc("chunk"))
    whole = chunks.where("parts = 1").withColumns({"costs": end, "state": start})
    done = whole.unionByName(spread.select(*whole.columns)).withColumn("found", _trace(*map(F.col, ("codes", "costs", "state", "last"))))
    return saved(done.select("conv_id", "chunk", "turns", "before", "found.*"))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the plan made for ``turns``: conv_id, place (orders the turns of a conversation), role and text."""
    steps = plan.select("conv_id", "chunk", "turns", F.posexplode("edits").alias("n", "step")).where("step.edit != 'D'")
    steps = steps.select("conv_id", (F.shiftleft("chunk", 33) + F.col("n")).alias("place"), F.col("step.role").alias("new_role"), F.get("turns", F.col("step.place"))["key"].alias("key"))
    kept = steps.where("key IS NOT NULL").join(_keyed(turns).select("key", "role", "text").dropDuplicates(["key"]), "key")
    inserted = steps.where("key IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. Texts stream through their task and are never held together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, lines in groupby(rows(batches), key=lambda row: row[0]):
            state = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pydict({"conv_id": [conversation], "repaired_sha256": [state.hexdigest()]})

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", line.alias("line")).mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    A repaired conversation is empty, or an optional system turn and then pairs
    of a user's and an assistant's turn, as told by the initials of the roles. A
    turn is blank (only white space), a duplicate (role and text came before),
    truncated (does not end with ``.``, ``!`` or ``?``) or sound; the first fault
    counts. Keeping a turn is free, deleting it costs 4, giving it the role that
    is due 3, and inserting an empty turn 3. Blank and duplicate turns are always
    deleted; a truncated one costs 3 more if it stays.

    Returns conv_id, gaps (turn numbers missing between the lowest and the
    highest), blank, duplicate, truncated, illegal (neighbours that no repaired
    conversation has), cost, audit (initials of the edits in order; of equally
    cheap ones the first by alphabet) and repaired_sha256 (of the repaired turns
    as ``role:text`` lines).

    Turns are taken by number, null first; those of one number in a fixed order.
    Rows without a conv_id belong to no conversation. Missing roles and texts are
    empty, but differ from empty ones as duplicates do. An empty table gives an
    empty one.
    """
    plan = plan_repairs(turns)
    gaps = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    initials = F.concat(F.coalesce("before", F.lit("")), F.array_join(F.transform("turns", lambda r: r["initial"]), ""))
    count = lambda fault: F.sum(F.size(F.filter("turns", lambda r: r["fault"] == fault))).alias(fault)
    audits = F.array_sort(F.collect_list(F.struct("chunk", F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"))))
    found = plan.groupBy("conv_id").agg(
        *map(count, ("blank", "duplicate", "truncated")),
        F.sum(F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long").alias("illegal"),
        F.sum("cost").alias("cost"), F.array_join(F.transform(audits, lambda a: a["audit"]), "").alias("audit"),
    )
    empty = hashlib.sha256(b"").hexdigest()
    report = found.join(gaps, "conv_id").join(_digests(repaired_turns(turns, plan)), "conv_id", "left")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
