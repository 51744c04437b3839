"""Collapse logged snapshots of conversations and render what is left for chat training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentstar.llm.components import saved

#: Turn numbers that are ordered, hashed and rendered together.
PART_TURNS = 1000


def _prefixes(turns: DataFrame) -> DataFrame:
    """A rolling hash of each conversation up to each of its turns, and whether more turns follow.

    Hashes of single turns hold the turn's number and are combined by exclusive
    or, first within parts of a conversation, then over the parts before.
    """
    own = turns.select(
        "conv_id", "part", "turn",
        F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64(F.lit("second"), "text", "role", "turn").alias("b"),
    ).distinct()
    combined = lambda w=None: [(F.bit_xor(c) if w is None else F.bit_xor(c).over(w)).alias(c) for c in ("a", "b")]
    parts = own.groupBy("conv_id", "part").agg(*combined(), F.count("*").alias("n"), F.max("turn").alias("last"))
    ordered = Window.partitionBy("conv_id").orderBy("part")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id", "part",
        *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.max("last").over(Window.partitionBy("conv_id")).alias("last"),
    )
    upto = Window.partitionBy("conv_id", "part").orderBy("turn")  # turns of one number come together
    rolled = own.select("conv_id", "part", "turn", *combined(upto), F.count("*").over(upto).alias("n")).distinct()
    return rolled.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        F.struct((F.col("n") + F.col("n_before")).alias("n"), F.expr("a ^ a_before").alias("a"), F.expr("b ^ b_before").alias("b")).alias("prefix"),
        (F.col("turn") < F.col("last")).alias("goes_on"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_snapshots of the conversations that no other one continues; of equal ones, the smallest id."""
    prefixes = saved(_prefixes(turns))
    continued = prefixes.where("goes_on").select("prefix").distinct()
    whole = prefixes.where("NOT goes_on").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots"))
    return whole.join(continued, "prefix", "left_anti").select("conv_id", "n_snapshots")


def render_conversations(turns: DataFrame, turn_format: str = "<|%s|>\n%s<|end|>\n") -> DataFrame:
    """Keep the longest log of every conversation in ``turns`` (conv_id, turn, role, text) and render it.

    Systems that log a conversation after each answer leave many logs that are
    the beginning of a longer one. A log goes if its turns, with their numbers,
    are exactly the first turns of another, or equal one with a smaller id.

    Returns conv_id, part, n_turns, n_snapshots (equal logs) and text, each turn
    by ``turn_format`` (role, text). A part holds up to 1,000 turn numbers:
    longer conversations go on in the next part, whole. A repeated row counts
    once; turns of one number are ordered by role and text; a null number comes
    first, a null role is ``unknown`` and a null text empty. Rows without a
    conv_id belong to no conversation and are left out.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    kept = turns.join(maximal_conversations(turns), "conv_id")
    lines = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    parts = kept.groupBy("conv_id", "part").agg(lines.alias("lines"), F.first("n_snapshots").alias("n_snapshots"))
    text = F.array_join(F.transform("lines", lambda x: F.format_string(turn_format, x["role"], x["text"])), "")
    return parts.select("conv_id", "part", F.size("lines").alias("n_turns"), "n_snapshots", text.alias("text"))
