"""Documents in a weighted hash tree: shares by weight, gapless slots, and movement only where weights change."""

import zlib

import pytest
from pyspark.sql import functions as F

from incidentstar.llm.hash_tree import Shard, even_tree, grown, place_documents, shard_of


def shards(spark, tree, keys=20_000):
    return {r[0]: r[1] for r in spark.range(keys).select("id", shard_of(F.col("id"), tree)).collect()}


def test_a_new_shard_takes_documents_only_into_itself(spark):
    for count in (1, 2, 8, 11):
        before, after = shards(spark, even_tree(count)), shards(spark, grown(even_tree(count)))
        moved = {after[k] for k in before if before[k] != after[k]}
        assert moved == {count}
        assert abs(list(after.values()).count(count) / len(after) - 1 / (count + 1)) < 0.02


def test_documents_follow_weights_and_move_only_below_changed_nodes(spark):
    tree = [Shard("east", "a", 0), Shard("east", "a", 1, 3), Shard("east", "b", 2, 2), Shard("west", "c", 3, 4), Shard("west", "d", 4, 0)]
    before = shards(spark, tree)
    for shard in tree:
        assert abs(list(before.values()).count(shard.number) / len(before) - shard.weight / 10) < 0.02
    # Weight moves within rack a: nothing outside the rack changes.
    after = shards(spark, [tree[0]._replace(weight=3), tree[1]._replace(weight=1), *tree[2:]])
    assert {(before[k], after[k]) for k in before if before[k] != after[k]} == {(1, 0)}
    # The east grows: documents move from the west to the east, and within it to the heavier rack.
    after = shards(spark, [*tree[:2], tree[2]._replace(weight=6), *tree[3:]])
    assert {(before[k], after[k]) for k in before if before[k] != after[k]} == {(0, 2), (1, 2), (3, 0), (3, 1), (3, 2)}


def test_slots_have_no_gaps(spark):
    rows = [(k, f"text {k % 50} é", "x") for k in range(3000)] + [(None, None, "y"), (None, "", "y"), (5, "other", "z"), (5, "other", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    placed = place_documents(docs, even_tree(8)).collect()
    assert sorted((tuple(r["row"]) for r in placed), key=repr) == sorted(rows, key=repr)  # a column named like a result stays as it is
    slots = {}
    for r in placed:
        text = (r["row"]["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in placed if r["row"]["doc_id"] is None}) == 1
    assert place_documents(docs.where("doc_id = -1"), even_tree(8)).collect() == []


def test_a_tree_without_weight_is_refused():
    with pytest.raises(ValueError, match="weight"):
        shard_of(F.col("id"), [Shard("east", "a", 0, 0)])
