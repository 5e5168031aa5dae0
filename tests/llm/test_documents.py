"""Shards, chat texts and fingerprints on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpath.llm import chat, fingerprints, shards


def test_packing_is_tight_and_whole():
    draw = random.Random(5)
    sizes = [draw.randint(1, 1000) for _ in range(3000)]
    bins = shards.pack_evenly(sizes, 10)
    loads = [sum(s for s, b in zip(sizes, bins) if b == k) for k in range(10)]
    assert max(loads) - min(loads) <= 0.01 * sum(sizes) / 10
    # Brute force of the rule: each item enters the fullest bin that still takes it.
    rooms, expected = [], []
    for size in sorted(sizes, reverse=True):
        fits = [(room, k) for k, room in enumerate(rooms) if room >= size]
        k = min(fits)[1] if fits else len(rooms)
        rooms[k:] = rooms[k:] or [5000]
        rooms[k] -= size
        expected.append(k)
    assert sorted(shards.pack(sizes, 5000)) == sorted(expected)


@pytest.mark.parametrize("share", [3, 10])
def test_a_large_group_leaves_no_shard_empty(share):
    draw = random.Random(6)
    small = [draw.randint(1, 1000) for _ in range(10_000)]
    large = sum(small) // (share - 1)
    bins = shards.pack_evenly([large, *small], 40)
    loads = [sum(s for s, b in zip(small, bins[1:]) if b == k) for k in range(40) if k != bins[0]]
    assert bins[0] not in bins[1:]
    assert max(loads) - min(loads) <= 0.01 * sum(small) / 39


def test_shards_keep_groups_and_number_rows(spark):
    rows = spark.range(5000).select(
        F.lit("old").alias("shard"), F.lit("old").alias("slot"), F.col("id"), F.when(F.col("id") < 1500, 7).otherwise(F.col("id")).cast("long").alias("g"), F.lit(10).alias("n")
    )
    placed = shards.with_slots(shards.with_shards(rows, "g", "n", 8), ["id"], cell_rows=100)
    assert placed.where("g = 7").select("shard").distinct().count() == 1
    for r in placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect():
        assert r.n == r.m + 1 == r.d
    empty = rows.where("id < 0")
    assert shards.with_slots(shards.with_shards(empty, "g", "n", 8), ["id"]).count() == 0


def test_only_full_conversations_stay(spark, capsys):
    """Invented chats: 1 is a start of 2, 3 equals 2, 4 differs in its first turn, 5 has odd rows."""
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    turns += [(c, k, r, t) for c in (2, 3) for k, r, t in [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "bye")]]
    turns += [(4, 0, "user", "hey"), (4, 1, "assistant", "hello"), (5, None, None, None), (5, 1, "user", "x"), (5, 1, "user", "x")]
    turns += [(None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("place", F.lit(1))
    kept = {r.conv_id: (r.n_turns, r.n_copies) for r in chat.maximal_conversations(table).collect()}
    assert kept == {2: (3, 2), 4: (2, 1), 5: (2, 1)}
    chat.maximal_conversations(table).explain()
    assert "LeftAnti" in capsys.readouterr().out
    texts = {r.conv_id: r.text for r in chat.render(table).collect()}
    assert texts[1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert texts[5] == "<|im_start|>user\n<|im_end|>\n<|im_start|>user\nx<|im_end|>\n"
    assert chat.maximal_conversations(table.where("false")).count() == 0


def test_fingerprints_follow_edits(spark):
    draw = random.Random(2)
    words = [f"word{draw.randint(0, 999)}" for _ in range(800)]
    text, other = " ".join(words), " ".join(reversed(words))
    edited = " ".join(words[:300] + ["new"] * 3 + words[305:])
    rows = [(text, text), (text, edited), (text, other), (None, ""), ("a" * 50_000, "a" * 50_000), ("", text)]
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b")
    )
    same, near, far, empty, long, none = [r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect()]
    assert (same, empty, long, none) == (1, 1, 1, 0)
    assert near > 0.8 and far < 0.3
