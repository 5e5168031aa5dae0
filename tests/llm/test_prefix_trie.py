"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from clickpath.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn long, role string, text string"


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
            if depth:
                children[tuple(talk[: depth - 1])].add(tuple(talk[:depth]))

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children[node]]
        words = len(node[-1][1].split()) if node else 0
        return (len(members[node]) - 1) * words + sum(p[0] for p in parts), sum(p[1] for p in parts) or 1

    rows = set()
    for node, ids in list(members.items()):
        ends = sorted(i for i in ids if len(talks[i]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        saved, leaves = below(node)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, digest))
    return rows


def test_trie_equals_one_built_turn_by_turn(spark):
    draw = random.Random(4)
    # Made-up turns over few texts, so that conversations share starts, repeat and are prefixes of others.
    turn = [("user", "a b"), ("user", "c"), ("", ""), ("assistant", "a b")]
    talks = {i: [draw.choice(turn[: 2 + i % 3]) for _ in range(draw.randrange(6))] for i in draw.sample(range(5000), 400)}
    talks |= {i: [turn[0], turn[1]] for i in range(6000, 9000)}
    rows = [(i, k, role or None, text or None) for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x")], TURNS).selectExpr("*", "1 as depth", "'x' as a")
    found = prefix_trie.conversation_trie(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    assert found.columns == COLUMNS
    got = [tuple(r) for r in found.collect()]
    want = expected(talks)
    assert len(got) == len(want) and set(got) == want


def test_turn_order_and_repeated_rows(spark):
    rows = [(1, 2, "user", "late"), (1, None, "user", "first"), (2, 0, "user", "first"), (2, 0, "user", "first")]
    found = {(r.conv_id, r.depth): r for r in prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (2, 2)}
    assert found[2, 2].parent_conv_id == 1 and found[1, 1].n_convs == 2 and found[1, 0].saved_tokens == 1


def test_long_lists_are_read_in_parts(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        talks = {i: [("user", str(i % 3))] for i in range(200)}
        turns = spark.createDataFrame([(i, 0, *talk[0]) for i, talk in talks.items()], TURNS)
        assert {tuple(r) for r in prefix_trie.conversation_trie(turns).collect()} == expected(talks)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    found = prefix_trie.conversation_trie(spark.createDataFrame([], TURNS))
    assert found.columns == COLUMNS and found.isEmpty()
