"""Benchmark items are found in exact and edited form, and nothing else is."""

from __future__ import annotations

import random

from clickpath.llm.decontamination import contaminated

DRAW = random.Random(3)
ITEM = [f"item{k}" for k in range(30)]


def filler(n):
    return " ".join(f"word{DRAW.randint(0, 300)}" for _ in range(n))


def test_finds_copies_and_leaves_the_rest(spark):
    edited = [w if k % 9 else "other" for k, w in enumerate(ITEM)]
    docs = [
        (1, f"{filler(200)} {' '.join(ITEM)} {filler(50)}"),
        (2, f"{filler(5)} {' '.join(edited).upper()}"),
        (3, filler(300)),
        (4, f"{' '.join(ITEM[:5])} {filler(100)}"),
        (5, None),
        (6, ""),
        (7, "tiny Item"),
        (1, None),
        *[(100 + k, " ".join(ITEM)) for k in range(60)],
    ]
    items = [(10, " ".join(ITEM)), (11, "tiny item"), (12, None), (13, ""), (14, filler(20))]
    found = contaminated(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as row", "0 as score"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    rows = {(r.doc_id, r.item_id): r for r in found}
    assert set(rows) == {(1, 10), (2, 10), (7, 11), *((100 + k, 10) for k in range(60))}
    assert rows[1, 10][2:] == (1.0, 200, 229)
    assert 0.7 < rows[2, 10].score < 1


def test_finds_edited_items_in_many_documents(spark):
    """Made-up items: a long one with every ninth word changed, and a short one with a single run of words left."""
    edited = " ".join(w if k % 9 else "other" for k, w in enumerate(ITEM))
    docs = [(k, f"{filler(20)} {edited} {filler(20)}") for k in range(60)]
    docs += [(100 + k, f"{filler(20)} one two three four other six seven eight") for k in range(60)]
    items = [(10, " ".join(ITEM)), (11, "one two three four five six seven eight")]
    found = contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k + 100 * n, 10 + n) for k in range(60) for n in (0, 1)}
    assert all(r.score > 0.7 for r in found)


def test_common_phrases_are_no_copies(spark):
    docs = [(k, f"{' '.join(ITEM[:6])} {filler(100)}") for k in range(60)]
    found = contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(10, " ".join(ITEM))], "item_id long, text string"),
    )
    assert found.count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs, items).count() == 0
    assert contaminated(spark.createDataFrame([(1, "a b c d e")], docs.schema), items).count() == 0
