"""Groups of near copies equal those of a brute-force comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from clickpath.llm import jaccard

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(d for (d, _), h in zip(rows, group) if h == g) for g in group}
    return {(d, len(s), least[g]) for (d, _), s, g in zip(rows, sets, group)}


def near_copies(draw, groups, copies):
    """Invented texts of random words, each with versions that have some words changed."""
    rows = [(9001, None), (9002, ""), (9003, " \n"), (9004, "two words"), (9005, "Two  words"), (9006, "two words more")]
    for _ in range(groups):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(5, 160))]
        for _ in range(copies):
            words = [w if draw.random() > 0.02 else "changed" for w in base][: len(base) - draw.randint(0, 6)]
            rows.append((len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("size, percent, groups, copies", [(4, 85, 12, 8), (5, 80, 2, 40)])
def test_groups_equal_brute_force(spark, size, percent, groups, copies):
    rows = near_copies(random.Random(groups), groups, copies)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as node", "2 as piece")
    found = jaccard.similar_groups(docs, size, percent)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, size, percent)


def test_bands_hold_all_possible_partners():
    for percent in (80, 85):
        edges = jaccard.size_bands(percent)
        for small in range(1, 3000):
            band = (edges <= small).sum()
            assert (edges <= small * 100 // percent).sum() <= band + 1


def test_unrelated_texts_share_no_piece():
    draw = np.random.default_rng(2)
    texts = [np.unique(draw.integers(0, 1 << 64, 700, dtype=np.uint64)) for _ in range(200)]
    pieces = np.concatenate([np.unique(jaccard.set_pieces(s, 80)) for s in texts])
    assert len(np.unique(pieces)) == len(pieces)


def test_linked_sets_share_a_piece():
    draw = np.random.default_rng(3)
    for percent in (80, 85):
        for size in list(range(5, 60)) * 20 + [400, 3000]:
            base = draw.integers(0, 1 << 64, size, dtype=np.uint64)
            dropped = draw.integers(0, size * (100 - percent) // 100 + 1)
            other = base[dropped:]
            assert len(other) * 100 >= size * percent
            found = [jaccard.set_pieces(np.sort(s), percent) for s in (base, other)]
            assert not dropped or len(np.intersect1d(*found))


def test_sketches_never_overstate_the_difference():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 62, 1100).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[:n], draw.integers(0, 1 << 62, 20).astype(np.uint64)])) for n in range(300, 1100, 50)]
    sketches = jaccard.Sketches([jaccard.parity_sketch(s) for s in sets])
    x, y = (k.ravel() for k in np.indices((len(sets), len(sets))))
    real = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(x, y)])
    found = sketches.apart(x, y)
    assert (found <= real).all()
    assert found.sum() > 0.3 * real.sum()


def test_empty_table(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
