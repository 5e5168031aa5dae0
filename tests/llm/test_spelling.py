"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickpath.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    # Invented words over few letters, so that many are one edit apart and letters repeat.
    found = ["".join(draw.choices("abéÿ", k=draw.randint(4, 7))) for _ in range(6000)]
    found += ["aaaaaa"] * 40 + ["aaaaa"] * 9 + ["aaaaaaaaaa" * 300] * 3 + ["aaaaaaaaaa" * 299 + "aaaaaaaaa"] * 7
    table = spark.createDataFrame([(w,) for w in [*found, None]], "word string")
    counts = {w: n for w, n in Counter(found).items() if len(w) >= 5 and n >= 3}
    rows = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(rows) == len(counts) and set(rows) == expected(counts)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "The naïve-ÉCLAIR 3rd"), (1, None), (None, ""), (2, "漢 a")], "doc_id long, text string")
    rows = [tuple(r) for r in spelling.words(docs).collect()]
    assert sorted(rows) == [(1, "naïve"), (1, "rd"), (1, "the"), (1, "Éclair"), (2, "a")]


def test_empty_table(spark):
    found = spelling.spelling_variants(spark.createDataFrame([], "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()


def test_ratio_below_two_is_refused(spark):
    with pytest.raises(ValueError, match="twice"):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), ratio=1)
