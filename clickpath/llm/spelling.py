"""Spelling variants of the words of a corpus: words one edit apart, led back to the most frequent form.

Every word is a path from the root of a trie and, read backwards, one of a trie
of reversed words. A node's number is the hash of its path, so that tasks number
the same node alike without sharing a table. A pair of numbers (node of the
beginning, node of the end) with one character left out in between is the same
for two words exactly if they differ in that character at most; with nothing
left out it names a whole word, which meets the words that have one character
more there. So a plain grouping by pairs finds all neighbours, and a group holds
no more words than the alphabet has letters, however frequent the words are.

Edge cases: null words are left out. Words are compared by code points. Equal
frequencies are decided by code-point order. An empty table gives an empty
result. Two different parts of words have the same number with a chance of
about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm import text as tx
from clickpath.operators.paths import url_dictionary
from clickpath.runtime import work_table

LEAST_LENGTH, LEAST_COUNT = 5, 3
RATIO = 2

WORD = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BATCH_BYTES = 1 << 18
_VALUES = tx.splitmix(np.arange(256))


def words(docs: DataFrame) -> DataFrame:
    """One row per run of Latin letters in each text: doc_id, word. Only A-Z are lower-cased."""
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(WORD), 0)).alias("word"))


def word_counts(found: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Frequent words with ``n``, how often each occurs, and ``id``, their rank in code-point order."""
    counted = (
        found.where(F.char_length("word") >= least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )
    counted = work_table(counted, "word-counts")
    ranked = url_dictionary(counted.select(F.col("word").alias("fullurl")))
    return work_table(counted.join(ranked.withColumnRenamed("fullurl", "word"), "word"), "ranked-words")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of trie nodes around every character (``skips``) and around every border of each word."""
    for batch in batches:
        raw, offsets = tx.string_parts(batch.column("word"))
        ids, counts = (batch.column(c).to_numpy() for c in ("id", "n"))
        # A long word makes as many pairs as it has characters, so it may need batches of its own.
        for low, high in tx.slices(offsets, _BATCH_BYTES):
            data, at = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            word = np.searchsorted(at, starts, side="right") - 1
            begin, end = at[word], at[word + 1]

            def node(start: np.ndarray, stop: np.ndarray, data: np.ndarray = data) -> np.ndarray:
                return tx.hash_spans(data, start, stop, _VALUES).view(np.int64)

            after = np.append(starts[1:], len(data))
            before, letter = node(begin, starts), node(starts, after)
            # Of a run of equal letters only the last counts as inserted, so that a pair of words meets once.
            inserted = np.append(letter[1:] != letter[:-1], True) | (after == end)
            rows = np.arange(low, high)
            owner = np.concatenate((word + low, word + low, rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((before, before, node(at[:-1], at[1:])))),
                    pa.array(np.concatenate((node(after, end), node(starts, end), node(at[1:], at[1:])))),
                    pa.array(np.repeat(np.array([True, False]), [len(word), len(word) + len(rows)])),
                    pa.array(np.concatenate((inserted, np.zeros(len(word) + len(rows), bool)))),
                    pa.array(ids[owner]),
                    pa.array(counts[owner]),
                ],
                names=["prefix_node", "suffix_node", "skips", "inserted", "id", "n"],
            )


def near_words(counted: DataFrame) -> DataFrame:
    """Per word with neighbours: ``id``, ``n_near`` and the most frequent neighbour as ``near_id``, ``near_n``."""
    pairs = counted.select("word", "id", "n").mapInArrow(
        _pairs, "prefix_node long, suffix_node long, skips boolean, inserted boolean, id long, n long"
    )
    member = F.struct((-F.col("n")).alias("order"), "id", "skips", "inserted")
    # One word for each letter of the alphabet at most, and the word without that letter.
    groups = pairs.groupBy("prefix_node", "suffix_node").agg(F.collect_list(member).alias("members"))
    groups = groups.where((F.size("members") > 1) & F.exists("members", lambda m: m["skips"]))

    def neighbours(word):
        return F.filter("members", lambda m: (m["id"] != word["id"]) & F.when(
            word["skips"], m["skips"] | word["inserted"]).otherwise(m["inserted"]))

    met = groups.select(F.explode(F.transform("members", lambda w: F.struct(
        w["id"].alias("id"), F.size(neighbours(w)).alias("near"),
        F.array_min(F.transform(neighbours(w), lambda m: F.struct(m["order"], m["id"]))).alias("best")))).alias("w"))
    return met.select("w.*").where("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    ).select("id", "n_near", F.col("best.id").alias("near_id"), (-F.col("best.order")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root_id``: the end of the chain of forms that starts at each word with a form.

    ``forms`` has ``id`` and ``form_id``. Every round doubles the steps taken, and a
    form is at least twice as frequent as its word, so a few rounds are enough.
    """
    up = forms.select("id", F.col("form_id").alias("root_id"))
    while True:
        further = up.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next"))
        up = work_table(up.join(further, "root_id", "left"), "roots")
        done = up.where("_next is not null").isEmpty()
        up = up.select("id", F.coalesce("_next", "root_id").alias("root_id"))
        if done:
            return up


def spelling_variants(
    found: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Every frequent word with its likely right form, from a table with one row per occurrence in ``word``.

    ``form`` is the most frequent word one inserted, deleted or replaced
    character away, if it is at least ``ratio`` times as frequent; ``root`` is
    where following the forms ends (the word itself without a form).
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counted = word_counts(found, least_length, least_count)
    near = work_table(counted.join(near_words(counted), "id", "left"), "near-words")
    has_form = F.col("near_n") >= ratio * F.col("n")
    formed = near.where(has_form).select("id", F.col("near_id").alias("form_id"), F.col("near_n").alias("form_n"))
    names = counted.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    root_names = counted.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    formed = formed.join(roots(formed), "id").join(names, "form_id").join(root_names, "root_id")
    return near.join(formed, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )
