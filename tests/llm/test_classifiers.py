"""Held-out accuracy of the classifiers, and their results for odd rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clickpath.llm import language, language_model, quality


def test_quality_is_learned(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    found = quality.quality_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_is_learned(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98


@pytest.mark.parametrize("rows", [[], [(1, None, None), (1, None, None), (None, "123 !", "en"), (2, "word " * 40_000, "en")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 0)], "doc_id long, quality int")
    scores = quality.with_quality(docs, quality.train(docs, labels), "good").collect()
    assert [r.good for r in scores] == [0.5] * len(rows)
    assert all(r.score == "own" for r in scores)
    found = language.with_language(docs, language.train(docs)).collect()
    assert sorted(r.lang_pred for r in found) == sorted("en" if "word" in (t or "") else "und" for _, t, _ in rows)


def test_language_model_scores(spark):
    """Word frequencies by hand for a corpus of five tokens; repeated and empty texts."""
    learn = spark.createDataFrame([(1, "A b"), (2, "a")], "doc_id long, text string")
    docs = spark.createDataFrame([(3, "a x"), (3, "a x"), (4, None), (5, "")], "doc_id long, text string")
    found = {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in
             language_model.with_log_probability(docs, learn).collect()}
    log10 = math.log10
    all_words = log10(5 + 0.1 * 4)
    end = log10(2.1) - all_words
    both = round(end + log10(2.1) + log10(0.1) - 2 * all_words, 9)
    assert found == {(3, 3, 2, 5, both), (4, 1, 1, 5, round(end, 9)), (5, 1, 1, 5, round(end, 9))}


@pytest.mark.parametrize("vocabulary", [3, 4, 1000])
def test_the_end_token_counts_in_few_long_texts(spark, vocabulary):
    """Word frequencies by hand where every word is more frequent than the end of a text."""
    learn = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    docs = learn.selectExpr("doc_id", "text", "1 AS score", "'x' AS n_tokens")
    row = language_model.with_log_probability(docs, learn, vocabulary).first()
    total = 31 + 0.1 * 5
    assert (row.n_tokens, row.n_known, row.train_tokens) == (31, 31, 31)
    assert row.base_score == pytest.approx(30 * math.log10(10.1 / total) + math.log10(1.1 / total))


def test_language_model_with_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = language_model.with_log_probability(docs, docs.limit(0)).collect()
    assert {(r.doc_id, r.n_known, round(r.base_score, 9)) for r in found} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert all(r.score <= 0 for r in found)
    assert language_model.with_log_probability(docs.limit(0), docs).isEmpty()


def test_language_model_uses_context(spark):
    """Invented text with a fixed order of words is likelier than under word frequencies alone."""
    learn = spark.createDataFrame([(k, "red green blue black " * 30) for k in range(20)], "doc_id long, text string")
    row = language_model.with_log_probability(learn.limit(1), learn).first()
    assert row.score > 0.5 * row.base_score
