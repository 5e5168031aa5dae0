"""Merge rounds over arrays give the sentencepiece library's tokens and texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from clickpath.llm import pieces
from tests.llm.test_tokens import odd_texts


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def test_encoding_and_decoding_equal_the_library(model, library):
    codec, draw = pieces.PieceCodec(model), random.Random(3)
    # Invented texts: letters that repeat, letters outside the vocabulary, and long runs without a space.
    texts = odd_texts(1500) + ["".join(draw.choices("ab ctheino\n ", k=200)) for _ in range(500)]
    texts += ["".join(chr(draw.randrange(32, 0x3000)) for _ in range(60)) for _ in range(500)]
    texts += ["a" * 5000, "the" * 3000, " " * 300 + "x" + " " * 300, "\U00010348" * 2000]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_eos=True)
        assert ids.tolist() == expected, repr(text)
        assert codec.decode(ids) == library.decode(expected)


def test_any_ids_decode_as_in_the_library(model, library):
    codec, draw = pieces.PieceCodec(model), random.Random(5)
    for _ in range(3000):
        ids = draw.choices([0, 1, 2, *range(3, 270), *draw.sample(range(32_000), 50)], k=draw.randrange(8))
        assert codec.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def test_words_are_forgotten_in_time(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 2)
    codec = pieces.PieceCodec(model)
    for text in ["one two three four", "five one six", "one"]:
        assert codec.encode([text])[0].tolist() == library.encode(text, add_eos=True)
    assert len(codec.seen) == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "one two"), (2, "word " * 50_000), (3, "")]])
def test_tables_with_odd_rows(spark, model, library, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "'x' as n_tokens")
    coded = pieces.with_decoded(pieces.with_pieces(docs, model), model).collect()
    assert sorted(r.decoded for r in coded) == sorted(text or "" for _, text in rows)
    found = pieces.with_piece_digests(docs, model).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
