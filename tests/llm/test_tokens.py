"""Encoding, decoding and counting agree with the libraries, on invented odd texts and on real words."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickpath.llm import bpe, token_counts

# Invented pieces that meet the rules' borders: runs of spaces, contractions, special strings, marks, digits.
PIECES = [*"abceinrstTH  \n\t'!?.,012", "'s", "'ll", "é", "漢字", "😀", "\xa0", " ", "aaaa", "    ", "<|endoftext|>",
          "ing", "tion", "▁", "\r\n", "\x85", "²", "\x00", "the quick brown fox"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(7)
    return ["", " ", "   ", "a ", " a", "\n", *("".join(draw.choices(PIECES, k=draw.randint(1, 50))) for _ in range(n))]


def test_encoding_equals_the_library():
    definition = bpe.read_definition()
    codec, library = bpe.Codec(definition), Tokenizer.from_str(definition)
    texts = odd_texts(1500)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert codec.decode(ids) == text


def test_counts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        model = file.read()
    counter, library = token_counts.PieceCounter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts(1500)
    assert counter.count(texts) == [len(x) for x in library.encode(texts, num_threads=1)]


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "one two"), (2, "word " * 50_000)]])
def test_tables_with_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids")
    found = bpe.with_tokens(docs, bpe.read_definition()).collect()
    assert sorted(r.decoded for r in found) == sorted(t or "" for _, t in rows)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        counted = token_counts.with_token_counts(docs, file.read()).collect()
    assert all((r.n_tokens == 0) == (not r.text) for r in counted)
    assert len(counted) == len(rows)
