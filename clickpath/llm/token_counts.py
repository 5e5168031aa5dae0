"""Token counts of a sentencepiece model, without keeping any token.

A piece of the model never continues past a space that follows another
character, so a text can be cut before every such space and the counts of the
parts add up. Only parts not met before are encoded, in batches of equal size
in bytes; a very long text is cut like any other, so no call grows with it.
The cut is checked against the model's pieces when it is loaded: a model with
pieces that run across such a space has its texts encoded whole.

Edge cases: a null text counts as an empty one and has no tokens. Repeated
rows are counted one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import text as tx

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
BATCH_BYTES = 1 << 18
REMEMBERED = 400_000

_SPACE = "▁"
_PART = re.compile(r" +[^ ]+(?: +\Z)?")


class PieceCounter:
    """Counts tokens of texts, remembering the counts of the parts it has seen."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.whole = any(re.search(f"[^{_SPACE}]{_SPACE}", name) for name in names) or any(
            self.pieces.encode(a) != self.pieces.encode(b) for a, b in (("a b", f"a{_SPACE}b"), (" a", f"{_SPACE}a"))
        )
        self.seen: dict[str, int] = {}

    def _parts(self, text: str) -> list[str]:
        """The text cut before every space that follows another character, without that space."""
        if self.whole:
            return [text]
        text = text.replace(_SPACE, " ")
        if not text.strip(" "):
            return [text]
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        # Spaces at the end belong to the last part, which alone would count as no text.
        return [part[1:] for part in _PART.findall(" " + text)]

    def _learn(self, parts: Iterable[str]) -> None:
        batch, size = [], 0
        for part in parts:
            batch.append(part)
            size += len(part)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        if batch:
            self.seen.update(zip(batch, map(len, self.pieces.encode(batch, num_threads=1)), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        parts = [self._parts(text) for text in texts]
        self._learn(set().union(*parts) - self.seen.keys())
        return [sum(map(self.seen.__getitem__, part)) for part in parts]


@lru_cache(maxsize=1)
def counter_of(model: bytes) -> PieceCounter:
    """The counter of a model; a Python worker builds it once for all its tasks."""
    return PieceCounter(model)


def with_token_counts(docs: DataFrame, model: bytes, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``name``.

    ``model`` is the content of a sentencepiece model file; begin and end
    tokens are not counted.
    """

    @F.arrow_udf("long")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_of(model)
        for column in columns:
            _, offsets = tx.string_parts(column)
            found: list[int] = []
            for low, high in tx.slices(offsets):
                texts = column.slice(low, high - low).fill_null("").to_pylist()
                found += counter.count(texts)
            yield pa.array(found, pa.int64())

    return docs.withColumn(name, counted("text"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = tx.documents(spark, tables_dir).select("doc_id", "text", size.alias("n_bytes"))
    return with_token_counts(docs, model).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
