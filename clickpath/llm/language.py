"""Language identification with string kernels.

Two texts are alike as far as they share character n-grams: the blended
spectrum kernel counts the distinct runs of one to three bytes (of the
lower-cased letters, with word limits) that occur in both, divided by the
geometric mean of their own counts. Runs are hashed into a fixed number of
slots, so a text is one row of ones and zeros and many texts are compared with
the landmark texts by a single matrix product. Nystrom's method turns those
likenesses into coordinates, and kernel ridge regression fits one score per
language on them, each against all the others.

Edge cases: a null text, or one without any letter, is of no language: ``und``
with score 0. Rows with a null language are not learned from. With one known
language, every text with a letter gets it. Without any, all are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import text as tx

UNKNOWN = "und"
SLOTS = 1 << 13
SAMPLE_ROWS = 3_000
LANDMARKS = 128
_BLOCK = 64

_KEPT = np.full(256, 32, np.uint64)
_KEPT[97:123] = np.arange(97, 123)
_KEPT[65:91] = np.arange(97, 123)
_KEPT[128:] = np.arange(128, 256)


def presence(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Per block of rows: first row, row after the last, and which slots each text fills."""
    raw, offsets = tx.string_parts(column)
    for low, high in tx.slices(offsets):
        for a in range(low, high, _BLOCK):
            b = min(a + _BLOCK, high)
            part = _KEPT[raw[offsets[a] : offsets[b]]]
            row = np.repeat(np.arange(b - a) * SLOTS, np.diff(offsets[a : b + 1]))
            found = np.zeros((b - a) * SLOTS, np.float32)
            run = part
            for length in (1, 2, 3):
                if length > 1:
                    run = (run[:-1] << np.uint64(8)) | part[length - 1 :]
                n = len(run)
                if not n:
                    break
                slot = ((run + np.uint64(length << 32)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)
                within = row[:n] == row[length - 1 :]
                found[(row[:n] + slot.astype(np.int64))[within]] = 1
            yield a, b, found.reshape(b - a, SLOTS)


@dataclass
class KernelModel:
    """Landmark rows and the weights that turn likeness to them into one score per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def likeness(self, rows: np.ndarray) -> np.ndarray:
        own = np.sqrt(np.maximum(rows.sum(1), 1))
        return (rows @ self.landmarks.T) / own[:, None]

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each text and its share of all scores (0 to 1)."""
        best, share = np.zeros(len(column), np.int64), np.zeros(len(column))
        for a, b, rows in presence(column):
            scores = self.likeness(rows) @ self.weights[:-1] + self.weights[-1]
            odds = np.exp(np.clip(6 * scores, -30, 30))
            best[a:b] = scores.argmax(1)
            share[a:b] = odds.max(1) / odds.sum(1)
        return best, share


def fit(texts: pa.Array, languages: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3) -> KernelModel:
    """Kernel ridge regression of every language against the others; landmarks are spread over the languages."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], np.int64)
    if not names:
        return KernelModel([], np.zeros((0, SLOTS), np.float32), np.zeros((1, 0)))
    each = -(-landmarks // len(names))
    chosen = np.concatenate([np.flatnonzero(target == k)[:each] for k in range(len(names))])
    marks = np.concatenate([rows for _, _, rows in presence(texts.take(pa.array(chosen)))])
    marks /= np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))
    model = KernelModel(names, marks, np.zeros((len(marks) + 1, len(names))))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    project = vectors[:, kept] / np.sqrt(values[kept])
    near = np.concatenate([model.likeness(rows) for _, _, rows in presence(texts)]) @ project
    near = np.hstack([near, np.ones((len(near), 1))])
    wanted = np.eye(len(names))[target] * 2 - 1
    # Every language counts alike, however many texts it has.
    weight = (1 / np.bincount(target, minlength=len(names)))[target][:, None]
    left = near.T @ (near * weight) + ridge * np.eye(near.shape[1])
    solved = np.linalg.solve(left, near.T @ (wanted * weight))
    model.weights = np.vstack([project @ solved[:-1], solved[-1:]])
    return model


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> KernelModel:
    """Fit on about ``sample_rows`` documents with a known language, chosen per language by a hash of their id.

    A rare language keeps as many of its documents as a frequent one.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit(pa.array([], pa.string()), [])
    each = sample_rows / len(counts)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, int(1e6 * min(1.0, each / n)) + 1)])
    rows = known.where(draw < F.element_at(limit, F.col("lang"))).select("text", "lang").toArrow()
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def with_language(docs: DataFrame, model: KernelModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the predicted language and its score in two columns; ``und`` and 0 for texts without a letter."""
    if not model.languages:
        return docs.withColumns({names[0]: F.lit(UNKNOWN), names[1]: F.lit(0.0)})

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array(model.languages)
        for column in columns:
            best, share = model.predict(column)
            yield pa.StructArray.from_arrays([languages.take(pa.array(best)), pa.array(share)], names=["lang", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_found", predicted(F.lower("text")))
        .withColumns({
            names[0]: F.when(letter, F.col("_found.lang")).otherwise(UNKNOWN),
            names[1]: F.when(letter, F.col("_found.score")).otherwise(0.0),
        })
        .drop("_found")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one quarter of the ids is held out from learning."""
    docs = tx.documents(spark, tables_dir)
    learn = tx.learning_fold("doc_id", 4, 2)
    model = train(docs.where(learn))
    return with_language(docs.select("doc_id", "text", (~learn).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
