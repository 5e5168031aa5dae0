"""Text quality from a generalised additive model with pairwise interactions.

Every text is described by a few counts of its bytes and words. The model adds
one table lookup per feature and one per chosen pair of features and squashes
the sum to a probability. The tables are learned by cyclic boosting: each round
visits the features in turn and adds a small step function (a tree of at most
three leaves) fitted to what is still unexplained; then the pairs that explain
most of the rest get tables of their own, built from trees that cut both axes.

Edge cases: a null text counts as an empty one and gets a score like any other.
Repeated rows are scored one by one. Labels other than 0 and 1, null labels and
documents with contradicting labels are not learned from. Without usable labels
every score is 0.5. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import text as tx

FEATURES = (
    "log_bytes", "upper", "digit", "newline", "stop", "mark", "symbol", "bar", "non_ascii",
    "word_length", "distinct_words", "distinct_triples",
)
SAMPLE_ROWS = 50_000

_LETTER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _STOP, _MARK, _SYMBOL, _BAR, _HIGH, _CLASSES = range(11)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL)
    classes[128:] = _HIGH
    for low, high, kind in ((97, 122, _LETTER), (65, 90, _UPPER), (48, 57, _DIGIT), (9, 13, _SPACE)):
        classes[low : high + 1] = kind
    for chars, kind in ((" ", _SPACE), ("\n", _NEWLINE), (".,;:'\"-()", _STOP), ("!?", _MARK), ("|", _BAR)):
        classes[[ord(c) for c in chars]] = kind
    return classes


_CLASS = _byte_classes()


def describe(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text."""
    raw, offsets = tx.string_parts(column)
    out = np.zeros((len(column), len(FEATURES)))
    for low, high, words, at in tx.hashed_words(column):
        part = raw[offsets[low] : offsets[high]]
        size = np.diff(offsets[low : high + 1])
        row = np.repeat(np.arange(high - low), size)
        counts = np.bincount(row * _CLASSES + _CLASS[part], minlength=(high - low) * _CLASSES).reshape(-1, _CLASSES)
        total = np.maximum(size, 1)
        n_words = np.diff(at)
        out[low:high, 0] = np.log1p(size)
        out[low:high, 1] = counts[:, _UPPER] / np.maximum(counts[:, _UPPER] + counts[:, _LETTER], 1)
        kinds = (_DIGIT, _NEWLINE, _STOP, _MARK, _SYMBOL, _BAR, _HIGH)
        out[low:high, 2:9] = counts[:, kinds] / total[:, None]
        out[low:high, 9] = (size - counts[:, _SPACE] - counts[:, _NEWLINE]) / np.maximum(n_words, 1)
        for k in range(high - low):
            own = words[at[k] : at[k + 1]]
            if len(own):
                triples = tx.shingles(own, 3)
                out[low + k, 10] = len(np.unique(own)) / len(own)
                out[low + k, 11] = len(np.unique(triples)) / len(triples)
    return out


def _step(gain_sum: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """The step function of at most three leaves that best follows the mean gradient over ordered bins."""
    low, high, leaves = 0, len(gain_sum), []
    spans = [(low, high)]
    while spans and len(leaves) + len(spans) < 3:
        best = None
        for a, b in spans:
            g, w = np.cumsum(gain_sum[a:b]), np.cumsum(weight[a:b])
            if b - a < 2:
                continue
            left = g[:-1] ** 2 / (w[:-1] + smooth)
            right = (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + smooth)
            gains = left + right - g[-1] ** 2 / (w[-1] + smooth)
            k = int(np.argmax(gains))
            if gains[k] > 1e-9 and (best is None or gains[k] > best[0]):
                best = (gains[k], (a, b), a + k + 1)
        if best is None:
            break
        spans.remove(best[1])
        spans += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(gain_sum))
    for a, b in spans:
        out[a:b] = gain_sum[a:b].sum() / (weight[a:b].sum() + smooth)
    return out


def _quadrants(gain_sum: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best cut of both axes: how much it explains and the value of each cell."""
    g, w = gain_sum.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for s in (g, w):
        a = s[:-1, :-1]
        b, c = s[:-1, -1:] - a, s[-1:, :-1] - a
        parts.append(np.stack([a, b, c, s[-1, -1] - a - b - c]))
    explained = (parts[0] ** 2 / (parts[1] + smooth)).sum(0)
    i, j = np.unravel_index(int(np.argmax(explained)), explained.shape)
    values = parts[0][:, i, j] / (parts[1][:, i, j] + smooth)
    out = np.empty_like(gain_sum)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :] = values[0], values[1]
    out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values[2], values[3]
    return float(explained[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + smooth)), out


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good label for each row of features."""
        total = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, k], side="right")]
        bins = [np.searchsorted(edges, x[:, k], side="right") for k, edges in enumerate(self.coarse)]
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, pairs: int = 4,
    smooth: float = 2.0,
) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1)."""
    if not len(y):
        return AdditiveModel()
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    cuts = lambda n: [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n + 1)[1:-1])) for k in range(x.shape[1])]
    model.edges, model.coarse = cuts(bins), cuts(8)
    fine = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.edges)]
    rough = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.coarse)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, w = unexplained()
            step = rate * _step(np.bincount(fine[k], g, len(table)), np.bincount(fine[k], w, len(table)), smooth)
            table += step
            total += step[fine[k]]

    def cells(i: int, j: int) -> tuple[float, np.ndarray]:
        g, w = unexplained()
        shape = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)
        at = rough[i] * shape[1] + rough[j]
        sums = [np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, w)]
        return _quadrants(*sums, smooth) if min(shape) > 1 else (0.0, np.zeros(shape))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -cells(*p)[0])[:pairs]
    model.pairs = [(i, j, np.zeros((len(model.coarse[i]) + 1, len(model.coarse[j]) + 1))) for i, j in ranked]
    for _ in range(rounds // 3):
        for i, j, table in model.pairs:
            step = rate * cells(i, j)[1]
            table += step
            total += step[rough[i], rough[j]]
    return model


def _described(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        x = describe(column)
        yield pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on about ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1).
    """
    marks = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("_other"))
        .where("label = _other")
        .select(F.col("doc_id").alias("_labelled"), "label")
    )
    known = marks.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1e6 * min(1.0, sample_rows / max(known, 1))))
    described = docs.select("doc_id", "text").where(part).select("doc_id", F.arrow_udf(_described, "array<double>")("text").alias("x"))
    rows = described.join(marks, described.doc_id == marks._labelled).select("x", "label").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy().astype(float))


def with_quality(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with the model's probability of good quality (0 to 1) in column ``name``."""

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.score(describe(column)))

    return docs.withColumn(name, scored("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one third of the ids is held out from learning."""
    docs = tx.documents(spark, tables_dir)
    learn = tx.learning_fold("doc_id", 3, 1)
    model = train(docs.where(learn), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text", (~learn).alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
