"""Finding documents that contain benchmark items, also edited or paraphrased ones.

Runs of four words of the benchmark are looked up in every document, however
often they occur. Around each place where a run occurs, the item and the document
are aligned word by word (Smith-Waterman: +1 for an equal word, -1/2 for a
different, missing or extra one). The score is the best alignment's sum divided
by the item's length, so 1 is an exact copy and 0.5 has about two thirds of the
words in place. Where a common phrase is all they share, too few of the item's
words are near to reach the least score, and no alignment is needed.

Edge cases: null texts and texts without words match nothing. An item with
fewer than four words is searched for as a whole. Repeated rows give one result
row; repeated item ids count as different texts of one item and the best one is
reported. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import text as tx
from clickpath.runtime import work_table

SEED_WORDS = 4
LEAST_SCORE = 0.5
_PENALTY = 0.5
_FILTER_WORDS = 1 << 17
_REACH = 64


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its sum and the place in ``passage`` where it ends."""
    column = np.arange(len(passage) + 1) * _PENALTY
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above - _PENALTY, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1.0, -_PENALTY))
        above = np.maximum.accumulate(row + column) - column
        at = int(above.argmax())
        if above[at] > best:
            best, end = float(above[at]), at
    return best, end


def _seeds(benchmark: DataFrame, words: int) -> DataFrame:
    """item_id, words (hashes of all its words), gram and place of every run of words of each item."""

    @F.arrow_udf("struct<words:array<long>,grams:array<long>>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            own, grams = [], []
            for low, high, found, at in tx.hashed_words(column):
                for k in range(high - low):
                    own.append(found[at[k] : at[k + 1]].astype(np.int64))
                    grams.append(tx.shingles(found[at[k] : at[k + 1]], words).astype(np.int64))
            kind = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays([pa.array(own, kind), pa.array(grams, kind)], ["words", "grams"])

    items = benchmark.select("item_id", cut("text").alias("_cut")).select("item_id", "_cut.*").where("size(words) > 0")
    return items.select("item_id", "words", F.posexplode("grams").alias("place", "gram"))


def _filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has two bits set for each run of words; built by Spark, at most 2^17 numbers."""
    slots = seeds.select(F.explode(F.array("gram", F.shiftright("gram", 23))).alias("bit"))
    slots = slots.select(F.pmod("bit", F.lit(64 * _FILTER_WORDS)).alias("bit"))
    rows = slots.groupBy(F.shiftright("bit", 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    found = rows.toArrow()
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _touched(docs: DataFrame, bitmap: np.ndarray, lengths: list[int]) -> DataFrame:
    """Documents with a run of words that passes the bitmap: doc_id, word hashes, and those runs with their places."""

    def passes(grams: np.ndarray) -> np.ndarray:
        found = np.ones(len(grams), bool)
        for bits in (grams.view(np.uint64), (grams.view(np.int64) >> 23).view(np.uint64)):
            bits = bits & np.uint64(64 * _FILTER_WORDS - 1)
            found &= (bitmap[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) > 0
        return np.flatnonzero(found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for batch in batches:
            ids, rows = batch.column(0), []
            for low, high, words, at in tx.hashed_words(batch.column(1)):
                for size in lengths:
                    if len(words) < size:
                        continue
                    grams = tx.shingles(words, size)
                    hits = passes(grams)
                    row = np.searchsorted(at, hits, side="right") - 1
                    within = hits + size <= at[row + 1]
                    hits, row = hits[within], row[within]
                    for k in np.unique(row):
                        own = hits[row == k]
                        rows.append((low + int(k), words[at[k] : at[k + 1]], grams[own], own - at[k]))
            if rows:
                which, *parts = zip(*rows)
                arrays = [pa.array([x.astype(np.int64) for x in part], lists) for part in parts]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(which)), *arrays], ["doc_id", "words", "grams", "places"])

    schema = "doc_id long, words array<long>, grams array<long>, places array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE, seed_words: int = SEED_WORDS
) -> DataFrame:
    """doc_id, item_id, score, first_word and last_word of every benchmark item found in a document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Words are numbered from 0.
    """
    seeds = work_table(_seeds(benchmark, seed_words), "benchmark-seeds")
    lengths = [r[0] for r in seeds.select(F.least(F.size("words"), F.lit(seed_words))).distinct().collect()]
    touched = _touched(docs, _filter(seeds), sorted(lengths)).withColumn("row", F.monotonically_increasing_id())
    touched = work_table(touched, "seeded-documents")
    hits = touched.select("row", F.explode(F.arrays_zip("grams", "places")).alias("_hit")).select(
        "row", F.col("_hit.grams").alias("gram"), F.col("_hit.places").alias("at")
    )
    shift = F.col("at") - F.col("place")
    near = (
        hits.join(seeds.select("gram", "item_id", "place"), "gram")
        .select("row", "item_id", F.floor(shift / _REACH).alias("part"))
        .distinct()
    )

    @F.arrow_udf("struct<score:double,first_word:long,last_word:long>")
    def compared(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for items, texts, parts in batches:
            found = []
            for item, words, part in zip(items, texts, parts.to_pylist()):
                item, words = item.values.to_numpy(), words.values.to_numpy()
                spare = len(item) // 2 + 8
                start = max(0, part * _REACH - spare)
                passage = words[start : (part + 1) * _REACH + len(item) + spare]
                if np.isin(item, passage).sum() < least_score * len(item):
                    found.append((None, None, None))
                    continue
                total, end = align(item, passage)
                back = align(item[::-1], passage[:end][::-1])[1]
                found.append((total / len(item), start + end - back, start + end - 1))
            fields = zip(*found) if found else ((), (), ())
            types = (pa.float64(), pa.int64(), pa.int64())
            arrays = [pa.array(f, t) for f, t in zip(fields, types)]
            yield pa.StructArray.from_arrays(arrays, ["score", "first_word", "last_word"])

    items = seeds.where("place = 0").select("item_id", F.col("words").alias("item"))
    found = (
        near.join(items, "item_id")
        .join(touched.select("row", "doc_id", "words"), "row")
        .select("doc_id", "item_id", compared("item", "words", "part").alias("_best"))
        .where(F.col("_best.score") >= least_score)
    )
    best = found.groupBy("doc_id", "item_id").agg(F.max("_best").alias("_best"))
    return best.select("doc_id", "item_id", "_best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the documents, with its score and place."""
    return contaminated(tx.documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
