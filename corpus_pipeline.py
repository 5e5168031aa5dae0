"""From raw documents to token ids: one pass of the corpus through five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes what a stage returns as a Parquet table in the shared work folder and
reads it back as the next stage's documents. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import bpe, decontamination, jaccard, language, quality
from clickpath.llm.text import documents, learning_fold
from clickpath.runtime import work_table

LEAST_QUALITY = 0.5
LEAST_LANGUAGE_SCORE = 0.4
NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is below one half."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.train(docs.where(learning_fold("doc_id", 3, 1)), labels)
    return quality.with_quality(docs, model, "_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those for which no language is clearly ahead."""
    model = language.train(docs.where(learning_fold("doc_id", 4, 2)))
    found = language.with_language(docs, model, ("_language", "_sure"))
    return found.where((F.col("_language") != language.UNKNOWN) & (F.col("_sure") >= LEAST_LANGUAGE_SCORE)).select(
        *docs.columns
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that shares most five-word runs.

    Documents without a word are in no group and stay; repeated rows are kept once.
    """
    groups = jaccard.similar_groups(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    rows = groups.groupBy(F.col("doc_id").alias("_id")).agg(F.count_if(first).alias("_rows"))
    # Most documents stay as they are. A table of the others alone is small enough to leave the texts where they are.
    others = work_table(rows.where("_rows != 1"), "dropped-or-repeated")
    found = docs.join(others, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    single = found.where("_rows is null").select(*docs.columns)
    return single.union(found.where("_rows > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; documents without an id stay."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's token ids and the text decoded from them."""
    return bpe.with_tokens(docs, bpe.read_definition())


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
