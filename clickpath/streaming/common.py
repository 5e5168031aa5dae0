"""Shared pieces of the streaming jobs: the log source and tables written batch by batch.

Exactly-once output across stops and restarts comes from two rules:

* progress (offsets, state) lives in a checkpoint folder that the job
  reuses on restart;
* every micro-batch writes only partitions tagged with its batch id, with
  dynamic partition overwrite, so a batch replayed after a failure replaces
  its own earlier output instead of adding to it.

A batch writes only what it adds or changes. A later row of a key replaces an
earlier one when the table is read (:func:`newest_rows`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.schema import LOG_SCHEMA


def log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The page-view log arriving as parquet files in ``source_dir`` (declared schema, no inference)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>`` partitions, replacing a replay's output.

    The rebalance hint lets adaptive execution group each partition value's
    rows into few files, splitting values that are too large.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def create_table(spark: SparkSession, path: str, schema: str) -> None:
    """Make the folder of a table written batch by batch; one that exists keeps its rows."""
    write_batch(spark.createDataFrame([], schema), path, -1)


def rows_upto(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that batches up to ``batch_id`` wrote, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id int").parquet(path).where(F.col("batch_id") <= batch_id)


def newest_rows(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """For each key the row that the latest batch wrote."""
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
