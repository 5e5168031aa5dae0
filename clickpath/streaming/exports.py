"""Streaming export of the segment and streaming removal of repeated log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.cleaning import filter_segment
from clickpath.schema import LOG_COLUMNS, LOG_SCHEMA, SEGMENT_AREA, SEGMENT_KEYWORD
from clickpath.sources.tables import read_log
from clickpath.streaming.common import create_table, log_stream, rows_upto, run_to_completion, write_batch


def stream_segment_export(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    area: str = SEGMENT_AREA,
    keyword: str = SEGMENT_KEYWORD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the segment rows of newly arrived log files to the export table ``out_dir/sink``.

    Spark's file sink commits each micro-batch in its own metadata log
    together with the source offsets in ``out_dir/checkpoint``, so a stopped
    and restarted job neither loses nor repeats a row; repeated input rows
    are exported as often as they occur. Runs until the available input is
    processed and returns the export table.
    """
    segment = filter_segment(log_stream(spark, source_dir, max_files_per_trigger), area, keyword)
    query = (
        segment.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/sink")
    )
    run_to_completion(query)
    return read_log(spark, f"{out_dir}/sink")


def stream_dedup_clicks(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each event id of the log stream on once, into the clean log ``out_dir/clean_log``.

    Of the rows with one event id, the least by ``received_at`` and then the
    other columns in table order (NULL lowest) stays. The input arrives in
    ``received_at`` order, so a row is settled as soon as a later one has
    arrived. Rows received at the newest time so far are marked ``waiting``:
    the next batch takes them up again, with any copies received at the same
    time. The result includes those of the last batch.
    """
    order = ["received_at", *[c for c in LOG_COLUMNS if c != "received_at"]]
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LOG_SCHEMA)}, waiting boolean"
    target = f"{out_dir}/clean_log"
    create_table(spark, target, schema)
    written = []

    def append_new(batch: DataFrame, batch_id: int) -> None:
        before = rows_upto(spark, target, schema, batch_id - 1)
        waiting = before.where(F.col("waiting") & (F.col("batch_id") == batch_id - 1))
        rows = waiting.select(*LOG_COLUMNS).union(batch.select(*LOG_COLUMNS))
        least = rows.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_row"))
        # The id is the grouped one: rows then count as dealt out by it, and are joined without another shuffle.
        columns = [F.col(c if c == "event_id" else f"_row.{c}").alias(c) for c in LOG_COLUMNS]
        least = least.select(*columns).persist()
        # Only ids of this batch are looked up, so the clean log itself need not be shuffled.
        settled = before.where(~F.col("waiting")).select("event_id")
        known = settled.join(least.select("event_id"), "event_id", "left_semi")
        # A join never finds NULL, which is an id like any other here.
        settled_nulls = settled.where(F.col("event_id").isNull()).agg(F.count(F.lit(1))).scalar()
        new = least.join(known, "event_id", "left_anti").where(F.col("event_id").isNotNull() | (settled_nulls == 0))
        newest = least.agg(F.max("received_at")).scalar()
        fresh = new.withColumn("waiting", F.coalesce(F.col("received_at") >= newest, F.lit(False)))
        write_batch(fresh, target, batch_id)
        written.append(batch_id)
        least.unpersist()

    query = (
        log_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(append_new)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    found = spark.read.schema(f"{schema}, batch_id int").parquet(target)
    # Only a run without a batch has to look through the table for the last one.
    last = F.lit(max(written)) if written else found.agg(F.max("batch_id")).scalar()
    return found.where(~F.col("waiting") | (F.col("batch_id") == last)).select(*LOG_COLUMNS)
