"""Streaming traffic counts: page views per viewing hour and distinct users per viewing day.

Spark's deduplication state remembers which users a period has had, so each
batch adds only its new users, and views are sums over batches. Late rows
therefore count in the right period whenever they arrive, and distinct counts
stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.streaming.common import log_stream, run_to_completion, write_batch

HOUR_SUMS = "window_start timestamp_ntz, views bigint, dropped bigint, newest timestamp_ntz, batch_id int"
HOUR_USERS = "window_start timestamp_ntz, users bigint, batch_id int"
DAY_USERS = "day date, users bigint, batch_id int"


def _hour_start(ts: F.Column) -> F.Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", epoch, ts), epoch)


def _sum_batches(rows: DataFrame, period: str, sums: list[F.Column], out_dir: str, name: str) -> None:
    """Aggregate each micro-batch per period and add the result to the table ``name``."""
    query = (
        rows.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch(batch.groupBy(period).agg(*sums), f"{out_dir}/{name}", batch_id)
        )
        .option("checkpointLocation", f"{out_dir}/checkpoint_{name}")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def _add_new_users(rows: DataFrame, period: str, out_dir: str) -> None:
    """Count in each micro-batch the users that their period has not had before."""
    new = rows.where(F.col("userid").isNotNull()).select(period, "userid").dropDuplicates([period, "userid"])
    _sum_batches(new, period, [F.count(F.lit(1)).alias("users")], out_dir, "users")


def stream_page_views_hourly(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    allowed_lateness_hours: int = 1,
    max_files_per_trigger: int | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Views per viewing hour; a row counts only if received before the hour's end plus the lateness.

    Rows received later are counted as ``dropped`` in their hour. The log
    arrives in ``received_at`` order, so an hour's views and users are final
    once a row received after that limit has arrived. With ``input_ended`` the
    hours still open are returned as well; otherwise they are left out until
    they are final.
    """
    rows = log_stream(spark, source_dir, max_files_per_trigger).where(F.col("timestamp_format").isNotNull())
    limit = F.timestamp_add("HOUR", F.lit(1 + allowed_lateness_hours), F.col("window_start"))
    rows = rows.select(_hour_start(F.col("timestamp_format")).alias("window_start"), "userid", "received_at")
    rows = rows.withColumn("counted", F.col("received_at") < limit)
    sums = [
        F.count_if("counted").alias("views"),
        F.count_if(~F.col("counted")).alias("dropped"),
        F.max("received_at").alias("newest"),
    ]
    # Users come second: they have then seen every row that closed an hour.
    _sum_batches(rows, "window_start", sums, out_dir, "views")
    _add_new_users(rows.where("counted"), "window_start", out_dir)
    views = spark.read.schema(HOUR_SUMS).parquet(f"{out_dir}/views")
    users = spark.read.schema(HOUR_USERS).parquet(f"{out_dir}/users")
    hours = views.groupBy("window_start").agg(F.sum("views").alias("views"), F.sum("dropped").alias("dropped"))
    if not input_ended:
        hours = hours.where(limit <= views.agg(F.max("newest")).scalar())
    found = hours.join(users.groupBy("window_start").agg(F.sum("users").alias("users")), "window_start", "left")
    return found.select("window_start", "views", F.coalesce("users", F.lit(0)).alias("users"), "dropped")


def stream_daily_active_users(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exact distinct users per viewing day, updated when late rows for a day arrive."""
    rows = log_stream(spark, source_dir, max_files_per_trigger).where(F.col("timestamp_format").isNotNull())
    _add_new_users(rows.withColumn("day", F.to_date("timestamp_format")), "day", out_dir)
    return spark.read.schema(DAY_USERS).parquet(f"{out_dir}/users").groupBy("day").agg(F.sum("users").alias("users"))
