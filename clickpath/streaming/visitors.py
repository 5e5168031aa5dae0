"""Streaming per-visitor tables: page paths and served recommendations, kept current as views arrive.

Each micro-batch adds its first view of every (user, page) to a table of
views. Only users whose result can have changed are computed again, from all
of their views so far, and only their rows are written. A user's newest row
therefore equals the batch computation over all of their rows, whatever order
they arrived in, and a replayed batch replaces exactly its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.cleaning import clean_clicks, first_visit_dedup, url_views
from clickpath.operators.clustering import Centers
from clickpath.operators.paths import attach_ids, user_paths
from clickpath.operators.recommend import recommend_encoded
from clickpath.runtime import work_table
from clickpath.schema import PAGE_THRESHOLD, VIEW_COLUMNS
from clickpath.streaming.common import log_stream, newest_rows, rows_upto, run_to_completion, write_batch

ENCODED_VIEWS = "userid string, id bigint, timestamp_format timestamp_ntz, event_id bigint"
VIEWS = "event_id bigint, userid string, fullurl string, timestamp_format timestamp_ntz, received_at timestamp_ntz"
URL_VIEWS = "fullurl string, n bigint"
PATHS = "userid string, path array<bigint>, path_text string"
VISITORS = "userid string, prediction int, recommended array<bigint>"


def _run(stream: DataFrame, per_batch, out_dir: str) -> None:
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest row of every user."""
    rows = spark.read.schema(f"{schema}, batch_id int").parquet(path)
    return newest_rows(rows, "userid", [c for c in rows.columns if c not in ("userid", "batch_id")])


def incremental_user_paths(
    spark: SparkSession,
    source_dir: str,
    dictionary: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table of user paths (``out_dir/paths``) kept current as views stream in.

    A batch rebuilds the paths of its own users only. A late view that belongs
    before earlier-received ones lands in its place.
    """
    stored = work_table(dictionary.select("fullurl", "id"), "dictionary")
    stream = log_stream(spark, source_dir, max_files_per_trigger).where(F.col("userid").isNotNull())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first = attach_ids(batch, stored).groupBy("userid", "id").agg(
            F.min(F.struct("timestamp_format", "event_id")).alias("at")
        )
        write_batch(first.select("userid", "id", "at.*"), f"{out_dir}/views", batch_id)
        views = rows_upto(spark, f"{out_dir}/views", ENCODED_VIEWS, batch_id)
        changed = views.where(F.col("batch_id") == batch_id).select("userid").distinct()
        write_batch(user_paths(views.join(changed, "userid", "left_semi")), f"{out_dir}/paths", batch_id)

    _run(stream, per_batch, out_dir)
    return _table(spark, f"{out_dir}/paths", PATHS)


def stream_recommendations(
    spark: SparkSession,
    source_dir: str,
    dictionary: DataFrame,
    centers: Centers,
    routes: DataFrame,
    out_dir: str,
    page_threshold: int = PAGE_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A visitor table (``out_dir/visitors``) of served recommendations kept current as views stream in.

    Page popularity is global, so views per URL are summed over batches. A
    batch changes the results of its own users and, when a page becomes
    popular in it, those of everyone who saw that page before. A changed user
    without a result, such as one who moved to a cluster that has no path, gets
    a row without a cluster, which takes them out of the returned table.
    """
    stored = work_table(dictionary.select("fullurl", "id"), "dictionary")
    stream = log_stream(spark, source_dir, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(url_views(batch), f"{out_dir}/url_views", batch_id)
        fresh = first_visit_dedup(batch.where(F.col("userid").isNotNull()).select(*VIEW_COLUMNS))
        write_batch(fresh, f"{out_dir}/views", batch_id)
        own = F.col("batch_id") == batch_id
        totals = rows_upto(spark, f"{out_dir}/url_views", URL_VIEWS, batch_id).groupBy("fullurl").agg(
            F.sum("n").alias("now"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before")
        )
        popular = totals.where(F.col("now") > page_threshold)
        risen = popular.where(F.col("before") <= page_threshold).select("fullurl")
        views = rows_upto(spark, f"{out_dir}/views", VIEWS, batch_id)
        earlier = views.where(~own).join(risen, "fullurl", "left_semi")
        # Used twice below; without the cache, all views so far would be read and joined again.
        changed = views.where(own).select("userid").union(earlier.select("userid")).distinct().persist()
        rows = views.join(changed, "userid", "left_semi").select(*VIEW_COLUMNS)
        cleaned = clean_clicks(rows, page_threshold, popular=popular.select("fullurl"))
        served = recommend_encoded(attach_ids(cleaned, stored), centers, routes)
        write_batch(changed.join(served, "userid", "left"), f"{out_dir}/visitors", batch_id)
        changed.unpersist()

    _run(stream, per_batch, out_dir)
    return _table(spark, f"{out_dir}/visitors", VISITORS).where(F.col("prediction").isNotNull())
