"""Streaming jobs equal their batch counterparts after a stop and restart mid-stream."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickpath.operators import cleaning, paths, recommend
from clickpath.schema import LOG_SCHEMA
from clickpath.sources.tables import collect_centers, read_center_lines, read_centers, read_pageviews, read_url_ids
from clickpath.streaming import aggregates, exports, visitors
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def log(spark, tables):
    return read_pageviews(spark, tables).persist()


def _halves(log):
    cut = log.select(F.percentile_approx("received_at", 0.5)).first()[0]
    return log.where(F.col("received_at") < cut), log.where(F.col("received_at") >= cut)


def run_twice(log, job):
    """Land the earlier half, run to the end, land the rest, run again from saved progress."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{root}/landing", f"{root}/job"
    first, second = _halves(log)
    first.coalesce(2).write.mode("append").parquet(landing)
    job(landing, out)
    second.coalesce(2).write.mode("append").parquet(landing)
    return job(landing, out)


def test_segment_export_keeps_every_row_once(spark, log):
    got = run_twice(log, lambda src, out: exports.stream_segment_export(spark, src, out, max_files_per_trigger=1))
    assert spark_rows(got) == spark_rows(cleaning.filter_segment(log))


def test_dedup_passes_each_event_once(spark, log):
    got = run_twice(log, lambda src, out: exports.stream_dedup_clicks(spark, src, out, max_files_per_trigger=1))
    assert got.count() == got.select("event_id").distinct().count() == log.select("event_id").distinct().count()
    best = log.groupBy("event_id").agg(F.min("received_at").alias("r"))
    assert got.join(best, "event_id").where("received_at != r").count() == 0


def test_hourly_counts_apply_the_lateness_rule(spark, log):
    got = run_twice(
        log, lambda src, out: aggregates.stream_page_views_hourly(spark, src, out, max_files_per_trigger=1)
    )
    rows = log.where(F.col("timestamp_format").isNotNull()).withColumn(
        "w", F.date_trunc("hour", "timestamp_format").cast("timestamp_ntz")
    ).withColumn("counted", F.col("received_at") < F.col("w") + F.expr("INTERVAL 2 HOURS"))
    want = rows.groupBy(F.col("w").alias("window_start")).agg(
        F.count_if("counted").alias("views"),
        F.count_distinct(F.when(F.col("counted"), F.col("userid"))).alias("users"),
        F.count_if(~F.col("counted")).alias("dropped"),
    )
    assert spark_rows(got) == spark_rows(want.select("window_start", "views", "users", "dropped"))


def test_daily_users_count_late_rows_on_their_day(spark, log):
    got = run_twice(
        log, lambda src, out: aggregates.stream_daily_active_users(spark, src, out, max_files_per_trigger=1)
    )
    rows = log.where(F.col("timestamp_format").isNotNull() & F.col("userid").isNotNull())
    want = rows.groupBy(F.to_date("timestamp_format").alias("day")).agg(F.count_distinct("userid").alias("users"))
    assert spark_rows(got) == spark_rows(want)


def test_incremental_paths_equal_batch_paths(spark, log, tables):
    dictionary = read_url_ids(spark, tables)
    got = run_twice(
        log,
        lambda src, out: visitors.incremental_user_paths(spark, src, dictionary, out, max_files_per_trigger=1),
    )
    assert spark_rows(got) == spark_rows(paths.user_paths(paths.encode_urls(log, dictionary)))


def test_streamed_recommendations_equal_batch(spark, log, tables):
    dictionary = read_url_ids(spark, tables)
    centers = collect_centers(read_centers(spark, tables))
    routes = read_center_lines(spark, tables)
    got = run_twice(
        log,
        lambda src, out: visitors.stream_recommendations(
            spark, src, dictionary, centers, routes, out, max_files_per_trigger=1
        ),
    )
    want = recommend.recommend_for_visitors(cleaning.clean_clicks(log), dictionary, centers, routes)
    assert spark_rows(got) == spark_rows(want)


def _view(event_id, userid, viewed, received):
    """A made-up log row."""
    at = [datetime.fromisoformat(f"2024-05-01 {t}") for t in (viewed, received)]
    return (event_id, userid, "title", "/a.html", at[0], "140100", "agent", None, at[1])


def _in_batches(spark, batches, job):
    """Run ``job`` after each batch of rows; returns the rows of every run."""
    root, results = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for rows in batches:
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        results.append([tuple(r) for r in job(f"{root}/landing", f"{root}/job").collect()])
    return results


def test_dedup_keeps_the_least_of_tied_copies_in_different_batches(spark):
    batches = [
        [_view(1, "b", "10:00", "10:05"), _view(2, "z", "10:00", "10:01")],
        [_view(1, "a", "10:00", "10:05"), _view(2, "a", "10:00", "10:06")],
        [_view(1, "0", "10:00", "10:07")],
    ]
    runs = _in_batches(spark, batches, lambda src, out: exports.stream_dedup_clicks(spark, src, out))
    assert [sorted(r[:2] for r in run) for run in runs] == [[(1, "b"), (2, "z")], [(1, "a"), (2, "z")], [(1, "a"), (2, "z")]]


def test_dedup_neither_deals_rows_out_twice_nor_reads_its_table_for_the_last_batch(spark, monkeypatch):
    """NULL is an event id like any other, and a run without new input changes nothing."""
    batches = [
        [_view(None, "b", "10:00", "10:01"), _view(0, "z", "10:00", "10:01"), _view(2, "z", "10:00", "10:05")],
        [_view(None, "a", "10:00", "10:06"), _view(2, "a", "10:00", "10:05"), _view(3, "a", "10:00", "10:07"), _view(3, "a", "10:00", "10:07")],
        [],
        [_view(0, "a", "10:00", "10:08"), _view(None, "a", "10:00", "10:08"), _view(4, "c", "10:00", "10:08")],
    ]
    plans, write_batch = [], exports.write_batch

    def noted(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_batch(df, path, batch_id)

    def job(src, out):
        found = exports.stream_dedup_clicks(spark, src, out)
        assert spark_rows(exports.stream_dedup_clicks(spark, src, out)) == spark_rows(found)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(exports, "write_batch", noted)
    runs = _in_batches(spark, batches, job)
    first, second = {(None, "b"), (0, "z"), (2, "z")}, {(None, "b"), (0, "z"), (2, "a"), (3, "a")}
    assert [{r[:2] for r in run} for run in runs] == [first, second, second, {*second, (4, "c")}]
    assert [len(run) for run in runs] == [3, 4, 4, 5]
    # A join by anything but the grouped id itself would shuffle all rows again.
    assert not [plan for plan in plans if "coalesce(event_id" in plan or "max(batch_id" in plan]


def test_hours_are_returned_once_final(spark):
    batches = [
        [_view(1, "a", "10:00", "10:01"), _view(2, "a", "10:59", "11:59")],
        [_view(3, "b", "10:10", "11:59"), _view(4, "b", "10:10", "12:00"), _view(5, None, "11:10", "12:00")],
        [_view(6, "c", "10:20", "12:30")],
    ]
    runs = _in_batches(
        spark, batches, lambda src, out: aggregates.stream_page_views_hourly(spark, src, out, input_ended=False)
    )
    ten = datetime(2024, 5, 1, 10)
    assert runs == [[], [(ten, 3, 2, 1)], [(ten, 3, 2, 2)]]


def test_a_batch_finds_the_visitors_to_renew_once(spark, monkeypatch):
    def seen(event_id, userid, url, viewed):
        row = _view(event_id, userid, viewed, "10:05")
        return (*row[:3], url, *row[4:])

    batches = [
        [seen(1, "a", "/1.html", "10:00"), seen(2, "a", "/2.html", "10:01"), seen(2, "b", "/2.html", "10:02"), seen(3, None, "/1.html", "10:03")],
        [seen(4, "c", "/3.html", "10:00"), seen(4, "c", "/3.html", "10:00"), seen(5, "d", None, "10:00")],
        [seen(6, "b", "/3.html", "10:00"), seen(7, "c", "/2.html", "09:00"), seen(8, "e", "/1.html", "10:00")],
    ]
    dictionary = spark.createDataFrame([("/1.html", 1), ("/2.html", 2), ("/3.html", 3)], "fullurl string, id bigint")
    centers = [(0, [28.0, *[0.0] * 27]), (1, [28.0, 27.0, *[0.0] * 26])]
    routes = spark.createDataFrame([(1, [3, 1, 3, 9])], "prediction int, cluster_path array<bigint>")
    plans, write_batch = [], visitors.write_batch

    def noted(df, path, batch_id):
        if path.endswith("/visitors"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write_batch(df, path, batch_id)

    monkeypatch.setattr(visitors, "write_batch", noted)
    runs = _in_batches(
        spark, batches, lambda src, out: visitors.stream_recommendations(spark, src, dictionary, centers, routes, out, page_threshold=1)
    )
    log = spark.createDataFrame([r for b in batches for r in b], LOG_SCHEMA)
    want = recommend.recommend_for_visitors(cleaning.clean_clicks(log, 1), dictionary, centers, routes)
    assert sorted(runs[-1]) == sorted(tuple(r) for r in want.collect()) != []
    # Besides the kept visitors, only the views to compute their results from are read.
    assert [plan.count("- Relation [event_id") for plan in plans] == [1, 1, 1]
