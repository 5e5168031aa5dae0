"""Approximate figures stay within their stated error against exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators import sketches
from clickpath.sources.tables import read_pageviews


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(spark, tables_root, request):
    return read_pageviews(spark, os.path.join(tables_root, request.param))


def test_distinct_users_per_page_within_bounds(log):
    est = sketches.approx_distinct_users_per_page(log)
    exact = log.where(F.col("fullurl").isNotNull()).groupBy("fullurl").agg(F.count_distinct("userid").alias("x"))
    j = est.join(exact, "fullurl", "full").collect()
    assert all(r.users_est is not None and r.x is not None for r in j)
    errs = [abs(r.users_est - r.x) for r in j]
    assert all(e <= 0.15 * r.x + 1 for e, r in zip(errs, j))
    assert sum(e <= 0.05 * r.x + 1 for e, r in zip(errs, j)) >= 0.95 * len(j)


def test_repeated_rows_do_not_change_distinct_estimates(log):
    once = {r.fullurl: r.users_est for r in sketches.approx_distinct_users_per_page(log).collect()}
    twice = {r.fullurl: r.users_est for r in sketches.approx_distinct_users_per_page(log.union(log)).collect()}
    assert once == twice


def test_daily_visitors_within_two_percent(log):
    est = {r.day: r.users_est for r in sketches.approx_daily_visitors(log).collect()}
    rows = log.where(F.col("timestamp_format").isNotNull() & F.col("userid").isNotNull())
    exact = {r.day: r.x for r in rows.groupBy(F.to_date("timestamp_format").alias("day")).agg(
        F.count_distinct("userid").alias("x")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_quantiles_are_observed_values_with_rank_in_band(log):
    counts = sorted(r.c for r in log.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.count(F.lit(1)).alias("c")).collect())
    n = len(counts)
    for r in sketches.approx_clicks_per_user_quantiles(log).collect():
        assert r.clicks_est in counts
        lo = sum(c < r.clicks_est for c in counts)
        hi = sum(c <= r.clicks_est for c in counts)
        assert lo <= (r.q + 0.01) * n and hi >= (r.q - 0.01) * n


def test_heavy_pages_listed_with_close_counts(log):
    n = log.count()
    exact = {r.fullurl: r.c for r in log.where(F.col("fullurl").isNotNull()).groupBy("fullurl").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    got = {r.fullurl: r.views_est for r in sketches.approx_heavy_pages(log).collect()}
    must = {u for u, c in exact.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[u] >= 0.005 * n for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_heavy_pages_bound_holds_with_tiny_summaries(log):
    n = log.count()
    exact = {r.fullurl: r.c for r in log.where(F.col("fullurl").isNotNull()).groupBy("fullurl").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    capacity = 50
    many_tasks = log.repartition(16)
    got = {r.fullurl: r.views_est for r in sketches.approx_heavy_pages(many_tasks, capacity=capacity).collect()}
    for u, v in got.items():
        assert exact[u] - n / (capacity + 1) <= v <= exact[u]


def test_heavy_pages_are_counted_and_cut_at_the_share(spark):
    """Page a has 2% of the views and b 0.8%; every other page has one view."""
    url = "case when id % 50 = 0 then 'a' when id % 125 = 1 then 'b' else string(id) end as fullurl"
    log = spark.range(100_000).selectExpr(url)
    assert [tuple(r) for r in sketches.approx_heavy_pages(log).collect()] == [("a", 2000)]
