"""Results do not depend on partitioning or row order; ids are dense; plans stay in the JVM."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators import cleaning, paths, profiling, recommend
from clickpath.sources.tables import read_pageviews, read_url_ids
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def log(spark, tables_root):
    return read_pageviews(spark, os.path.join(tables_root, "sf0.01"))


@pytest.fixture(scope="module")
def shuffled(log):
    return log.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))


def test_dictionary_ids_are_dense_and_partition_free(log, shuffled):
    a = paths.url_dictionary(log, num_partitions=3)
    b = paths.url_dictionary(shuffled, num_partitions=11)
    c = paths.url_dictionary(shuffled)
    assert spark_rows(a) == spark_rows(b) == spark_rows(c)
    n = a.count()
    stats = a.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert tuple(stats) == (0, n - 1, n)
    ordered = [r.fullurl for r in a.orderBy("id").collect()]
    assert ordered == sorted(ordered, key=lambda s: s.encode("utf-8"))


def test_cleaning_and_paths_are_partition_free(spark, log, shuffled, tables_root):
    dictionary = read_url_ids(spark, os.path.join(tables_root, "sf0.01"))
    for build in (
        lambda df: cleaning.clean_clicks(df),
        lambda df: paths.user_paths(paths.encode_urls(df, dictionary)),
        lambda df: profiling.user_activity_histogram(df),
    ):
        assert spark_rows(build(log)) == spark_rows(build(shuffled))


def test_history_and_holdout_rebuild_the_path(spark, log, tables_root):
    dictionary = read_url_ids(spark, os.path.join(tables_root, "sf0.01"))
    cleaned = cleaning.clean_clicks(log)
    test_set = recommend.build_test_set(cleaned, dictionary)
    cohort = recommend.test_cohort_clicks(cleaned)
    flagged = recommend.split_test_users(cleaned).where("is_test").select("userid")
    assert spark_rows(cohort.select("userid").distinct()) == spark_rows(flagged)
    full = paths.user_paths(paths.encode_urls(cohort, dictionary))
    joined = test_set.join(full, "userid")
    assert joined.count() == test_set.count() > 0
    assert joined.where(F.concat("history", "holdout") != F.col("path")).count() == 0
    assert test_set.where(F.size("history") > 10).count() == 0


def test_funnel_never_grows_and_ends_at_clean_count(log):
    funnel = {r.stage: r.clicks for r in cleaning.cleaning_funnel(log).collect()}
    order = ["popular_pages", "first_visit", "html_only", "active_users"]
    counts = [funnel[s] for s in order]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == cleaning.clean_clicks(log).count()


def test_first_n_never_exceeds_cap(log):
    cut = cleaning.first_n_clicks(log, 28)
    assert cut.groupBy("userid").count().where("count > 28").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_and_push_filters(log, spark, tables_root):
    dictionary = read_url_ids(spark, os.path.join(tables_root, "sf0.01"))
    cleaned = cleaning.clean_clicks(log)
    for df in (cleaned, paths.user_paths(paths.encode_urls(cleaned, dictionary)), profiling.page_popularity(log)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    seg = _plan(cleaning.filter_segment(log))
    pushed = seg.split("PushedFilters: [", 1)[1]
    assert "EqualTo(realareacode,140100)" in pushed and "StringContains(" in pushed


def test_first_n_is_limited_before_the_shuffle(log):
    plan = _plan(cleaning.first_n_clicks(log, 28))
    assert "WindowGroupLimit" in plan
