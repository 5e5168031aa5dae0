"""Jobs on a few made-up log rows, with expected rows worked out by hand at the borders of each rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpath.operators import page_model, paths, recommend
from clickpath.plans import analytics, reports, scoring, storage
from clickpath.plans import paths as paths_plan
from clickpath.schema import LOG_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def view(event, user="u", url="/a.html", at=0, received=0, area="140100", title=None):
    at = None if at is None else DAY + dt.timedelta(seconds=at)
    return (event, user, title, url, at, area, None, None, DAY + dt.timedelta(seconds=received))


@pytest.fixture()
def folder(spark):
    def write(rows):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{path}/pageviews.parquet")
        return path

    return write


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_means_more_than_the_limit(spark, folder):
    path = folder([view(1, received=3600), view(2, received=3601), view(3, at=None), view(4, at=86400, received=86399)])
    day = DAY.date()
    assert rows(reports.late_arrivals_report(spark, path)) == [(day, 2, 1, 3601), (day + dt.timedelta(days=1), 1, 0, -1)]
    assert rows(reports.late_arrivals_report(spark, path, 3599))[0] == (day, 2, 2, 3601)


def test_a_visit_ends_after_more_than_the_gap(spark, folder):
    path = folder([view(1), view(2, at=1800, url="/b.html"), view(3, at=3601), view(3, at=3601), view(4, user=None)])
    start = [DAY + dt.timedelta(seconds=s) for s in (0, 1800, 3601)]
    assert rows(analytics.sessionize_clicks(spark, path)) == [
        ("u", 1, start[0], start[1], 2, 2), ("u", 2, start[2], start[2], 1, 1)
    ]
    assert analytics.sessionize_clicks(spark, path, 1799).count() == 3
    assert analytics.sessionize_clicks(spark, path, 1801).count() == 1


def test_segment_takes_area_and_literal_keyword(spark, folder):
    path = folder([view(1, url="/info/hunyin/1"), view(2, url="/50%_off"), view(3, url="/50x_off", area="1"), view(4, area=None)])
    assert [r.event_id for r in reports.filter_segment(spark, path).collect()] == [1]
    assert [r.event_id for r in reports.filter_segment(spark, path, keyword="%_o").collect()] == [2]
    assert [r.event_id for r in reports.filter_segment(spark, path, "1", "off").collect()] == [3]


def test_repeated_events_count_copies_and_variants(spark, folder):
    path = folder([view(1), view(1), view(1, title="t"), view(2), view(None), view(None)])
    assert rows(reports.duplicate_events_report(spark, path)) == [(1, 3, 2), (None, 2, 1)]


def test_pages_with_exactly_ten_views_are_rare(spark, folder):
    log = [view(k, user=f"u{k}", url="/ten.html") for k in range(10)] + [view(k, url="/more.html") for k in range(11)]
    path = folder([*log, view(99, url=None)])
    assert {(r.fullurl, r.urlcount) for r in reports.rare_pages(spark, path).collect()} == {("/ten.html", 10), (None, 0)}


def test_transitions_follow_each_users_order(spark):
    log = [view(1, "a", "/1"), view(2, "a", "/2"), view(3, "b", "/1"), view(4, "b", "/2", at=5), view(5, "b", "/3", at=6)]
    found = paths.page_transitions(spark.createDataFrame(log, LOG_SCHEMA))
    assert rows(found) == [("/1", "/2", 2, 2), ("/2", "/3", 1, 1)]


def test_loading_refuses_other_columns_in_any_file(spark, folder):
    good = [view(1), view(1), view(2, user=None)]
    assert [r.event_id for r in storage.load_click_log(spark, folder(good)).collect()] == [1]
    log = spark.createDataFrame(good, LOG_SCHEMA)
    for other in (log.drop("referrer"), log.withColumn("extra", F.lit(1)), log.withColumn("userid", F.lit(5))):
        path = folder(good)
        other.write.mode("append").parquet(f"{path}/pageviews.parquet")
        with pytest.raises(ValueError, match="schema"):
            storage.load_click_log(spark, path)


def test_catalog_table_profile(spark, folder):
    path = folder([view(1), view(1), view(2, user=None, url="/A.html")])
    for _ in range(2):
        found = {r.column_name: tuple(r)[1:] for r in storage.catalog_table_profile(spark, path).collect()}
        assert len(found) == 9
        assert found["event_id"] == ("bigint", 3, 0, 2)
        assert found["userid"] == ("string", 3, 1, 1)
        assert found["fullurl"] == ("string", 3, 0, 2)
        assert found["timestamp_format"] == ("timestamp_ntz", 3, 0, 1)


def test_scores_from_sql_text_equal_the_jobs(spark, tables_root):
    path = os.path.join(tables_root, "sf0.01")
    by_sql = scoring.score_with_sql_functions(spark, path)
    result, score = scoring.evaluation(spark, path)
    assert rows(by_sql.drop("interest_text")) == rows(result)
    assert score.first().good == sum(r.n_hits for r in result.collect()) > 0


def test_a_view_without_a_url_bridges_two_halves_of_a_visit(spark, folder):
    path = folder([view(1), view(2, at=1700, url=None), view(3, at=3400, url="/b.html"), view(4, at=3500)])
    assert [(r.visit_no, r.fullurl, r.event_id) for r in sorted(analytics.visit_dedup(spark, path).collect())] == [
        (1, "/a.html", 1), (1, "/b.html", 3)
    ]
    assert rows(analytics.visit_paths(spark, path)) == [("u", 1, 2, ["/a.html", "/b.html"])]


def encoded(spark, seen):
    return spark.createDataFrame(
        [(user, DAY + dt.timedelta(hours=visit), page) for user, visit, page in seen],
        "userid string, timestamp_format timestamp_ntz, id long",
    )


def test_each_visit_is_foretold_from_all_earlier_ones(spark):
    # Page 1 comes back in visit 3, where it is no longer new; visit 4 brings nothing new at all.
    seen = encoded(spark, [("u", 1, 1), ("u", 1, 2), ("u", 2, 3), ("u", 3, 1), ("u", 3, 4), ("u", 3, 9), ("u", 4, 4), ("once", 1, 1)])
    visits = seen.selectExpr("userid", "timestamp_format", "hour(timestamp_format) AS visit_no").distinct()
    # Histories of two pages are in cluster 0, of three in cluster 1; two short vectors.
    centers = [(0, [4.0, 3.0, 0.0]), (1, [4.0, 3.0, 2.0])]
    routes = spark.createDataFrame([(0, [1, 1, 3, 5]), (1, [4, 3, 9])], "prediction int, cluster_path array<long>")
    found = recommend.visit_recommendations(seen, visits, centers, routes, 3)
    assert rows(found) == [("u", 2, 0, 1, 3, 100 / 3), ("u", 3, 1, 2, 2, 100.0)]


def test_ties_among_the_most_viewed_pages_go_to_the_smaller_id(spark):
    predicted = spark.createDataFrame(
        [("u", [7, 1], [2, 8], [7, 8, 8, 9]), ("v", [], [5], [5])],
        "userid string, history array<long>, holdout array<long>, cluster_path array<long>",
    )
    viewers = spark.createDataFrame([(1, 9), (3, 4), (2, 4), (5, 1)], "id long, viewers long")
    # u gets 8 and 9, or else 2 and 3; v gets 5, or else 1.
    found = recommend.compare_with_most_viewed(predicted, viewers)
    assert rows(found) == [("cluster_path", 2, 2, 3, 200 / 3), ("most_viewed", 2, 1, 3, 100 / 3)]
    assert [r.allurl for r in recommend.compare_with_most_viewed(predicted.limit(0), viewers).collect()] == [0, 0]


def test_interest_in_pages_falls_along_the_path(spark, folder):
    # Three users so that every page has more than ten views; u2 saw the pages in another order.
    views = [view(10 * k, "u0", "/c.html", at=90_000) for k in range(1, 12)] + [view(1000 + k, "u2", "/a.html", None) for k in range(11)]
    views += [view(2000, "u0", "/a.html"), view(2001, "u2", "/c.html"), view(2002, "u3", "/c.html")]
    found = paths_plan.page_interest_vectors(spark, folder(views))
    assert rows(found) == [("u0", 0, 3.0), ("u0", 1, 2.0), ("u2", 0, 3.0), ("u2", 1, 2.0)]


def test_clusters_by_pages_tell_topics_apart(spark):
    # Made-up visitors of two topics; how many pages they see says nothing about the topic.
    seen = [(f"{topic}{k}", [10 * topic + (k + j) % 7 for j in range(2 + k % 4)]) for topic in (1, 2) for k in range(40)]
    users = spark.createDataFrame(seen, "userid string, path array<long>")
    model = page_model.fit_page_clusters(users, 20, 2)
    assigned = page_model.page_clusters(model, users)
    groups = {(r.userid[0], r.prediction) for r in assigned.collect()}
    assert len(groups) == 2 and len({c for _, c in groups}) == 2
    routes = {r.prediction: r.cluster_path for r in page_model.page_cluster_routes(assigned, 3).collect()}
    assert all(len(path) == 3 and len({page // 10 for page in path}) == 1 for path in routes.values())
