"""Hand-sized cases: NULL keys, timestamp ties, thresholds, repeated pages, recommendation rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpath.operators import cleaning, clustering, paths, profiling, recommend
from clickpath.schema import LOG_SCHEMA

BASE = dt.datetime(2024, 1, 1)

# (event_id, userid, fullurl, minute, realareacode); made-up rows for the test.
EDGE_ROWS = [
    (1, "u1", "/info/hunyin/b.html", 1, "140100"),
    (2, "u1", "/info/hunyin/a.html", 2, "140100"),
    (3, "u1", "/info/hunyin/b.html", 3, "140100"),
    (4, "u1", "/info/hunyin/c.html", 4, "140100"),
    (5, "u1", "/ask/d.html", 4, "140100"),
    (6, "u2", "/info/hunyin/a.html", 1, "140100"),
    (7, "u2", "/info/hunyin/c.html", 2, "140100"),
    (8, "u2", "/info/hunyin/e.html?p=2", 3, "140100"),
    (9, "u3", "/ask/d.html", 1, "140200"),
    (10, "u3", "/info/hunyin/e.html?p=2", 2, "140200"),
    (11, "u4", "/info/hunyin/rare.html", 1, "140100"),
    (12, None, "/info/hunyin/a.html", 5, "140100"),
    (13, None, "/info/hunyin/c.html", 6, "140100"),
    (14, "u4", None, 2, "140100"),
    (15, "u2", None, 4, "140100"),
]


@pytest.fixture(scope="module")
def edge_log(spark):
    rows = [
        (e, u, None, url, BASE + dt.timedelta(minutes=m), area, None, None, BASE + dt.timedelta(minutes=m, seconds=1))
        for e, u, url, m, area in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def ids(df, col="event_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_cleaning_stages_drop_the_expected_rows(edge_log):
    s = cleaning.cleaning_stages(edge_log, page_threshold=1, user_threshold=1)
    assert set(range(1, 16)) - set(ids(s.popular_pages)) == {11, 14, 15}
    assert set(ids(s.popular_pages)) - set(ids(s.first_visit)) == {3}
    assert set(ids(s.first_visit)) - set(ids(s.html_only)) == {8, 10}
    assert set(ids(s.html_only)) - set(ids(s.active_users)) == {9, 12, 13}


def test_first_n_cut_and_paths(edge_log):
    cleaned = cleaning.clean_clicks(edge_log, 1, 1)
    cut = cleaning.first_n_clicks(cleaned, 3)
    assert 5 not in ids(cut)  # tie at minute 4 goes to the smaller event id
    dictionary = paths.url_dictionary(cut)
    assert {r.fullurl: r.id for r in dictionary.collect()} == {
        "/info/hunyin/a.html": 0,
        "/info/hunyin/b.html": 1,
        "/info/hunyin/c.html": 2,
    }
    feats = paths.with_interest(paths.user_paths(paths.encode_urls(cut, dictionary)), 3)
    got = {r.userid: (list(r.path), list(r.interest)) for r in feats.collect()}
    assert got == {"u1": ([1, 0, 2], [4.0, 3.0, 2.0]), "u2": ([0, 2], [4.0, 3.0, 0.0])}


def test_profiles_count_null_url_and_user(edge_log):
    prof = profiling.log_profile(edge_log).first()
    assert (prof.clicks, prof.urls) == (15, 7)
    pop = {r.fullurl: r.urlcount for r in profiling.page_popularity(edge_log).collect()}
    assert pop[None] == 0
    hist = {(r.fcount_dis, r.fcount): r.ucount for r in profiling.user_activity_histogram(edge_log).collect()}
    assert hist == {(1, 1): 1, (2, 2): 1, (3, 3): 1, (4, 5): 1}


def test_view_order_puts_null_time_first(spark):
    rows = [
        (1, "u", None, "/a.html", BASE, None, None, None, BASE),
        (2, "u", None, "/b.html", None, None, None, None, BASE),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    dictionary = spark.createDataFrame([("/a.html", 0), ("/b.html", 1)], "fullurl string, id bigint")
    path = paths.user_paths(paths.encode_urls(log, dictionary)).first().path
    assert list(path) == [1, 0]
    assert ids(cleaning.first_n_clicks(log, 1)) == [2]


def test_cluster_paths_take_modal_pages_with_smallest_id_on_ties(spark):
    assigned = spark.createDataFrame(
        [(0, [10, 2, 7]), (0, [10, 3]), (0, [2, 3, 10, 5]), (1, [4, 5]), (1, [5, 4])],
        "prediction int, path array<bigint>",
    )
    routes = {r.prediction: list(r.cluster_path) for r in clustering.routes_of(assigned).collect()}
    assert routes == {0: [10, 3, 7, 5], 1: [4, 4]}
    lines = sorted(r.value for r in clustering.center_lines(clustering.routes_of(assigned)).collect())
    assert lines == ["(0.0,10,3,7,5)", "(1.0,4,4)"]


def test_recommendations_use_multiset_difference(spark):
    predicted = spark.createDataFrame(
        [
            ("t1", 0, [1, 9], [3, 8], [1, 2, 1, 3, 3]),
            ("t2", 1, [4, 5], [], [4, 5]),
            ("t3", 0, [7, 8], [1, 2], [1, 2, 1, 3, 3]),
        ],
        "userid string, prediction int, history array<bigint>, holdout array<bigint>, cluster_path array<bigint>",
    )
    recs = {r.userid: (list(r.hits), list(r.recommended)) for r in recommend.recommend(predicted).collect()}
    assert recs == {"t1": ([3], [2, 1, 3, 3]), "t2": ([], []), "t3": ([1, 2], [1, 2, 1, 3, 3])}
    distinct = {r.userid: list(r.recommended) for r in recommend.recommend(predicted, distinct=True).collect()}
    assert distinct == {"t1": [2, 3], "t2": [], "t3": [1, 2, 3]}
    score = recommend.pooled_precision(recommend.recommend(predicted)).first()
    assert (score.good, score.allurl) == (3, 9)
    assert score.precision_pct == pytest.approx(100 * 3 / 9)
    alone = recommend.pooled_precision(recommend.recommend(predicted.where("userid = 't2'"))).first()
    assert (alone.good, alone.allurl, alone.precision_pct) == (0, 0, None)
    empty = recommend.pooled_precision(recommend.recommend(predicted.where("false"))).first()
    assert (empty.good, empty.allurl, empty.precision_pct) == (0, 0, None)


def test_nearest_center_ties_go_to_lower_cluster(spark):
    feats = spark.createDataFrame([("a", [1.0, 1.0]), ("b", [0.0, 0.0])], "userid string, interest array<double>")
    centers = [(1, [0.0, 0.0]), (0, [2.0, 2.0]), (2, [0.0, 2.0])]
    got = {r.userid: (r.prediction, r.distance) for r in clustering.assign_clusters(feats, centers).collect()}
    assert got == {"a": (0, 2.0), "b": (1, 0.0)}


def test_served_clusters_are_those_of_each_path_alone(spark):
    """Shorter, as long as and longer than the vector; distances are not worked out user by user."""
    views = [(f"u{n}", i, BASE, i) for n in range(1, 6) for i in range(n)] + [(None, 1, BASE, 1)]
    encoded = spark.createDataFrame(views, "userid string, id bigint, timestamp_format timestamp_ntz, event_id bigint")
    centers = [(7, [3.0, 0.0, 0.0]), (2, [3.0, 2.0, 0.0]), (4, [3.0, 2.0, 1.0]), (5, [3.0, 2.0, 1.0])]
    routes = spark.createDataFrame([(7, [0, 9, 9]), (4, [4, 8]), (4, [3])], "prediction int, cluster_path array<bigint>")
    served = recommend.recommend_encoded(encoded, centers, routes, width=3)
    assert sorted(tuple(r) for r in served.collect()) == [
        ("u1", 7, [9]), ("u3", 4, [3]), ("u3", 4, [4, 8]), ("u4", 4, []), ("u4", 4, [4, 8]), ("u5", 4, []), ("u5", 4, [8])
    ]
    plan = served._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "zip_with" in line and "_seq" in line]


def test_center_lines_parse_back(spark):
    from clickpath.sources.tables import parse_center_lines

    lines = spark.createDataFrame([("(3.0,1,55,1,21)",), ("(0.0,7)",)], "value string")
    got = {r.prediction: list(r.cluster_path) for r in parse_center_lines(lines).collect()}
    assert got == {3: [1, 55, 1, 21], 0: [7]}


def test_segment_keyword_is_literal(spark):
    rows = [
        (1, "u", None, "/info/hunyin/1.html", BASE, "140100", None, None, BASE),
        (2, "u", None, "/infoXhunyin/2.html", BASE, "140100", None, None, BASE),
        (3, "u", None, "/info/hunyin/3.html", BASE, None, None, None, BASE),
        (4, "u", None, "/INFO/HUNYIN/4.html", BASE, "140100", None, None, BASE),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    assert ids(cleaning.filter_segment(log)) == [1]
    assert ids(cleaning.filter_segment(log, keyword="info_hunyin")) == []


def test_section_of_url(spark):
    from clickpath.functions.columns import url_section

    urls = [
        ("http://h/info/hunyin/1.html", "info"),
        ("http://h/ask/question_5.html", "ask"),
        ("http://h/baike/7.html?p=2", "baike"),
        ("http://h/", ""),
        ("http://h", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(u,) for u, _ in urls], "u string")
    got = [r.s for r in df.select(url_section(F.col("u")).alias("s")).collect()]
    assert got == [s for _, s in urls]


def test_test_user_hash_matches_md5_rule(spark):
    import hashlib

    from clickpath.functions.columns import is_test_user

    users = ["a", "1065906580.0775760561", "00004b54e45831f4", "user-x"]
    df = spark.createDataFrame([(u,) for u in users], "userid string")
    got = {r.userid: r.t for r in df.select("userid", is_test_user(F.col("userid"), 100).alias("t")).collect()}
    want = {u: int(hashlib.md5(f"100:{u}".encode()).hexdigest()[:8], 16) % 3 < 1 for u in users}
    assert got == want


def test_path_text_round_trip_skips_empty_tokens(spark):
    from clickpath.functions.columns import join_numbers, split_numbers

    df = spark.createDataFrame([([3, 1, 3],), ([],)], "path array<bigint>")
    back = [list(r.p) for r in df.select(split_numbers(join_numbers(F.col("path"))).alias("p")).collect()]
    assert back == [[3, 1, 3], []]


def test_cluster_settings_apply(spark):
    from clickpath.runtime import CLUSTER_SETTINGS, apply_cluster_settings

    before = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    apply_cluster_settings(spark, {"spark.sql.shuffle.partitions": "8"})
    try:
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
