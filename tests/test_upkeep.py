"""Checks and upkeep of saved tables on a few made-up rows, worked out by hand."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clickpath.functions.columns import page_of, source_site
from clickpath.operators import paths, profiling, reconcile, sessions, validation
from clickpath.plans import upkeep
from clickpath.schema import LOG_SCHEMA
from tests.test_expected_rows import rows, view


def test_every_event_gets_its_status(spark):
    log = [view(1), view(2), view(2), view(3, title="new"), view(4), view(5, title=None), view(7), view(7, title="b")]
    export = [view(2), view(3, title="old "), view(3, title="new"), view(5, title=None), view(5, title="t", at=9), view(6), view(6), view(7)]
    found = reconcile.reconcile(spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame(export, LOG_SCHEMA))
    assert rows(found) == [
        (1, "missing", 1, 0, []),
        (2, "same", 2, 1, []),
        (3, "changed", 1, 2, ["pagetitle"]),
        (4, "missing", 1, 0, []),
        (5, "changed", 1, 2, ["pagetitle", "timestamp_format"]),
        (6, "orphaned", 0, 2, []),
        (7, "changed", 2, 1, ["pagetitle"]),
    ]


def test_misfits_of_a_saved_model(spark):
    dictionary = spark.createDataFrame([("/a", 1), ("/a", 1), ("/a", 2), ("/b", 2), ("/gone", 3)], "fullurl string, id long")
    centers = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "cluster int, center array<double>")
    routes = spark.createDataFrame([(0, [1, 3, 3, 9]), (0, []), (5, [2])], "prediction int, cluster_path array<long>")
    cleaned = spark.createDataFrame([("u", "/a"), ("v", "/a"), ("u", "/new"), ("v", "/new")], "userid string, fullurl string")
    assert rows(validation.model_findings(dictionary, centers, routes, cleaned)) == [
        ("cluster_with_several_paths", "0", None),
        ("cluster_without_path", "1", None),
        ("id_with_several_urls", "2", None),
        ("page_not_in_dictionary", "/new", 2),
        ("path_without_cluster", "5", None),
        ("unknown_path_id", "9", None),
        ("unvisited_path_id", "3", None),
        ("url_with_several_ids", "/a", None),
    ]


@pytest.mark.parametrize("stored", [[], [("/b", 4), ("/b", 7), ("/old", 4)]])
def test_new_pages_are_numbered_after_the_old_ones(spark, stored):
    old = spark.createDataFrame(stored, "fullurl string, id long")
    cleaned = spark.createDataFrame([("/é",), ("/b",), ("/a",), ("/a",)], "fullurl string")
    extended = paths.extend_dictionary(old, cleaned)
    first, new = (8, ["/a", "/é"]) if stored else (0, ["/a", "/b", "/é"])
    added = [(url, first + k, True) for k, url in enumerate(new)]
    assert sorted(map(tuple, extended.collect())) == sorted([*((*pair, False) for pair in stored), *added])
    assert paths.extend_dictionary(extended, cleaned).where("is_new").isEmpty()


def test_a_second_run_extends_the_dictionary_it_wrote(spark, tables_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = upkeep.extend_url_dictionary(spark, f"{tables_root}/sf0.001", out)
    assert not first.where("is_new").isEmpty()
    second = upkeep.extend_url_dictionary(spark, f"{tables_root}/sf0.001", out)
    assert second.where("is_new").isEmpty() and second.count() == first.count()


VARIANTS = {
    "http://h/a.HTML": "http://h/a.html", "http://h/a.html ": "http://h/a.html", " http://h/a.Html?p=2#x": "http://h/a.html",
    "http://h/a.html #c": "http://h/a.html", "http://h/a.htm": "http://h/a.htm", "http://h/A.html": "http://h/A.html",
    "http://h/a.html\n": "http://h/a.html\n", "?q": "", "http://h/x.HTML/": "http://h/x.HTML/",
}


def test_variants_of_a_url_have_one_page(spark):
    urls = spark.createDataFrame([*VARIANTS.items()], "url string, page string")
    once = urls.select("url", "page", page_of(F.col("url")).alias("found"), page_of(page_of(F.col("url"))).alias("again"))
    assert all(r.found == r.again == r.page for r in once.collect())
    log = [view(k, url=url, user=None if k % 2 else "u") for k, url in enumerate([*VARIANTS, None, "http://h/a.HTML"])]
    merged = {r.page: tuple(r)[1:] for r in paths.merged_pages(spark.createDataFrame(log, LOG_SCHEMA)).collect()}
    assert merged["http://h/a.html"] == (4, 5, 1, 5) and merged["http://h/a.htm"] == (1, 1, 1, 0)


def test_a_visit_belongs_to_the_site_of_its_first_view(spark):
    sites = {"https://Search.example/s?wd=1": "search.example", "no site": None, None: None, "a://B?x://c": "b", "http://": ""}
    table = spark.createDataFrame([(r, s) for r, s in sites.items()], "referrer string, site string")
    assert all(r.site == r.found for r in table.withColumn("found", source_site(F.col("referrer"))).collect())

    def seen(event, at, referrer, url="/a", user="u"):
        return (*view(event, user, url, at)[:7], referrer, view(event)[8])

    log = [seen(1, 0, "http://x/"), seen(2, 5, "http://y/", "/b"), seen(4, 9000, "http://z/"), seen(3, 9000, None), seen(5, 0, "http://X/q", None, "v")]
    assert rows(sessions.visit_sources(spark.createDataFrame(log, LOG_SCHEMA))) == [("x", 2, 2, 3, 1), (None, 1, 1, 2, 1)]


def test_rows_meet_their_visits_in_one_join(spark):
    """Made-up visits over the hour, with repeated rows, tied first views and views without a URL."""
    def seen(event, at, referrer, url="/a", user="u"):
        return (*view(event, user, url, at)[:7], referrer, view(event)[8])

    log = [seen(1, 3500, "http://x/"), seen(1, 3500, "http://x/"), seen(2, 3700, None, "/b"), seen(3, 5500, "http://y/", "/b")]
    log += [seen(4, 7301, "http://y/b"), seen(4, 7301, "http://w/"), seen(5, 7302, None, None), seen(6, 1, "http://x/", None, "v")]
    log += [seen(7, 9, "http://z/", user=None), seen(8, None, "http://z/")]
    sources = sessions.visit_sources(spark.createDataFrame(log, LOG_SCHEMA))
    assert rows(sources) == [("w", 1, 1, 3, 1), ("x", 2, 2, 4, 1)]
    plan = sources._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "distinct fullurl" not in plan


def test_users_who_come_back(spark):
    day = 86_400  # the made-up log starts on a Sunday, so its second day is in the next week
    log = [view(1), view(1), view(2, at=day), view(3, at=15 * day), view(4, "v", at=day - 1), view(5, "w", at=day), view(6, None), view(7, at=None)]
    found = rows(profiling.visitor_retention(spark.createDataFrame(log, LOG_SCHEMA)))
    assert [(str(r[0]), *r[1:]) for r in found] == [
        ("2026-02-23", 0, 2, 1.0), ("2026-02-23", 1, 1, 0.5), ("2026-02-23", 3, 1, 0.5), ("2026-03-02", 0, 1, 1.0)
    ]
