"""Next pages, tastes, area models and publishing, on made-up visitors and against the plain operators."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpath.operators import area_models, clustering, next_page, recommend, robots
from clickpath.operators.cleaning import clean_clicks
from clickpath.operators.paths import featurize
from clickpath.plans import training
from clickpath.runtime import work_table
from clickpath.schema import LOG_SCHEMA
from clickpath.sources.artifacts import load_dictionary, model_in_service, publish_model, read_center_lines_text
from clickpath.sources.tables import read_pageviews
from tests.test_expected_rows import rows, view


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_pages_seen_before_are_passed_over(spark):
    followers = [("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("b", "a", 1), ("c", "a", 1), ("c", "b", 2)]
    followers = work_table(spark.createDataFrame(followers, "page string, next_page string, rank int"), "followers")
    # Made-up paths: b c a d, and a x.
    places = [("u", p, k) for k, p in enumerate("bcad")] + [("v", p, k) for k, p in enumerate("ax")]
    places = work_table(spark.createDataFrame(places, "userid string, fullurl string, pos int"), "places")
    assert rows(next_page.predict_next_pages(places, followers)) == [
        ("u", 0, "b", "c", "a", None),
        ("u", 1, "c", "a", "a", 1),
        ("u", 2, "a", "d", "d", 1),
        ("v", 0, "a", "x", "b", None),
    ]


def test_a_visitor_who_once_names_a_robot_is_one(spark):
    fields = LOG_SCHEMA.names

    def seen(event, user, agent):
        row = dict(zip(fields, view(event)))
        return tuple({**row, "userid": user, "useragent": agent}[f] for f in fields)

    made_up = [seen(1, "r", "SpiderX"), seen(2, "r", "Browser"), seen(3, "u", None), seen(4, None, "a BOT"), seen(5, None, "Browser")]
    log = spark.createDataFrame([*made_up, made_up[2]], LOG_SCHEMA)
    kept = robots.without_robots(log)
    assert sorted(r.event_id for r in kept.collect()) == [3, 3, 5] and kept.columns == log.columns
    found = robots.robot_popularity(log, kept, 3).collect()
    assert [(r.views, r.robot_views, r.popular_by_robots) for r in found] == [(6, 3, True)]


def made_up_views(spark, users, pages):
    """Three to five made-up pages per visitor; every hundredth visitor views up to forty."""
    seen = F.when(F.col("id") % 100 == 0, 40).otherwise(3 + F.col("id") % 3)
    page = lambda k: F.pmod(F.hash("id", k), F.lit(pages))
    viewed = spark.range(users).select(F.col("id").cast("int").alias("user"), F.explode(F.transform(F.sequence(F.lit(1), seen), page)).alias("page"))
    return work_table(viewed.distinct(), "views")


@pytest.mark.parametrize("area", ["140100"])
def test_area_model_equals_the_plain_steps_on_its_rows(spark, tables_root, area):
    log = read_pageviews(spark, os.path.join(tables_root, "sf0.01"))
    models = area_models.train_and_score(log)
    score = models.scores.where(F.col("realareacode") == area).first()

    cleaned = work_table(clean_clicks(log.where(F.col("realareacode") == area)), "cleaned")
    tested = recommend.split_test_users(cleaned).where("is_test").select("userid")
    dictionary, features = featurize(cleaned.join(tested, "userid", "left_anti"))
    centers = [(r.cluster, r.center) for r in models.centers.where(F.col("realareacode") == area).collect()]
    routes = clustering.routes_of(clustering.assign_clusters(features, centers))
    plain = recommend.evaluate(cleaned, dictionary, centers, routes).score.first()
    assert (score.clicks, score.train_users, score.test_users) == (cleaned.count(), features.count(), tested.count())
    assert (score.good, score.allurl) == (plain.good, plain.allurl) and score.allurl > 0
    own = models.dictionary.where(F.col("realareacode") == area).select("fullurl", "id")
    assert rows(own) == rows(dictionary)


def test_areas_of_an_empty_log(spark):
    assert area_models.train_and_score(spark.createDataFrame([], LOG_SCHEMA)).scores.isEmpty()


@pytest.mark.parametrize("candidate,saved,better", [(2.0, 1.0, True), (1.0, 1.0, False), (0.0, None, True), (None, None, False), (None, 0.0, False)])
def test_a_candidate_must_be_better(candidate, saved, better):
    assert recommend.is_better(candidate, saved) is better


def test_the_model_published_last_is_in_service(spark):
    service = new_folder()
    assert model_in_service(spark, service) is None
    for name in ("first", "second"):
        publish_model(spark, service, name)
        assert model_in_service(spark, service) == name


def test_only_a_better_model_goes_into_service(spark, tables_root):
    service = new_folder()
    found = {r.model: r for r in training.publish_better_model(spark, os.path.join(tables_root, "sf0.001"), service).collect()}
    assert set(found) == {"saved", "candidate"} and found["saved"].published != found["candidate"].published
    folder = model_in_service(spark, service)
    assert (folder is not None) == found["candidate"].published
    if folder:
        assert load_dictionary(spark, f"{folder}/url_dictionary").count() > 0
        assert read_center_lines_text(spark, f"{folder}/center_lines").count() > 0
