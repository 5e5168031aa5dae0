"""K-means invariants, saved artifacts, the export table, validation and SQL functions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpath.functions.sql import register_sql_functions
from clickpath.operators import clustering, validation
from clickpath.operators.cleaning import clean_clicks
from clickpath.operators.paths import featurize
from clickpath.plans import training
from clickpath.schema import LOG_COLUMNS, LOG_SCHEMA
from clickpath.sources import artifacts, export, jdbc
from clickpath.sources.tables import check_schema, read_log, read_pageviews

BASE = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def features(spark, tables_root):
    log = read_pageviews(spark, os.path.join(tables_root, "sf0.01"))
    return featurize(clean_clicks(log), 28, 28)[1].persist()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_kmeans_invariants_and_roundtrip(spark, features, scratch):
    model = clustering.fit_kmeans(features, 10, 100)
    centers = clustering.model_centers(model)
    assert 1 <= len(centers) <= 10
    mllib = clustering.predict(model, features).select("userid", F.col("prediction").alias("a"))
    ours = clustering.assign_clusters(features, centers).select("userid", F.col("prediction").alias("b"))
    joined = mllib.join(ours, "userid")
    assert joined.count() == features.count()
    assert joined.where("a != b").count() == 0
    same_vector = clustering.predict(model, features).groupBy("interest_text").agg(
        F.count_distinct("prediction").alias("n")
    )
    assert same_vector.where("n > 1").count() == 0
    path = os.path.join(scratch, "model")
    artifacts.save_model(model, path)
    artifacts.save_model(model, path)
    again = artifacts.load_model(path)
    reloaded = clustering.predict(again, features).select("userid", F.col("prediction").alias("c"))
    assert mllib.join(reloaded, "userid").where("a != c").count() == 0


def test_fit_rejects_empty_input(spark, features):
    with pytest.raises(ValueError):
        clustering.fit_kmeans(features.where("false"))


def test_model_roundtrip_job_predicts_identically(spark, tables_root, scratch):
    out = training.model_roundtrip(spark, os.path.join(tables_root, "sf0.001"), scratch)
    assert out.count() > 0
    assert out.where("prediction_fitted != prediction_reloaded").count() == 0
    assert out.where("prediction_fitted < 0 OR prediction_fitted > 9").count() == 0


def test_training_job_saves_artifacts_that_reload(spark, tables_root, scratch):
    summary = training.train_path_model(spark, os.path.join(tables_root, "sf0.01"), scratch)
    routes = {r.prediction: list(r.cluster_path) for r in summary.collect()}
    lines = {r.prediction: list(r.cluster_path) for r in artifacts.read_center_lines_text(
        spark, f"{scratch}/center_lines").collect()}
    assert routes == lines
    dictionary = artifacts.load_dictionary(spark, f"{scratch}/url_dictionary")
    ids = sorted(r.id for r in dictionary.collect())
    assert ids == list(range(len(ids)))
    assert max(i for path in routes.values() for i in path) < len(ids)
    assert artifacts.load_model(f"{scratch}/model") is not None


def test_dictionary_save_replaces(spark, scratch):
    path = os.path.join(scratch, "dict")
    a = spark.createDataFrame([("x", 0), ("y", 1)], "fullurl string, id bigint")
    artifacts.save_dictionary(a, path)
    artifacts.save_dictionary(a, path)
    assert artifacts.load_dictionary(spark, path).count() == 2


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _row(e, u, url, minute, recv_minute, title=None, area="140100"):
    return (e, u, title, url, BASE + dt.timedelta(minutes=minute), area, None, None,
            BASE + dt.timedelta(minutes=recv_minute))


def test_export_appends_without_looking(spark, scratch):
    rows = _log(spark, [_row(1, "u", "/info/hunyin/1.html", 1, 1), _row(1, "u", "/info/hunyin/1.html", 1, 1)])
    path = os.path.join(scratch, "export")
    export.append_rows(rows, path)
    export.append_rows(rows, path)
    assert read_log(spark, path).count() == 4


def test_merge_upserts_by_event_id_and_is_idempotent(spark, scratch):
    target = _log(spark, [
        _row(1, "u", "/info/hunyin/1.html", 1, 1, title="old"),
        _row(2, "u", "/info/hunyin/2.html", 2, 2, title="kept"),
        _row(2, "u", "/info/hunyin/2.html", 2, 2, title="kept"),
    ])
    updates = _log(spark, [
        _row(1, "u", "/info/hunyin/1.html", 1, 1, title="new"),
        _row(3, "u", "/info/hunyin/3.html", 3, 3, title=None),
        _row(3, "u", "/info/hunyin/3.html", 3, 9, title="later"),
    ])
    path = os.path.join(scratch, "target")
    target.write.parquet(path)
    first = export.merge_into_export(spark, updates, path).collect()
    assert {r.event_id: r.pagetitle for r in first} == {1: "new", 2: "kept", 3: "later"}
    again = export.merge_into_export(spark, updates, path).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_validation_quarantines_rows_missing_a_key(spark):
    rows = _log(spark, [
        _row(1, "u", "/a.html", 1, 1),
        _row(1, "u", "/a.html", 1, 1),
        _row(2, "u", "/a.html", 1, 2),
        _row(3, None, None, 1, 1),
        _row(4, "u", None, 1, 1),
        (5, "u", None, "/a.html", None, None, None, None, BASE),
    ])
    checked = validation.validate_log(rows)
    assert sorted(r.event_id for r in checked.good.collect()) == [1, 2]
    reasons = {r.event_id: r.reason for r in checked.quarantine.collect()}
    assert reasons == {3: "userid is null", 4: "fullurl is null", 5: "timestamp_format is null"}


def test_schema_check_refuses_other_types(spark):
    bad = spark.createDataFrame([(1, "u")], "event_id string, userid string")
    with pytest.raises(ValueError):
        check_schema(bad, LOG_SCHEMA, "bad")


def test_catalog_table_roundtrip(spark):
    rows = _log(spark, [_row(1, "u", "/a.html", 1, 1)])
    rows.write.mode("overwrite").saveAsTable("clickpath_catalog_test")
    back = jdbc.scan_catalog_table(spark, "clickpath_catalog_test")
    assert back.select(*LOG_COLUMNS).collect() == rows.collect()
    spark.sql("DROP TABLE clickpath_catalog_test")


def test_sql_functions_score_like_the_dataframe_api(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT clickpath_interest(2, 3) AS i, clickpath_interest_text(2, 3) AS t, "
        "clickpath_recommend(array(1L, 2L, 1L, 3L, 3L), array(1L, 9L)) AS r, "
        "clickpath_hits(array(3L, 8L), array(1L, 2L, 1L, 3L, 3L)) AS h, clickpath_count(array(1L, 2L)) AS n"
    ).first()
    assert list(row.i) == [4.0, 3.0, 0.0]
    assert row.t == "4.0,3.0,0.0"
    assert list(row.r) == [2, 1, 3, 3]
    assert list(row.h) == [3]
    assert row.n == 2


def test_kmeans_fit_job_sizes_add_up(spark, tables_root, features):
    out = training.kmeans_fit(spark, os.path.join(tables_root, "sf0.01")).collect()
    assert 1 <= len(out) <= 10
    assert sum(r.users for r in out) == features.count()
    assert all(len(r.center) == 28 for r in out)


def test_k_sweep_reports_each_k(spark, tables_root):
    rows = training.choose_k_sweep(spark, os.path.join(tables_root, "sf0.001"), ks=range(2, 6)).collect()
    assert [r.k for r in rows] == [2, 3, 4, 5]
    assert all(1 <= r.clusters <= r.k and r.cost >= 0 for r in rows)
    assert rows[-1].cost <= rows[0].cost


def test_out_of_sample_evaluation_scores_both_settings(spark, tables_root):
    rows = {r.setting: r for r in training.out_of_sample_evaluation(spark, os.path.join(tables_root, "sf0.01")).collect()}
    assert set(rows) == {"out_of_sample", "in_sample"}
    for r in rows.values():
        assert 0 <= r.good <= r.allurl
        assert r.precision_pct is None or 0 <= r.precision_pct <= 100


def test_one_pass_validation_matches_two_outputs(spark):
    rows = _log(spark, [
        _row(1, "u", "/a.html", 1, 1),
        _row(1, "u", "/a.html", 1, 1),
        _row(3, None, None, 1, 1),
        _row(3, None, None, 1, 1),
        _row(4, "u", None, 1, 1),
    ])
    tagged = validation.validated_rows(rows)
    good = sorted(r.event_id for r in tagged.where("status = 'valid'").collect())
    bad = sorted((r.event_id, r.reason) for r in tagged.where("status = 'quarantine'").collect())
    assert good == [1]
    assert bad == [(3, "userid is null"), (3, "userid is null"), (4, "fullurl is null")]


def test_full_log_training_saves_width_200_model(spark, tables_root, scratch):
    summary = training.train_full_log_model(spark, os.path.join(tables_root, "sf0.001"), scratch)
    routes = {r.prediction: list(r.cluster_path) for r in summary.collect()}
    assert routes and all(1 <= len(p) <= 200 for p in routes.values())
    model = artifacts.load_model(f"{scratch}/model")
    assert all(len(c) == 200 for c in model.clusterCenters())
    lines = {r.prediction: list(r.cluster_path) for r in artifacts.read_center_lines_text(
        spark, f"{scratch}/center_lines").collect()}
    assert lines == routes
