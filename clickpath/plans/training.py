"""Training jobs: fit the path model, save it with its dictionary and cluster paths, sweep k.

Fitted models are not reproducible across partitionings even with a fixed
seed (k-means|| samples per partition), so a job fits once and saves; later
jobs load what was saved instead of refitting.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import area_models, clustering, page_model, recommend, taste
from clickpath.operators.cleaning import clean_clicks
from clickpath.operators.paths import attach_ids, featurize, url_dictionary, view_places
from clickpath.runtime import fresh_dir, work_table
from clickpath.schema import FULL_LOG_CAP, HISTORY_LENGTH, K, PATH_CAP, SEED, VECTOR_WIDTH, VIEW_COLUMNS
from clickpath.sources.artifacts import (
    load_dictionary,
    load_model,
    publish_model,
    read_center_lines_text,
    save_dictionary,
    save_model,
    write_center_lines,
)
from clickpath.sources.tables import (
    collect_centers,
    read_center_lines,
    read_centers,
    read_pageviews,
    read_url_ids,
    read_views,
)


class TrainedModel(NamedTuple):
    dictionary: DataFrame
    features: DataFrame
    model: KMeansModel
    assigned: DataFrame
    routes: DataFrame


def train(
    cleaned: DataFrame, cap: int = PATH_CAP, width: int = VECTOR_WIDTH, k: int = K, seed: int = SEED
) -> TrainedModel:
    """Featurize cleaned views, fit k-means and derive each cluster's path.

    The features are written once as a work table: the fit iterates over
    them and the cluster paths read them again.
    """
    dictionary, features = featurize(cleaned, cap, width)
    features = work_table(features, "features")
    model = clustering.fit_kmeans(features, k, seed)
    assigned = clustering.predict(model, features)
    return TrainedModel(dictionary, features, model, assigned, clustering.routes_of(assigned))


def save_training(spark: SparkSession, trained: TrainedModel, root: str, params: dict) -> None:
    """Dictionary, model, cluster-path lines and parameters under one folder, replacing a prior run."""
    save_dictionary(trained.dictionary, f"{root}/url_dictionary")
    save_model(trained.model, f"{root}/model")
    write_center_lines(clustering.center_lines(trained.routes), f"{root}/center_lines")
    spark.createDataFrame([tuple(str(v) for v in params.values())], list(params)).coalesce(1).write.mode(
        "overwrite"
    ).json(f"{root}/params")


def _route_summary(trained: TrainedModel) -> DataFrame:
    sizes = trained.assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("users"))
    return trained.routes.join(sizes, "prediction").select("prediction", "users", "cluster_path")


def _train_job(spark, log, cap, width, out_dir, name) -> DataFrame:
    trained = train(clean_clicks(log.select(*VIEW_COLUMNS)), cap, width)
    root = out_dir or fresh_dir(spark, name)
    save_training(spark, trained, root, {"cap": cap, "width": width, "k": K, "seed": SEED})
    return _route_summary(trained)


def train_path_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment training job on the export table: 28 views, width 28, k 10, seed 100.

    Saves model, dictionary, cluster-path lines and parameters under
    ``out_dir``; returns each cluster's size and path.
    """
    log = read_pageviews(spark, tables_dir, "segment_export")
    return _train_job(spark, log, PATH_CAP, VECTOR_WIDTH, out_dir, "train_path_model")


def train_full_log_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full-log training job: 200 views, width 200, k 10, seed 100; saves and returns cluster paths."""
    log = read_pageviews(spark, tables_dir)
    return _train_job(spark, log, FULL_LOG_CAP, FULL_LOG_CAP, out_dir, "train_full_log_model")


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means (k 10, seed 100) on the cleaned log's width-28 interest vectors: one row per centroid."""
    _, features = featurize(clean_clicks(read_views(spark, tables_dir)), PATH_CAP, VECTOR_WIDTH)
    features = work_table(features, "features")
    model = clustering.fit_kmeans(features, K, SEED)
    centers = spark.createDataFrame(clustering.model_centers(model), "cluster int, center array<double>")
    sizes = clustering.cluster_sizes(clustering.predict(model, features), centers)
    return centers.join(sizes, F.col("cluster") == F.col("prediction")).select("cluster", "users", "center")


def model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save (replacing a saved model), reload, and predict with both models."""
    _, features = featurize(clean_clicks(read_views(spark, tables_dir)), PATH_CAP, VECTOR_WIDTH)
    features = work_table(features, "features")
    model = clustering.fit_kmeans(features, K, SEED)
    path = f"{out_dir or fresh_dir(spark, 'model_roundtrip')}/model"
    save_model(model, path)
    save_model(model, path)  # a second save must replace the first
    reloaded = load_model(path)
    fitted = clustering.predict(model, features).withColumnRenamed("prediction", "prediction_fitted")
    again = clustering.predict(reloaded, fitted)
    return again.select("userid", "prediction_fitted", F.col("prediction").alias("prediction_reloaded"))


def choose_k_sweep(spark: SparkSession, tables_dir: str, ks=range(2, 21)) -> DataFrame:
    """Training cost of k-means for each k, to choose the number of clusters.

    ``clusters`` is the number of centroids actually returned, which can be
    below k when the data have fewer distinct vectors.
    """
    _, features = featurize(clean_clicks(read_views(spark, tables_dir)), PATH_CAP, VECTOR_WIDTH)
    features = work_table(features, "features")
    rows = []
    for k in ks:
        model = clustering.fit_kmeans(features, k, SEED)
        rows.append((int(k), len(model.clusterCenters()), float(model.summary.trainingCost)))
    return spark.createDataFrame(rows, "k int, clusters int, cost double")


def out_of_sample_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision when the model never saw the test users, next to the in-sample figure.

    The out-of-sample model is trained on the cleaned views of every user
    who is not a test user, with its own dictionary; test users are encoded
    with that dictionary and scored against its cluster paths.
    """
    cleaned = work_table(clean_clicks(read_views(spark, tables_dir)), "cleaned")
    test_users = recommend.split_test_users(cleaned).where("is_test").select("userid")
    rows = []
    for setting, train_rows in (
        ("out_of_sample", cleaned.join(test_users, "userid", "left_anti")),
        ("in_sample", cleaned),
    ):
        trained = train(train_rows)
        centers = clustering.model_centers(trained.model)
        ev = recommend.evaluate(cleaned, trained.dictionary, centers, trained.routes)
        rows.append(ev.score.select(F.lit(setting).alias("setting"), "good", "allurl", "precision_pct"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def train_page_interest_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = K) -> DataFrame:
    """Cluster users by the pages they saw and recommend each cluster's most viewed pages.

    Test users take no part in training. Returned is one row per cluster: its
    trained users and path, and how its recommendations do for test users of
    whom ten pages are known. Saves ``url_dictionary``, ``model``,
    ``center_lines`` and the pooled ``precision`` under ``out_dir``.
    """
    root = out_dir or fresh_dir(spark, "train_page_interest_model")
    cleaned = work_table(clean_clicks(read_views(spark, tables_dir)), "cleaned")
    save_dictionary(url_dictionary(cleaned), f"{root}/url_dictionary")
    dictionary = load_dictionary(spark, f"{root}/url_dictionary")
    paths = work_table(page_model.ordered_pages(attach_ids(cleaned, dictionary)), "page_paths")
    test_users = recommend.split_test_users(cleaned).where("is_test").select("userid")
    training = paths.join(test_users, "userid", "left_anti")
    model = page_model.fit_page_clusters(training, dictionary.count(), k)
    model.write().overwrite().save(f"{root}/model")
    assigned = work_table(page_model.page_clusters(model, training), "page_clusters")
    routes = work_table(page_model.page_cluster_routes(assigned), "page_cluster_routes")
    write_center_lines(clustering.center_lines(routes), f"{root}/center_lines")

    scored = work_table(page_model.recommend_by_pages(model, paths.join(test_users, "userid"), routes), "page_recommendations")
    recommend.pooled_precision(scored).write.mode("overwrite").parquet(f"{root}/precision")
    tested = recommend.precision_by_cluster(scored).withColumnRenamed("users", "test_users")
    sizes = assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("users"))
    return sizes.join(routes, "prediction").join(tested, "prediction", "left").select(
        "prediction",
        "users",
        "cluster_path",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("test_users", "good", "allurl")],
        "precision_pct",
    )


def publish_better_model(spark: SparkSession, tables_dir: str, service_dir: str | None = None) -> DataFrame:
    """Train a candidate without the test users and publish it if it recommends better to them than the saved model.

    The candidate is saved in a folder of its own below ``service_dir``. What is
    in service changes only if the candidate wins; ``model_in_service`` tells
    its folder. Returns both models' test users and precision.
    """
    service = service_dir or fresh_dir(spark, "publish_better_model")
    cleaned = work_table(clean_clicks(read_views(spark, tables_dir)), "cleaned")
    saved = recommend.evaluate(
        cleaned, read_url_ids(spark, tables_dir), collect_centers(read_centers(spark, tables_dir)), read_center_lines(spark, tables_dir)
    )
    scores = {"saved": recommend.test_score(saved.recommendations)}

    test_users = recommend.split_test_users(cleaned).where("is_test").select("userid")
    training = work_table(cleaned.join(test_users, "userid", "left_anti"), "training_views")
    candidate_dir = f"{service}/model-{uuid.uuid4().hex}"
    if training.isEmpty():
        scores["candidate"] = (0, 0, 0, None)
    else:
        candidate = train(training)
        save_training(spark, candidate, candidate_dir, {"cap": PATH_CAP, "width": VECTOR_WIDTH, "k": K, "seed": SEED})
        scores["candidate"] = recommend.test_score(
            recommend.evaluate(
                cleaned,
                load_dictionary(spark, f"{candidate_dir}/url_dictionary"),
                clustering.model_centers(candidate.model),
                read_center_lines_text(spark, f"{candidate_dir}/center_lines"),
            ).recommendations
        )
    winner = "candidate" if recommend.is_better(scores["candidate"][-1], scores["saved"][-1]) else "saved"
    if winner == "candidate":
        publish_model(spark, service, candidate_dir)
    return spark.createDataFrame(
        [(model, *score, model == winner) for model, score in scores.items()],
        "model string, users long, good long, allurl long, precision_pct double, published boolean",
    )


def train_area_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per visitor area: a recommender trained on its rows alone, and its precision for its test users.

    Writes ``url_dictionary``, ``centers``, ``cluster_paths`` and ``scores`` to
    the new folder ``out_dir``, each with the area as a column.
    """
    root = out_dir or fresh_dir(spark, "train_area_models")
    log = read_pageviews(spark, tables_dir).select("realareacode", *VIEW_COLUMNS)
    models = area_models.train_and_score(log)
    models.dictionary.write.parquet(f"{root}/url_dictionary")
    models.centers.write.parquet(f"{root}/centers")
    models.routes.write.parquet(f"{root}/cluster_paths")
    models.scores.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def train_taste_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten unseen pages that suit each test user best, by vectors learned from who viewed what.

    Of the test users only the first ten pages are learned from; ``hit`` tells
    the recommended pages that they viewed later. Writes ``user_vectors``,
    ``page_vectors``, ``recommendations`` and the pooled ``precision`` to the
    new folder ``out_dir``.
    """
    root = out_dir or fresh_dir(spark, "train_taste_model")
    cleaned = work_table(clean_clicks(read_views(spark, tables_dir)), "cleaned")
    test_users = work_table(recommend.split_test_users(cleaned).where("is_test").select("userid"), "test_users")
    # Only test users have held-out pages, so only their rows need a place.
    placed = view_places(cleaned.join(test_users, "userid"))
    pages = work_table(
        cleaned.join(test_users, "userid", "left_anti")
        .select("userid", "fullurl", F.lit(False).alias("tested"), F.lit(False).alias("held_out"))
        .union(placed.select("userid", "fullurl", F.lit(True), F.col("pos") >= HISTORY_LENGTH)),
        "split_pages",
    )
    learned = pages.where("not held_out")
    urls = work_table(url_dictionary(learned).select("fullurl", F.col("id").cast("int").alias("page")), "page_numbers")
    names = url_dictionary(learned.select(F.col("userid").alias("fullurl")))
    users = work_table(names.select(F.col("fullurl").alias("userid"), F.col("id").cast("int").alias("user")), "user_numbers")
    views = work_table(learned.join(urls, "fullurl").join(users, "userid").select("user", "page", "tested"), "learned_views")
    columns = "userid string, rank int, fullurl string, score double, hit boolean"
    if views.isEmpty():
        return spark.createDataFrame([], columns)

    model = taste.fit_tastes(views)
    for vectors, numbers, name in ((model.users, users, "user"), (model.pages, urls, "page")):
        vectors.join(numbers, name).drop(name).write.parquet(f"{root}/{name}_vectors")
    best = taste.unseen_pages(model, views.where("tested")).join(urls, "page").join(users, "user")
    later = pages.where("held_out").select("userid", "fullurl", F.lit(True).alias("hit"))
    found = best.join(later, ["userid", "fullurl"], "left").withColumn("hit", F.coalesce("hit", F.lit(False)))
    found.select("userid", "rank", "fullurl", "score", "hit").write.parquet(f"{root}/recommendations")
    stored = spark.read.parquet(f"{root}/recommendations")
    counted = stored.select(F.col("hit").cast("int").alias("n_hits"), F.lit(1).alias("n_recommended"))
    recommend.pooled_precision(counted).write.parquet(f"{root}/precision")
    return stored
