"""Clustering visitors by which pages they saw, and recommendations from those clusters.

A visitor is a sparse vector with one place per page of the site. Pages that
everybody sees say little, so each page weighs by how rare it is, and vectors
are compared by their angle: a long history is not far from a short one with
the same pages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.operators.paths import view_places
from clickpath.operators.recommend import attach_cluster_paths, recommend
from clickpath.runtime import work_table
from clickpath.schema import HISTORY_LENGTH, K, PATH_CAP, SEED


def ordered_pages(cleaned: DataFrame) -> DataFrame:
    """One row per user: the ids of all their pages in view order. ``cleaned`` has one row per user and page."""
    placed = view_places(cleaned.where("userid is not null"))
    pages = F.sort_array(F.collect_list(F.struct("pos", "id")))
    return placed.groupBy("userid").agg(pages.alias("_p")).select("userid", F.transform("_p", lambda p: p["id"]).alias("path"))


def fit_page_clusters(paths: DataFrame, pages: int, k: int = K, seed: int = SEED) -> PipelineModel:
    """K-means on the pages of ``path``; the vectors have at least four places for each of ``pages`` pages."""
    width = 1 << max(10, (4 * pages - 1).bit_length())
    kmeans = KMeans(featuresCol="weighted", predictionCol="cluster", distanceMeasure="cosine", k=k, seed=seed, solver="row")
    steps = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=width, binary=True),
        IDF(inputCol="counts", outputCol="weighted"),
        kmeans,
    ]
    seen = work_table(with_words(paths, "path").select("words"), "page_words")
    return Pipeline(stages=steps).fit(seen)


def with_words(paths: DataFrame, pages: str) -> DataFrame:
    """``paths`` with the page ids of an array column as text; users without a page have no direction and go."""
    return paths.where(F.size(pages) > 0).withColumn("words", F.col(pages).cast("array<string>"))


def page_clusters(model: PipelineModel, paths: DataFrame, pages: str = "path") -> DataFrame:
    """``paths`` with the cluster of each user as ``prediction``."""
    found = model.transform(with_words(paths, pages))
    return found.select(*paths.columns, F.col("cluster").cast("int").alias("prediction"))


def page_cluster_routes(assigned: DataFrame, length: int = PATH_CAP) -> DataFrame:
    """The pages that most members of each cluster saw, the most viewed first, as ``cluster_path``."""
    viewed = assigned.select("prediction", F.explode("path").alias("id")).groupBy("prediction", "id").agg(F.count("*").alias("n"))
    first = Window.partitionBy("prediction").orderBy(F.desc("n"), "id")
    best = viewed.withColumn("place", F.row_number().over(first)).where(F.col("place") <= length)
    listed = best.groupBy("prediction").agg(F.sort_array(F.collect_list(F.struct("place", "id"))).alias("_p"))
    return listed.select("prediction", F.transform("_p", lambda p: p["id"]).alias("cluster_path"))


def recommend_by_pages(
    model: PipelineModel, paths: DataFrame, routes: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Recommendations for users of whom only the first ``history_length`` pages are known, and what they hit."""
    rest = F.greatest(F.size("path") - history_length, F.lit(0))
    split = paths.select(
        "userid", F.slice("path", 1, history_length).alias("history"), F.slice("path", history_length + 1, rest).alias("holdout")
    )
    return recommend(attach_cluster_paths(page_clusters(model, split, "history"), routes), distinct=True)
