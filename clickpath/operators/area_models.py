"""A path recommender of its own for every visitor area, all trained and scored in the same few jobs.

The area is part of every key: cleaning, dictionaries, paths and cluster paths
count within one area only. An interest vector depends on nothing but the
length of the path, so an area has at most as many distinct vectors as the
vector is wide, and its k-means is a small group however many users it has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import is_test_user
from clickpath.operators.cleaning import clean_clicks, first_n_clicks
from clickpath.operators.clustering import routes_of
from clickpath.operators.paths import attach_ids, url_dictionary, user_paths
from clickpath.operators.recommend import attach_cluster_paths, recommend
from clickpath.runtime import work_table
from clickpath.schema import HISTORY_LENGTH, K, PATH_CAP, SEED, TEST_MIN_ROWS, VECTOR_WIDTH

AREA = "realareacode"


class AreaModels(NamedTuple):
    """Stored tables of all areas' recommenders, each with the area as a column."""

    dictionary: DataFrame
    centers: DataFrame
    routes: DataFrame
    scores: DataFrame


def within_area(column: str) -> F.Column:
    """The value of a text column made distinct per area; values of one area keep their order and their ends."""
    return F.concat(F.length(AREA).cast("string"), F.lit(":"), AREA, column)


def clean_by_area(log: DataFrame) -> DataFrame:
    """The log's rows that cleaning keeps when every area is cleaned alone. ``userid`` and ``fullurl`` carry the area.

    ``visitor`` is the user id as logged.
    """
    keyed = log.where(F.col(AREA).isNotNull()).withColumn("visitor", F.col("userid"))
    return clean_clicks(keyed.withColumns({c: within_area(c) for c in ("userid", "fullurl")}))


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int = 20, tol: float = 1e-4) -> np.ndarray:
    """Centroids of a few weighted points: k-means++ start, then Lloyd's iterations. At most one per distinct point."""
    draw = np.random.default_rng(seed)
    centers = points[[draw.choice(len(points), p=weights / weights.sum())]]
    while len(centers) < min(k, len(points)):
        far = ((points[:, None] - centers) ** 2).sum(2).min(1) * weights
        centers = np.vstack([centers, points[draw.choice(len(points), p=far / far.sum())]])
    for _ in range(max_iter):
        own = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
        moved = np.array([np.average(points[own == c], axis=0, weights=weights[own == c]) if (own == c).any() else centers[c]
                          for c in range(len(centers))])
        shift = ((moved - centers) ** 2).sum(1).max()
        centers = moved
        if shift <= tol * tol:
            break
    return centers


def length_clusters(lengths: DataFrame, width: int = VECTOR_WIDTH, k: int = K, seed: int = SEED) -> DataFrame:
    """K-means per area: the nearest cluster of every path length from 1 to ``width``, with its centroid.

    ``lengths`` has the area, ``length`` (1 to ``width``) and ``n``, the number
    of users with paths that long: at most ``width`` rows per area.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length")
        place = np.arange(width)
        vectors = np.where(place < np.arange(1, width + 1)[:, None], width + 1.0 - place, 0.0)
        centers = weighted_kmeans(vectors[rows["length"].to_numpy() - 1], rows["n"].to_numpy(float), k, seed)
        cluster = ((vectors[:, None] - centers) ** 2).sum(2).argmin(1)
        return pd.DataFrame(
            {AREA: rows[AREA].iloc[0], "length": np.arange(1, width + 1), "cluster": cluster, "center": list(centers[cluster])}
        )

    return lengths.groupBy(AREA).applyInPandas(fit, f"{AREA} string, length int, cluster int, center array<double>")


def train_and_score(log: DataFrame, cap: int = PATH_CAP, width: int = VECTOR_WIDTH) -> AreaModels:
    """Train every area's recommender without its test users and score it on them.

    ``scores`` has one row per area of the log. ``cap`` must not exceed ``width``.
    """
    cleaned = work_table(clean_by_area(log).select(AREA, "visitor", "userid", "fullurl", "event_id", "timestamp_format", "received_at"),
                         "cleaned_by_area")
    users = cleaned.groupBy(AREA, "userid", "visitor").agg(F.count(F.lit(1)).alias("n"))
    is_test = (F.col("n") > TEST_MIN_ROWS) & is_test_user(F.col("visitor"), SEED)
    users = work_table(users.select(AREA, "userid", "n", is_test.alias("is_test")), "area_users")
    areas = users.select(AREA, "userid")

    training = cleaned.join(users.where("is_test"), "userid", "left_anti")
    kept = work_table(first_n_clicks(training, cap, [AREA, "userid", "fullurl", "event_id", "timestamp_format"]), "kept_views")
    # Ids are dense over all areas, and those of one area follow one another.
    dictionary = work_table(url_dictionary(kept), "area_dictionary")
    paths = work_table(user_paths(attach_ids(kept, dictionary)).join(areas, "userid").select(AREA, "userid", "path"), "area_paths")
    lengths = paths.groupBy(AREA, F.size("path").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    clusters = work_table(length_clusters(lengths, width), "area_clusters")

    # A cluster is known by its area and its number.
    found = clusters.select(AREA, "length", F.struct(AREA, "cluster").alias("prediction"))
    routes = work_table(routes_of(paths.withColumn("length", F.size("path")).join(found, [AREA, "length"])), "area_routes")

    tested = user_paths(attach_ids(cleaned.join(users.where("is_test"), "userid", "left_semi"), dictionary)).join(areas, "userid")
    split = tested.select(
        AREA, "userid", F.slice("path", 1, HISTORY_LENGTH).alias("history"),
        F.slice("path", HISTORY_LENGTH + 1, F.greatest(F.size("path") - HISTORY_LENGTH, F.lit(0))).alias("holdout"),
    )
    assigned = split.withColumn("length", F.size("history")).join(found, [AREA, "length"])
    recommended = recommend(attach_cluster_paths(assigned, routes)).groupBy(f"prediction.{AREA}").agg(
        F.sum("n_hits").alias("good"), F.sum("n_recommended").alias("allurl")
    )
    sides = users.groupBy(AREA).agg(
        F.sum("n").alias("clicks"), F.count_if(~F.col("is_test")).alias("train_users"), F.count_if("is_test").alias("test_users")
    )
    scores = log.where(F.col(AREA).isNotNull()).select(AREA).distinct().join(sides, AREA, "left").join(recommended, AREA, "left")
    counts = ("clicks", "train_users", "test_users", "good", "allurl")
    scores = scores.select(AREA, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]).withColumn(
        "precision_pct", F.try_divide(F.lit(100.0) * F.col("good"), F.col("allurl").cast("double"))
    )

    # Saved as each area's own: URLs as logged and ids from 0.
    pages = kept.select(AREA, "fullurl").distinct().join(dictionary, "fullurl")
    starts = pages.groupBy(AREA).agg(F.min("id").alias("_start"))
    own_url = F.expr(f"substring(fullurl, length({AREA}) + length(cast(length({AREA}) as string)) + 2)")
    own_routes = routes.select(F.col(f"prediction.{AREA}"), F.col("prediction.cluster"), "cluster_path").join(starts, AREA)
    return AreaModels(
        pages.join(starts, AREA).select(AREA, own_url.alias("fullurl"), (F.col("id") - F.col("_start")).alias("id")),
        clusters.select(AREA, "cluster", "center").distinct(),
        own_routes.select(AREA, "cluster", F.transform("cluster_path", lambda p: p - F.col("_start")).alias("cluster_path")),
        scores,
    )
