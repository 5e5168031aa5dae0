"""Test users, history/holdout split, cluster-path recommendations and their precision."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.columns import (
    distinct_difference,
    interest_vector,
    is_test_user,
    members_of,
    multiset_difference,
)
from clickpath.operators.clustering import Centers, assign_clusters
from clickpath.operators.paths import encode_urls, user_paths
from clickpath.runtime import work_table
from clickpath.schema import HISTORY_LENGTH, SEED, TEST_MIN_ROWS, VECTOR_WIDTH


def split_test_users(
    cleaned: DataFrame, min_rows: int = TEST_MIN_ROWS, seed: int = SEED, weights: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Eligible users (more than ``min_rows`` cleaned rows) with a deterministic test flag.

    The flag hashes the user id alone, so it does not depend on partitioning
    or on which other users exist.
    """
    eligible = (
        cleaned.where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > min_rows)
    )
    return eligible.select("userid", is_test_user(F.col("userid"), seed, weights).alias("is_test"))


def test_cohort_clicks(
    cleaned: DataFrame, min_rows: int = TEST_MIN_ROWS, seed: int = SEED, weights: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Every cleaned row of the test users (the eligible users that :func:`split_test_users` flags).

    The hash test runs per row first; the row count comes from a window over
    the user, which needs no second pass over the log: cleaned rows are
    already partitioned by user and hold at most one row per page.
    """
    rows = cleaned.where(F.col("userid").isNotNull() & is_test_user(F.col("userid"), seed, weights))
    n = F.count(F.lit(1)).over(Window.partitionBy("userid"))
    return rows.withColumn("_n", n).where(F.col("_n") > min_rows).drop("_n")


def build_test_set(
    cleaned: DataFrame,
    dictionary: DataFrame,
    min_rows: int = TEST_MIN_ROWS,
    seed: int = SEED,
    history_length: int = HISTORY_LENGTH,
    width: int = VECTOR_WIDTH,
    weights: tuple[int, int] = (1, 2),
) -> DataFrame:
    """Test users' encoded paths split into a history and the held-out rest.

    ``interest`` is computed from the history, as it is what a live visitor
    would have shown.
    """
    cohort = test_cohort_clicks(cleaned, min_rows, seed, weights)
    paths = user_paths(encode_urls(cohort, dictionary)).where(F.size("path") > 0)
    history = F.slice("path", 1, history_length)
    holdout = F.slice("path", history_length + 1, F.greatest(F.size("path") - history_length, F.lit(0)))
    return paths.select(
        "userid",
        history.alias("history"),
        F.when(F.size("path") > history_length, holdout).otherwise(F.array().cast("array<bigint>")).alias("holdout"),
    ).withColumn("interest", interest_vector(F.size("history"), width))


def attach_cluster_paths(assigned: DataFrame, routes: DataFrame) -> DataFrame:
    """Each assigned user with their cluster's path; users of a cluster without a path drop out."""
    return assigned.join(routes.select("prediction", "cluster_path"), "prediction")


def predict_cluster_paths(test_set: DataFrame, centers: Centers, routes: DataFrame) -> DataFrame:
    """Nearest saved centroid for each test user, plus that cluster's saved path."""
    assigned = assign_clusters(test_set, centers).drop("distance")
    return attach_cluster_paths(assigned, routes)


def recommend(predicted: DataFrame, distinct: bool = False) -> DataFrame:
    """Recommended pages (cluster path minus history) and the held-out pages among them.

    By default the difference is an order-keeping multiset difference, which
    is what the pooled precision measures; ``distinct=True`` recommends each
    unvisited page of the path once.
    """
    rec = (
        distinct_difference(F.col("cluster_path"), F.col("history"))
        if distinct
        else multiset_difference(F.col("cluster_path"), F.col("history"))
    )
    out = predicted.select(
        "userid",
        "prediction",
        members_of(F.col("holdout"), F.col("cluster_path")).alias("hits"),
        rec.alias("recommended"),
    )
    return out.withColumn("n_hits", F.size("hits")).withColumn("n_recommended", F.size("recommended"))


def pooled_precision(recommendations: DataFrame) -> DataFrame:
    """One row: total hits, total recommendations and 100 * hits / recommendations (NULL on 0)."""
    agg = recommendations.agg(
        F.coalesce(F.sum("n_hits"), F.lit(0)).cast("long").alias("good"),
        F.coalesce(F.sum("n_recommended"), F.lit(0)).cast("long").alias("allurl"),
    )
    return agg.select(
        "good",
        "allurl",
        F.try_divide(F.lit(100.0) * F.col("good").cast("double"), F.col("allurl").cast("double")).alias(
            "precision_pct"
        ),
    )


def test_score(recommendations: DataFrame) -> tuple[int, int, int, float | None]:
    """Test users with a cluster path, hits, recommendations and their pooled precision (None on 0)."""
    stored = work_table(recommendations.select("n_hits", "n_recommended"), "scored_users")
    return stored.count(), *pooled_precision(stored).first()


def is_better(candidate: float | None, saved: float | None) -> bool:
    """Whether a candidate's precision beats the saved model's; any precision beats none."""
    return candidate is not None and (saved is None or candidate > saved)


def precision_by_cluster(recommendations: DataFrame) -> DataFrame:
    """Pooled precision per cluster of the test users."""
    agg = recommendations.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n_hits").cast("long").alias("good"),
        F.sum("n_recommended").cast("long").alias("allurl"),
    )
    return agg.select(
        "prediction",
        "users",
        "good",
        "allurl",
        F.try_divide(F.lit(100.0) * F.col("good").cast("double"), F.col("allurl").cast("double")).alias(
            "precision_pct"
        ),
    )


class Evaluation(NamedTuple):
    recommendations: DataFrame
    score: DataFrame


def evaluate(
    cleaned: DataFrame,
    dictionary: DataFrame,
    centers: Centers,
    routes: DataFrame,
    distinct: bool = False,
    **test_options,
) -> Evaluation:
    """The scoring job: test set, cluster paths, recommendations and pooled precision."""
    test_set = build_test_set(cleaned, dictionary, **test_options)
    predicted = predict_cluster_paths(test_set, centers, routes)  # keeps history and holdout
    recs = recommend(predicted, distinct)
    return Evaluation(recs, pooled_precision(recs))


def recommend_for_visitors(
    cleaned: DataFrame, dictionary: DataFrame, centers: Centers, routes: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """For every cleaned visitor: their cluster and that cluster's pages they have not visited."""
    return recommend_encoded(encode_urls(cleaned, dictionary), centers, routes, width)


def assign_lengths(spark: SparkSession, centers: Centers, width: int = VECTOR_WIDTH) -> DataFrame:
    """The cluster of every path length, as ``length, prediction``.

    Paths longer than the vector look alike, so there are ``width`` rows.
    """
    lengths = spark.range(1, width + 1, numPartitions=1).select(F.col("id").cast("int").alias("length"))
    featurized = lengths.withColumn("interest", interest_vector(F.col("length"), width))
    return assign_clusters(featurized, centers).select("length", "prediction")


def recommend_encoded(
    encoded: DataFrame, centers: Centers, routes: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Like :func:`recommend_for_visitors`, for cleaned views that have their page ids.

    Interest depends on the number of pages alone, so clusters are assigned to
    path lengths, not to every user.
    """
    paths = user_paths(encoded).where(F.size("path") > 0)
    lengths = F.broadcast(assign_lengths(encoded.sparkSession, centers, width))
    assigned = paths.withColumn("length", F.least(F.size("path"), F.lit(width))).join(lengths, "length")
    with_routes = attach_cluster_paths(assigned, routes)
    return with_routes.select(
        "userid", "prediction", distinct_difference(F.col("cluster_path"), F.col("path")).alias("recommended")
    )


def visit_recommendations(
    encoded: DataFrame, visits: DataFrame, centers: Centers, routes: DataFrame, width: int = VECTOR_WIDTH
) -> DataFrame:
    """How well each visit is foretold from the user's earlier visits: one row per visit that has any.

    ``encoded`` has cleaned views with page ids, ``visits`` the visit of each
    view instant. A page counts in the first visit that has it. Only the number
    of earlier pages decides on a cluster, and only pages in some cluster path
    can be hits, so no list grows with a user's history.
    """
    first = encoded.join(visits, ["userid", "timestamp_format"]).groupBy("userid", "id").agg(
        F.min("visit_no").alias("visit_no")
    )
    first = work_table(first, "first_visits")
    earlier = Window.partitionBy("userid").orderBy("visit_no").rowsBetween(Window.unboundedPreceding, -1)
    found = first.groupBy("userid", "visit_no").agg(F.count(F.lit(1)).alias("_new"))
    found = found.withColumn("_before", F.sum("_new").over(earlier)).where("_before > 0")

    # Histories longer than the vector look alike, so there are ``width`` cases.
    cases = encoded.sparkSession.range(1, width + 1).select(F.col("id").alias("_case"))
    cases = cases.withColumn("interest", interest_vector(F.col("_case"), width))
    cases = attach_cluster_paths(assign_clusters(cases, centers), routes).drop("interest", "distance")
    found = found.withColumn("_case", F.least("_before", F.lit(width))).join(F.broadcast(cases), "_case")

    in_paths = routes.select(F.explode("cluster_path").alias("id")).distinct()
    met = first.join(in_paths, "id").groupBy("userid").agg(F.collect_list(F.struct("visit_no", "id")).alias("_met"))
    own = F.filter("_met", lambda m: F.array_contains("cluster_path", m["id"]))
    found = found.join(met, "userid", "left").withColumn("_met", F.coalesce(own, F.array()))
    scored = found.select(
        "userid",
        "visit_no",
        "prediction",
        F.size(F.filter("_met", lambda m: m["visit_no"] == F.col("visit_no"))).alias("n_hits"),
        (F.size("cluster_path") - F.size(F.filter("_met", lambda m: m["visit_no"] < F.col("visit_no")))).alias("n_recommended"),
    )
    return scored.withColumn("precision_pct", F.try_divide(F.lit(100.0) * F.col("n_hits"), F.col("n_recommended").cast("double")))


def page_viewers(encoded: DataFrame) -> DataFrame:
    """Distinct users per page id, as ``id, viewers``."""
    return encoded.select("userid", "id").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("viewers"))


def compare_with_most_viewed(predicted: DataFrame, viewers: DataFrame) -> DataFrame:
    """Precision of the cluster paths next to that of as many of the most viewed pages.

    ``predicted`` is a stored table with each user's history, holdout and
    cluster path. Nobody is recommended more pages than their path has, so the
    ranking is cut at the longest path and history together.
    """
    own = F.array_except("cluster_path", "history")
    depth = predicted.agg(F.max(F.size("cluster_path") + F.size("history"))).first()[0] or 0
    top = viewers.orderBy(F.desc("viewers"), "id").limit(depth)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("viewers")).alias("order"), "id"))).alias("r"))
    ranking = ranked.select(F.transform("r", lambda p: p["id"])).scalar()
    lists = predicted.select("history", "holdout", own.alias("cluster_path"), ranking.alias("_ranking")).withColumn(
        "most_viewed", F.slice(F.array_except("_ranking", "history"), 1, F.size("cluster_path"))
    )
    methods = ["cluster_path", "most_viewed"]
    sums = [F.count(F.lit(1)).alias("users")]
    for method in methods:
        hits = F.size(F.array_intersect(method, "holdout"))
        sums += [F.coalesce(F.sum(hits), F.lit(0)).alias(f"{method}_good"), F.coalesce(F.sum(F.size(method)), F.lit(0)).alias(f"{method}_all")]
    rows = [F.struct(F.lit(m).alias("method"), F.col("users"), F.col(f"{m}_good").alias("good"), F.col(f"{m}_all").alias("allurl")) for m in methods]
    return lists.agg(*sums).select(F.inline(F.array(*rows))).withColumn(
        "precision_pct", F.try_divide(F.lit(100.0) * F.col("good"), F.col("allurl").cast("double"))
    )


def recommendation_coverage(served: DataFrame) -> DataFrame:
    """One row on served recommendations: visitors, those with at least one page and
    their share, distinct pages used across all lists, and the mean list length."""
    pages = served.select(F.explode("recommended").alias("id")).agg(F.count_distinct("id")).scalar()
    totals = served.agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.size("recommended") > 0).alias("with_recommendations"),
        F.avg(F.size("recommended")).alias("mean_length"),
    )
    return totals.select(
        "visitors",
        "with_recommendations",
        F.try_divide(F.col("with_recommendations").cast("double"), F.col("visitors").cast("double")).alias("share"),
        pages.alias("distinct_pages"),
        "mean_length",
    )
