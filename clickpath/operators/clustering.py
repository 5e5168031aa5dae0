"""K-means over interest vectors, nearest-centroid assignment and representative cluster paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import center_line, nearest_center
from clickpath.runtime import work_table
from clickpath.schema import K, SEED

Centers = Sequence[tuple[int, Sequence[float]]]


def assign_clusters(features: DataFrame, centers: Centers, vector: str = "interest") -> DataFrame:
    """Nearest centroid by squared Euclidean distance, ties to the lower cluster.

    The centroids (k rows, checked when collected) are inlined as literals,
    so assignment is a projection: no join, no shuffle, no Python.
    """
    widths = {len(c) for _, c in centers}
    near = nearest_center(F.col(vector), centers)
    out = features.withColumn("_near", near)
    if widths:
        width = widths.pop()
        out = out.withColumn(
            "_near",
            F.when(F.size(vector) == F.lit(width), F.col("_near")).otherwise(
                F.raise_error(F.lit(f"interest vector width differs from the centroid width {width}"))
            ),
        )
    return out.withColumn("prediction", F.col("_near.cluster")).withColumn(
        "distance", F.col("_near.distance")
    ).drop("_near")


def cluster_sizes(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Users per cluster of the model, 0 for a cluster without members."""
    counts = assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("users"))
    return (
        centers.select(F.col("cluster").alias("prediction"))
        .join(counts, "prediction", "left")
        .select("prediction", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


def kmeans_cost(assigned: DataFrame) -> DataFrame:
    """Number of users and their summed squared distance to the assigned centroid."""
    return assigned.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
    )


def position_page_counts(assigned: DataFrame) -> DataFrame:
    """Users per (cluster, 0-based path position, page)."""
    exploded = assigned.select("prediction", F.posexplode("path").alias("pos", "id"))
    return exploded.groupBy("prediction", "pos", "id").agg(F.count(F.lit(1)).alias("users"))


def position_modal_page(counts: DataFrame) -> DataFrame:
    """The page with most users at each (cluster, position), ties to the smallest id."""
    best = counts.groupBy("prediction", "pos").agg(F.min(F.struct((-F.col("users")).alias("neg"), "id")).alias("b"))
    return best.select("prediction", "pos", F.col("b.id").alias("id"), (-F.col("b.neg")).alias("users"))


def cluster_routes(modal: DataFrame) -> DataFrame:
    """Each cluster's representative path: modal pages in position order.

    One list per cluster, as long as the cluster's longest member path.
    """
    routes = modal.groupBy("prediction").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_seq"))
    return routes.select("prediction", F.transform("_seq", lambda s: s["id"]).alias("cluster_path"))


def center_lines(routes: DataFrame) -> DataFrame:
    """Cluster paths as text lines '(C.0,id,...)'."""
    return routes.select(center_line(F.col("prediction"), F.col("cluster_path")).alias("value"))


def routes_of(assigned: DataFrame) -> DataFrame:
    """Representative paths straight from assigned user paths."""
    return cluster_routes(position_modal_page(position_page_counts(assigned)))


def vectors(features: DataFrame, vector: str = "interest", out: str = "features") -> DataFrame:
    """Adds an MLlib vector column made from an array column."""
    return features.withColumn(out, array_to_vector(F.col(vector)))


def fit_kmeans(
    features: DataFrame,
    k: int = K,
    seed: int = SEED,
    vector: str = "interest",
    max_iter: int = 20,
    tol: float = 1e-4,
) -> KMeansModel:
    """Euclidean k-means (k-means|| start) fitted on an array column of the features.

    Equal vectors are one row weighted by their number, so the fit iterates
    over the distinct vectors only. The cost is that of all rows; the model's
    own summary counts distinct vectors, not rows.
    """
    if features.limit(1).count() == 0:
        raise ValueError("cannot fit k-means on an empty feature table")
    est = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        featuresCol="features",
        weightCol="weight",
        predictionCol="prediction",
        distanceMeasure="euclidean",
        initMode="k-means||",
        # The row solver copes with an initialization that returns fewer than
        # k centers (few distinct vectors); the block solver does not.
        solver="row",
    )
    distinct = features.groupBy(vector).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return est.fit(work_table(vectors(distinct, vector).select("features", "weight"), "distinct_vectors"))


def model_centers(model: KMeansModel) -> list[tuple[int, list[float]]]:
    """The fitted centroids as (cluster, values) pairs."""
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def predict(model: KMeansModel, features: DataFrame, vector: str = "interest") -> DataFrame:
    """MLlib's own assignment, as an int ``prediction`` column."""
    out = model.transform(vectors(features, vector)).drop("features")
    return out.withColumn("prediction", F.col("prediction").cast("int"))


def cluster_section_mix(kept: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per cluster and site section: member views and their share of the cluster's views.

    ``kept`` holds the members' featurized views (``userid``, ``fullurl``),
    ``assigned`` one cluster per user. Views are aggregated per (user,
    section) before the join, so the join carries one row per user and
    section rather than per view.
    """
    from clickpath.functions.columns import url_section

    per_user = kept.groupBy("userid", url_section(F.col("fullurl")).alias("section")).agg(
        F.count(F.lit(1)).alias("n")
    )
    mix = (
        per_user.join(assigned.select("userid", "prediction"), "userid")
        .groupBy("prediction", "section")
        .agg(F.sum("n").alias("views"))
    )
    per_cluster = mix.groupBy("prediction").agg(F.sum("views").alias("_total"))
    return mix.join(per_cluster, "prediction").select(
        "prediction",
        "section",
        "views",
        F.try_divide(F.col("views").cast("double"), F.col("_total").cast("double")).alias("share"),
    )
