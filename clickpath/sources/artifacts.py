"""Saved training artifacts: URL dictionary, k-means model and cluster-path text lines.

A training run writes all three under one folder, each replacing what an
earlier run left there, because page ids in a cluster path mean nothing
without the dictionary of the same run.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schema import DICTIONARY_SCHEMA
from clickpath.sources.tables import check_schema, parse_center_lines, table_exists


def save_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write the dictionary as parquet, replacing an earlier one at ``path``."""
    dictionary.select(F.col("fullurl"), F.col("id").cast("bigint")).write.mode("overwrite").parquet(path)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), DICTIONARY_SCHEMA, path)


def save_model(model: KMeansModel, path: str) -> None:
    """Save a fitted model, replacing a model saved at ``path`` before."""
    model.write().overwrite().save(path)


def load_model(path: str) -> KMeansModel:
    return KMeansModel.load(path)


def write_center_lines(lines: DataFrame, path: str) -> None:
    """Write cluster-path lines as text files, replacing earlier ones at ``path``."""
    lines.select("value").write.mode("overwrite").text(path)


def read_center_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """Cluster-path text files back to ``prediction, cluster_path``."""
    return parse_center_lines(spark.read.text(path))


def publish_model(spark: SparkSession, service_dir: str, model_dir: str) -> None:
    """Put the model saved at ``model_dir`` into service.

    One row naming the folder is added to a table, so that dictionary,
    centroids and cluster paths change together and older models stay.
    """
    row = spark.range(1).select(F.lit(model_dir).alias("model_dir"), F.current_timestamp().alias("published_at"))
    row.write.mode("append").parquet(f"{service_dir}/published")


def model_in_service(spark: SparkSession, service_dir: str) -> str | None:
    """Folder of the model published last, None if there was none yet."""
    if not table_exists(spark, f"{service_dir}/published"):
        return None
    return spark.read.parquet(f"{service_dir}/published").agg(F.max_by("model_dir", "published_at")).first()[0]
