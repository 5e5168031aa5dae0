"""Validating the raw log and the saved model: bad rows go to quarantine, misfits between artifacts are listed."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.schema import LOG_COLUMNS

# Key columns checked in this order; the first NULL one names the reason.
KEY_COLUMNS = ["userid", "fullurl", "timestamp_format"]


class Validated(NamedTuple):
    good: DataFrame
    quarantine: DataFrame


def validated_rows(log: DataFrame) -> DataFrame:
    """Good and bad rows in one pass, tagged with ``status`` ('valid' or 'quarantine') and ``reason``.

    One aggregation over all columns collapses repeated good rows and counts
    repeated bad rows, which are then emitted as often as they were read, so
    a single scan and shuffle feed both outputs.
    """
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in KEY_COLUMNS])
    counted = log.select(*LOG_COLUMNS, reason.alias("reason")).groupBy(*LOG_COLUMNS, "reason").agg(
        F.count(F.lit(1)).alias("_n")
    )
    copies = F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.col("_n").cast("int"))
    return counted.select(
        *LOG_COLUMNS,
        "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        F.explode(F.array_repeat(F.lit(1), copies)).alias("_copy"),
    ).drop("_copy")


def validate_log(log: DataFrame) -> Validated:
    """Good rows once each, and every bad row as read with a ``reason``.

    Values are not trimmed, re-cased or normalized. Rows differing in any
    column (such as a view logged twice under two event ids) both stay.
    """
    reason = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in KEY_COLUMNS]
    )
    tagged = log.select(*LOG_COLUMNS, reason.alias("reason"))
    good = tagged.where(F.col("reason").isNull()).select(*LOG_COLUMNS).distinct()
    bad = tagged.where(F.col("reason").isNotNull())
    return Validated(good, bad)


def model_findings(dictionary: DataFrame, centers: DataFrame, routes: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What does not fit between a saved dictionary, centroids, cluster paths and today's cleaned log.

    One row per finding: ``problem``, ``item`` (a URL or a number as text) and,
    for a page that the dictionary lacks, the ``users`` who saw it.
    ``dictionary`` has every stored pair of ``fullurl`` and ``id``.
    """
    pairs = dictionary.select("fullurl", "id").distinct()
    path_ids = routes.select(F.explode("cluster_path").alias("id")).distinct()
    viewers = cleaned.groupBy("fullurl").agg(F.count_distinct("userid").alias("users"))
    visited = pairs.join(viewers, "fullurl", "left_semi")
    lines = routes.groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    clusters = centers.select("cluster").distinct()

    def repeated(key):
        return pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    findings = {
        "url_with_several_ids": repeated("fullurl").select("fullurl"),
        "id_with_several_urls": repeated("id").select("id"),
        "unknown_path_id": path_ids.join(pairs, "id", "left_anti"),
        "unvisited_path_id": path_ids.join(pairs, "id", "left_semi").join(visited, "id", "left_anti"),
        "cluster_without_path": clusters.join(lines, "cluster", "left_anti"),
        "path_without_cluster": lines.join(clusters, "cluster", "left_anti").select("cluster"),
        "cluster_with_several_paths": lines.where("n > 1").select("cluster"),
    }
    rows = [
        found.select(F.lit(problem).alias("problem"), F.col(found.columns[0]).cast("string").alias("item"),
                     F.lit(None).cast("long").alias("users"))
        for problem, found in findings.items()
    ]
    unknown = viewers.join(pairs, "fullurl", "left_anti")
    rows.append(unknown.select(F.lit("page_not_in_dictionary"), "fullurl", "users"))
    return reduce(DataFrame.union, rows)
