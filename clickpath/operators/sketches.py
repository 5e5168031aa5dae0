"""Approximate traffic figures in bounded memory: distinct counts, quantiles, heavy pages.

Distinct counts use Spark's HyperLogLog++ aggregate (a fixed-size register
array per group, merged map-side); quantiles use Spark's Greenwald-Khanna
summary. Heavy pages are found by Spark's frequent-items sketch and then
counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.profiling import clicks_per_user, view_day


def approx_distinct_users_per_page(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per URL (HyperLogLog++, relative std. error ``rsd``).

    At 0.02 the per-URL buffer is about 3 KB, so a task aggregating millions
    of URLs stays within memory (spilling if needed); 5% is 2.5 standard
    errors and small counts are near exact.
    """
    return (
        log.where(F.col("fullurl").isNotNull())
        .groupBy("fullurl")
        .agg(F.approx_count_distinct("userid", rsd).cast("long").alias("users_est"))
    )


def approx_daily_visitors(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct users per viewing day."""
    rows = log.where(F.col("timestamp_format").isNotNull() & F.col("userid").isNotNull())
    return rows.groupBy(view_day(F.col("timestamp_format")).alias("day")).agg(
        F.approx_count_distinct("userid", rsd).cast("long").alias("users_est")
    )


def approx_clicks_per_user_quantiles(
    log: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of views per user; each value is an observed per-user count."""
    per_user = clicks_per_user(log)
    est = per_user.agg(F.percentile_approx("clicks", list(quantiles), accuracy).alias("v"))
    return est.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                F.col("v").cast("array<bigint>").alias("clicks_est"),
            )
        )
    )


def approx_heavy_pages(log: DataFrame, share: float = 0.01, capacity: int = 2000) -> DataFrame:
    """URLs with at least ``share`` of all views, with their view counts.

    Spark's frequent-items sketch, which tracks at most ``capacity`` URLs, finds
    the candidates; a second pass counts them, as the sketch's own counts may be
    too high. With the default values no URL at or above ``share`` is missed; a
    capacity below 10 / ``share`` may miss some.
    """
    most = min(capacity, math.ceil(2 / share))
    urls = log.select("fullurl").where(F.col("fullurl").isNotNull())
    top = urls.agg(F.expr(f"approx_top_k(fullurl, {most}, {capacity})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("fullurl"))
    total = log.agg(F.count("*")).scalar()
    counted = urls.join(F.broadcast(candidates), "fullurl").groupBy("fullurl").agg(F.count("*").alias("views_est"))
    return counted.where(F.col("views_est") >= F.lit(share) * total)
