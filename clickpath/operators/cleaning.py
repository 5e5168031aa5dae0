"""Log cleaning: segment filter, popular pages, first visits, HTML pages, active users, first N views.

Thresholds are counted with map-side-combined aggregates and applied with
left-semi joins, never with a count window over raw rows: a window over the
home page or the crawler cookie would put all of that key's rows in one
task. The semi joins salt their hot keys (see :mod:`clickpath.operators.skew`)
and become broadcast joins when the kept-key side is small at run time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.columns import VIEW_ORDER, earliest_row, in_segment
from clickpath.operators.skew import salted_join, salted_semi_join
from clickpath.schema import (
    CLICK_COLUMNS,
    PAGE_THRESHOLD,
    PATH_CAP,
    SEGMENT_AREA,
    SEGMENT_KEYWORD,
    USER_THRESHOLD,
)

# Columns hashed to spread a hot key's rows over join tasks (present in every log table).
SPREAD_BY = ("event_id", "timestamp_format", "received_at")


def filter_segment(log: DataFrame, area: str = SEGMENT_AREA, keyword: str = SEGMENT_KEYWORD) -> DataFrame:
    """Rows of one area whose URL contains ``keyword`` literally (pushed to the scan)."""
    return log.where(in_segment(area, keyword))


def keep_html_pages(log: DataFrame) -> DataFrame:
    """Rows whose URL ends with '.html' exactly, case-sensitive."""
    return log.where(F.col("fullurl").endswith(".html"))


def url_views(log: DataFrame) -> DataFrame:
    """Rows per non-NULL URL, as ``fullurl, n``."""
    return log.where(F.col("fullurl").isNotNull()).groupBy("fullurl").agg(F.count(F.lit(1)).alias("n"))


def keep_popular_pages(log: DataFrame, num: int = PAGE_THRESHOLD, popular: DataFrame | None = None) -> DataFrame:
    """Rows of URLs with more than ``num`` rows; NULL URLs go.

    The most viewed pages are spread over several join tasks (see
    :mod:`clickpath.operators.skew`). ``popular`` supplies the popular URLs
    when they were counted over more rows than ``log`` holds (an incremental
    job cleaning a part of the log); the join is then left to adaptive
    execution.
    """
    if popular is not None:
        return log.join(popular, "fullurl", "left_semi").select(*log.columns)
    views = url_views(log)
    keep = views.where(F.col("n") > num).select("fullurl")
    return salted_semi_join(log, keep, "fullurl", views, SPREAD_BY)


def first_visit_dedup(log: DataFrame) -> DataFrame:
    """One row per (user, URL), NULL a value of its own: the earliest in view order.

    A min over the row struct, so it combines map-side: a user with millions
    of views never lands whole in one task.
    """
    columns = log.columns
    keys = ("userid", "fullurl")
    # Group keys are returned as themselves (not read back from the struct),
    # so the optimizer can push later filters on them, such as the .html
    # rule, below the aggregation and down to the scan.
    picked = [F.col(c) if c in keys else F.col(f"first.{c}").alias(c) for c in columns]
    return (
        log.groupBy(*keys)
        .agg(earliest_row([c for c in columns if c not in keys] + list(keys)).alias("first"))
        .select(*picked)
    )


def keep_active_users(log: DataFrame, num: int = USER_THRESHOLD) -> DataFrame:
    """All rows of non-NULL users with more than ``num`` rows.

    A user holding a large share of the log (a crawler cookie) has its rows
    spread over several join tasks (see :mod:`clickpath.operators.skew`).
    """
    counts = log.where(F.col("userid").isNotNull()).groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    active = counts.where(F.col("n") > num).select("userid")
    return salted_semi_join(log, active, "userid", counts, SPREAD_BY)


def first_n_clicks(log: DataFrame, num: int = PATH_CAP, columns=CLICK_COLUMNS) -> DataFrame:
    """Each user's earliest ``num`` rows in view order (NULL user is one group).

    ``row_number() <= num`` is planned as a per-partition group limit before
    the shuffle, so a heavy user contributes at most ``num`` rows per task.
    """
    # Rows tied on the view order are repeated copies; breaking the rest of
    # the ties on the returned URL keeps the cut deterministic without
    # reading columns the output does not need.
    rest = [c for c in columns if c not in VIEW_ORDER and c != "userid"]
    order = [F.col(c).asc_nulls_first() for c in [*VIEW_ORDER, *rest]]
    w = Window.partitionBy("userid").orderBy(*order)
    return (
        log.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= num)
        .select(*columns)
    )


def keep_active_deduplicated_users(deduped: DataFrame, num: int = USER_THRESHOLD) -> DataFrame:
    """Like :func:`keep_active_users`, for rows already reduced to one per (user, URL).

    A count window over the user replaces the semi join: each user's rows
    are at most their distinct pages, so the window is bounded by the size
    of the site rather than by the user's views, and the log is not scanned
    and deduplicated a second time just to count.
    """
    w = Window.partitionBy("userid")
    return (
        deduped.where(F.col("userid").isNotNull())
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") > num)
        .drop("_n")
    )


class CleaningStages(NamedTuple):
    popular_pages: DataFrame
    first_visit: DataFrame
    html_only: DataFrame
    active_users: DataFrame


def cleaning_stages(
    log: DataFrame,
    page_threshold: int = PAGE_THRESHOLD,
    user_threshold: int = USER_THRESHOLD,
    popular: DataFrame | None = None,
) -> CleaningStages:
    """The four cleaning stages, each applied to the previous one's rows.

    Popularity is counted before deduplication and activity after it, so the
    result is not idempotent by design.
    """
    popular = keep_popular_pages(log, page_threshold, popular)
    first = first_visit_dedup(popular)
    html = keep_html_pages(first)
    active = keep_active_deduplicated_users(html, user_threshold)
    return CleaningStages(popular, first, html, active)


def clean_clicks(
    log: DataFrame,
    page_threshold: int = PAGE_THRESHOLD,
    user_threshold: int = USER_THRESHOLD,
    popular: DataFrame | None = None,
) -> DataFrame:
    """Rarely viewed pages, repeat visits, non-HTML pages and one-row users removed."""
    return cleaning_stages(log, page_threshold, user_threshold, popular).active_users


def flagged_pairs(
    log: DataFrame, page_threshold: int = PAGE_THRESHOLD, user_threshold: int = USER_THRESHOLD
) -> DataFrame:
    """One row per (userid, fullurl) with its rows ``n`` and what cleaning does to it.

    ``popular``: the URL has more than ``page_threshold`` rows; ``html``: it
    ends with '.html'; ``active``: the pair survives all four cleaning rules
    (popular, HTML, non-NULL user with more than ``user_threshold`` popular
    HTML pairs). Cleaning keeps exactly one row per popular pair, so stage
    counts follow from these flags without running the stages one by one.
    The per-user window runs over pairs, at most one per distinct page.
    """
    pairs = log.groupBy("userid", "fullurl").agg(F.count(F.lit(1)).alias("n"))
    views = pairs.where(F.col("fullurl").isNotNull()).groupBy("fullurl").agg(
        F.sum("n").alias("_views"), F.count(F.lit(1)).alias("n")
    )
    popular = views.where(F.col("_views") > page_threshold).select("fullurl", F.lit(True).alias("popular"))
    flagged = salted_join(pairs, popular, "fullurl", views.select("fullurl", "n"), ["userid"], "left").select(
        "userid",
        "fullurl",
        "n",
        F.coalesce("popular", F.lit(False)).alias("popular"),
        F.coalesce(F.col("fullurl").endswith(".html"), F.lit(False)).alias("html"),
    )
    kept = F.col("popular") & F.col("html")
    per_user = F.sum(kept.cast("long")).over(Window.partitionBy("userid"))
    return flagged.withColumn("active", kept & F.col("userid").isNotNull() & (per_user > user_threshold))


def cleaning_funnel(
    log: DataFrame, page_threshold: int = PAGE_THRESHOLD, user_threshold: int = USER_THRESHOLD
) -> DataFrame:
    """Rows left after each cleaning stage, one row per stage, from one pass over the log."""
    pairs = flagged_pairs(log, page_threshold, user_threshold)
    counts = pairs.agg(
        F.coalesce(F.sum(F.when(F.col("popular"), F.col("n"))), F.lit(0)).alias("popular_pages"),
        F.count_if("popular").alias("first_visit"),
        F.count_if(F.col("popular") & F.col("html")).alias("html_only"),
        F.count_if("active").alias("active_users"),
    )
    stages = ["popular_pages", "first_visit", "html_only", "active_users"]
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("clicks")) for s in stages])
        )
    )


def segment_profile(
    log: DataFrame,
    area: str = SEGMENT_AREA,
    keyword: str = SEGMENT_KEYWORD,
    page_threshold: int = PAGE_THRESHOLD,
    user_threshold: int = USER_THRESHOLD,
) -> DataFrame:
    """Rows and distinct URLs (NULL counted once) of the segment, before and after cleaning it alone."""
    pairs = flagged_pairs(filter_segment(log, area, keyword), page_threshold, user_threshold)
    with_null = F.coalesce(F.max(F.col("fullurl").isNull().cast("long")), F.lit(0))
    counts = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("seg_clicks"),
        (F.count_distinct("fullurl") + with_null).alias("seg_urls"),
        F.count_if("active").alias("clean_clicks"),
        F.count_distinct(F.when(F.col("active"), F.col("fullurl"))).alias("clean_urls"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("segment").alias("stage"), F.col("seg_clicks").cast("long").alias("clicks"),
                         F.col("seg_urls").cast("long").alias("urls")),
                F.struct(F.lit("cleaned").alias("stage"), F.col("clean_clicks").cast("long").alias("clicks"),
                         F.col("clean_urls").cast("long").alias("urls")),
            )
        )
    )
