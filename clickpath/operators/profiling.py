"""Profiles of the raw log: page popularity, user activity, traffic by area, day and section.

Every aggregate here is a plain ``groupBy``, so Spark combines map-side before
the shuffle and a hot key (the crawler cookie, the home page) costs one
partial row per task, not one task holding all its rows. Totals used as
denominators are scalar subqueries, never a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.columns import url_section, view_order_columns
from clickpath.schema import LOG_COLUMNS, PAGE_THRESHOLD


def _percent(part, total) -> F.Column:
    return F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))


def log_profile(log: DataFrame) -> DataFrame:
    """One row: ``clicks`` = all rows, ``urls`` = distinct URLs with NULL counted as one value."""
    return log.agg(
        F.count(F.lit(1)).alias("clicks"),
        (
            F.count_distinct("fullurl")
            + F.coalesce(F.max(F.col("fullurl").isNull().cast("long")), F.lit(0))
        ).alias("urls"),
    )


def distinct_keys(log: DataFrame) -> DataFrame:
    """Distinct URLs and distinct users tagged by key, NULL kept as one value each.

    One scan and one aggregation: each row is turned into its two keys first.
    """
    keyed = log.select(
        F.inline(
            F.array(
                F.struct(F.lit("fullurl").alias("key_name"), F.col("fullurl").alias("key_value")),
                F.struct(F.lit("userid").alias("key_name"), F.col("userid").alias("key_value")),
            )
        )
    )
    return keyed.distinct()


def page_popularity(log: DataFrame) -> DataFrame:
    """Views per URL (0 for the NULL URL) and the URL's percentage of all views."""
    counts = log.groupBy("fullurl").agg(F.count("fullurl").alias("urlcount"))
    total = counts.agg(F.sum("urlcount")).scalar()
    return counts.select("fullurl", "urlcount", _percent(F.col("urlcount"), total).alias("url_per"))


def _popularity_order() -> list[F.Column]:
    return [F.col("urlcount").desc(), F.col("fullurl").asc_nulls_last()]


def top_pages(popularity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed URLs, ties by URL in binary order (a top-k, not a full sort)."""
    return popularity.orderBy(*_popularity_order()).limit(n)


def rare_pages(popularity: DataFrame, num: int = PAGE_THRESHOLD) -> DataFrame:
    """URLs with at most ``num`` views, the NULL URL included."""
    return popularity.where(F.col("urlcount") <= num)


def page_traffic_report(log: DataFrame, num: int = PAGE_THRESHOLD, n: int = 1000) -> DataFrame:
    """One row: number of URLs, number of rare URLs and the ``n`` most viewed URLs in order."""
    views = log.groupBy("fullurl").agg(F.count("fullurl").alias("urlcount"))
    urls = views.agg(F.count(F.lit(1))).scalar()
    rare = views.agg(F.count_if(F.col("urlcount") <= num)).scalar()
    ranked = views.orderBy(*_popularity_order()).limit(n)
    top = ranked.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("urlcount")).alias("neg_views"),
                    F.col("fullurl").isNull().alias("is_null"),
                    F.col("fullurl").alias("fullurl"),
                )
            )
        ).alias("ranked")
    )
    return top.select(
        urls.cast("long").alias("urls"),
        rare.cast("long").alias("rare_urls"),
        F.transform("ranked", lambda r: r["fullurl"]).alias("top_pages"),
    )


def user_activity_histogram(log: DataFrame) -> DataFrame:
    """Users per (distinct pages, views) pair; the NULL user forms a group but is not counted."""
    per_user = log.groupBy("userid").agg(
        F.count("fullurl").alias("fcount"),
        F.count_distinct("fullurl").alias("fcount_dis"),
    )
    hist = per_user.groupBy("fcount_dis", "fcount").agg(F.count("userid").alias("ucount"))
    total = hist.agg(F.sum("ucount")).scalar()
    return hist.select(
        "fcount_dis", "fcount", "ucount", _percent(F.col("ucount"), total).alias("user_per")
    )


def clicks_per_user(log: DataFrame) -> DataFrame:
    """Rows per non-NULL user, repeats counted."""
    return log.where(F.col("userid").isNotNull()).groupBy("userid").agg(F.count(F.lit(1)).alias("clicks"))


def active_users(log: DataFrame, num: int = 3) -> DataFrame:
    """Users with more than ``num`` rows."""
    return clicks_per_user(log).where(F.col("clicks") > num).select("userid")


def activity_threshold_sweep(log: DataFrame, thresholds=(3, 4, 5)) -> DataFrame:
    """Rows left when keeping users with more than t rows, for each t; counts users once."""
    per_user = clicks_per_user(log)
    sums = per_user.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("clicks") > t, F.col("clicks"))), F.lit(0)).alias(f"t{t}")
            for t in thresholds
        ]
    )
    return sums.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(int(t)).alias("threshold"), F.col(f"t{t}").cast("long").alias("clicks"))
                    for t in thresholds
                ]
            )
        )
    )


def earliest_clicks(log: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows in view order, all columns (a top-k, not a full sort)."""
    rest = [c for c in LOG_COLUMNS if c not in ("timestamp_format", "event_id", "received_at")]
    return log.orderBy(*view_order_columns(rest)).limit(n)


def _traffic(log: DataFrame, key: F.Column, name: str, with_urls: bool = True) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("userid").alias("users"),
    ]
    if with_urls:
        aggs.append(F.count_distinct("fullurl").alias("urls"))
    return log.groupBy(key.alias(name)).agg(*aggs)


def area_traffic_profile(log: DataFrame) -> DataFrame:
    """Views, distinct users and distinct URLs per visitor area (NULL area is one row)."""
    return _traffic(log, F.col("realareacode"), "realareacode")


def view_day(ts: F.Column) -> F.Column:
    """Calendar date of a view time as stored (no time-zone shift for timestamp_ntz)."""
    return F.to_date(ts)


def daily_traffic(log: DataFrame) -> DataFrame:
    """Views, distinct users and distinct URLs per viewing day (NULL time is one row)."""
    return _traffic(log, view_day(F.col("timestamp_format")), "day")


def section_traffic(log: DataFrame) -> DataFrame:
    """Views and distinct users per site section, the first path segment of the URL."""
    return _traffic(log, url_section(F.col("fullurl")), "section", with_urls=False)


def duplicate_events_report(log: DataFrame) -> DataFrame:
    """Event ids logged more than once: number of copies and of distinct row variants.

    Only the rows of repeated ids are shuffled with all their columns.
    """
    ids = log.groupBy(F.col("event_id").alias("_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = log.join(ids, F.col("event_id").eqNullSafe(F.col("_id")), "left_semi")
    variants = repeated.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("event_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    )


def late_arrivals_report(log: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per viewing day: rows, rows received more than ``lateness`` after viewing, largest delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp_format"), F.col("received_at"))
    rows = log.where(F.col("timestamp_format").isNotNull()).select(
        view_day(F.col("timestamp_format")).alias("day"), delay_us.alias("delay_us")
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_us") > F.lit(lateness_seconds * 1_000_000)).alias("late_rows"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def path_length_histogram(cleaned: DataFrame) -> DataFrame:
    """Users per number of cleaned rows, with the cumulative share of users.

    The window runs over the histogram, one row per distinct length, not
    over the log.
    """
    lengths = cleaned.groupBy("userid").agg(F.count(F.lit(1)).alias("path_length"))
    hist = lengths.groupBy("path_length").agg(F.count(F.lit(1)).alias("users"))
    upto = Window.orderBy("path_length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = hist.agg(F.sum("users")).scalar()
    return hist.select(
        "path_length",
        "users",
        F.try_divide(F.sum("users").over(upto).cast("double"), total.cast("double")).alias("cum_share"),
    )


def visitor_retention(log: DataFrame) -> DataFrame:
    """Users who come back, by the week of their first view and the weeks since; weeks start on Monday.

    A user is one row with the few weeks they were seen in, so late and repeated rows change nothing.
    """
    day = F.to_date("timestamp_format")
    seen = log.where("userid is not null and timestamp_format is not null").select(
        "userid", F.date_sub(day, F.weekday(day)).alias("week")
    )
    users = seen.groupBy("userid").agg(F.min("week").alias("first_week"), F.collect_set("week").alias("_weeks"))
    later = users.select("first_week", F.explode("_weeks").alias("week")).groupBy(
        "first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first_week"))  # all are there in their first week
    return later.withColumn("share", F.col("users") / everyone)
