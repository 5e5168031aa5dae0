"""Visits: a user's views split wherever more than ``gap`` passes without a view.

A plain ``lag`` window over each user would sort all of a user's views in
one task, and the crawler cookie alone may hold a third of the log. Visits
are therefore found in two levels:

1. the distinct view instants of each user are cut into fixed time buckets;
   a window over (user, bucket) marks the instants that open a visit inside
   the bucket;
2. one summary row per (user, bucket) - first and last instant, instants
   that open a visit - is windowed per user to decide whether each bucket's
   first instant continues the previous bucket's visit and to number visits.

Rows are joined to the summary of their bucket, where the openings up to their
time give their visit. The rows of a visit then mostly lie in one task, so
figures per visit are summed up before they are shuffled.

A task then holds at most one bucket of one user's distinct instants, and
the per-user window runs over bucket summaries, so neither grows with the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.columns import VIEW_ORDER, earliest_row, source_site

def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros_between(a: F.Column, b: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", a, b)


def _with_bucket(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    """The rows with a user and a time, and the time bucket of each."""
    micros = _micros_between(_epoch(), F.col("timestamp_format"))
    return rows.where(F.col("userid").isNotNull() & F.col("timestamp_format").isNotNull()).withColumn(
        "_bucket", F.floor(micros / F.lit(int(bucket_seconds) * 1_000_000))
    )


def visit_numbers(
    rows: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600, views: DataFrame | None = None
) -> DataFrame:
    """(userid, timestamp_format, visit_no) for every distinct view instant of ``rows``.

    Rows with a NULL user or time are ignored. A view more than ``gap_seconds``
    after the previous one opens a new visit; exactly ``gap_seconds`` continues it.
    ``views``, if given, are rows of ``rows`` to return with their visit number
    instead of the instants.
    """
    gap_us = F.lit(int(gap_seconds) * 1_000_000)
    stamps = _with_bucket(rows.select("userid", "timestamp_format"), bucket_seconds).distinct()
    # Never NULL here; stating it keeps both uses of the instants identical, so
    # the summary join reuses their shuffle.
    stamps = stamps.where(F.col("_bucket").isNotNull())
    in_bucket = Window.partitionBy("userid", "_bucket").orderBy("timestamp_format")
    prev = F.lag("timestamp_format").over(in_bucket)
    opens = prev.isNull() | (_micros_between(prev, F.col("timestamp_format")) > gap_us)
    # Openings in a bucket are more than the gap apart, so their list is short.
    summary = stamps.withColumn("_opening", F.when(opens, F.col("timestamp_format"))).groupBy("userid", "_bucket").agg(
        F.min("timestamp_format").alias("_first"),
        F.max("timestamp_format").alias("_last"),
        F.collect_list("_opening").alias("_openings"),
    )
    by_user = Window.partitionBy("userid").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_user)
    summary = summary.withColumn(
        "_continues",
        F.when(prev_last.isNotNull() & (_micros_between(prev_last, F.col("_first")) <= gap_us), 1).otherwise(0),
    )
    before = F.sum(F.size("_openings") - F.col("_continues")).over(
        by_user.rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        "userid", "_bucket", "_openings", (F.coalesce(before, F.lit(0)) - F.col("_continues")).alias("_before")
    )
    numbered = stamps if views is None else _with_bucket(views, bucket_seconds)
    opened = F.size(F.filter("_openings", lambda at: at <= F.col("timestamp_format")))
    return numbered.join(summary, ["userid", "_bucket"]).select(
        *[c for c in numbered.columns if c != "_bucket"], (F.col("_before") + opened).cast("int").alias("visit_no")
    )


def with_visits(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The distinct rows of ``log`` (non-NULL user and time) with the visit number of each view.

    Visits depend only on the distinct (user, time) instants, which are taken
    from two columns of the log; the full rows are deduplicated once and
    joined to the visits of their time bucket.
    """
    return visit_numbers(log, gap_seconds, views=log.distinct())


def sessionize_clicks(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: number, first and last view time, views and distinct pages.

    Identical repeated rows count once.
    """
    rows = with_visits(log, gap_seconds)
    return rows.groupBy("userid", "visit_no").agg(
        F.min("timestamp_format").alias("start"),
        F.max("timestamp_format").alias("finish"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("fullurl").alias("pages"),
    )


def visit_dedup(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The first view of each page within each visit.

    Views without a URL keep a visit going like any other, but are no page themselves.
    """
    rows = with_visits(log, gap_seconds).where(F.col("fullurl").isNotNull())
    first = rows.groupBy("userid", "visit_no", "fullurl").agg(earliest_row(log.columns, VIEW_ORDER).alias("f"))
    return first.select(
        "userid", "visit_no", "fullurl", F.col("f.event_id").alias("event_id"),
        F.col("f.timestamp_format").alias("timestamp_format"),
    )


def visit_paths(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each visit's page path: its distinct pages in the order first viewed within the visit.

    Built on :func:`visit_dedup`, so a visit's list holds at most one entry
    per distinct page.
    """
    firsts = visit_dedup(log, gap_seconds)
    seq = F.sort_array(F.collect_list(F.struct("timestamp_format", "event_id", "fullurl")))
    return (
        firsts.groupBy("userid", "visit_no")
        .agg(seq.alias("_seq"))
        .select(
            "userid",
            "visit_no",
            F.size("_seq").alias("pages"),
            F.transform("_seq", lambda s: s["fullurl"]).alias("path"),
        )
    )


def visit_sources(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits, users, views and single-page visits per site that visits come from.

    A visit belongs to the referrer of its first view; NULL stands for visits without one.
    """
    visits = with_visits(log, gap_seconds).groupBy("userid", "visit_no").agg(
        F.min(F.struct("timestamp_format", "event_id", "referrer"))["referrer"].alias("referrer"),
        F.count(F.lit(1)).alias("views"),
        F.min("fullurl").alias("least_url"),
        F.max("fullurl").alias("greatest_url"),
    )
    # Unlike a count of distinct pages, the two URLs need no shuffle of their own.
    several_pages = F.col("least_url") < F.col("greatest_url")
    return visits.groupBy(source_site(F.col("referrer")).alias("source")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("userid").alias("users"),
        F.sum("views").alias("views"),
        F.count_if(~F.coalesce(several_pages, F.lit(False))).alias("single_page_visits"),
    )
