"""Routes that many visitors follow: page sequences of any length, with other pages in between allowed.

A cleaned user has every page once, so a user follows a route in one way at
most, and follows a longer route exactly if they follow both of its parts: the
route without its last page and the route without its first. Routes therefore
grow by one page per level from pairs of routes that overlap, both followed by
the same user. The join runs on (user, overlap), which deals a visitor with
thousands of pages out over many tasks, and only routes that enough users
follow are carried on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.skew import salted_join
from clickpath.runtime import work_table

ONE_IN = 500


def _frequent(steps: DataFrame, shorter: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(routes, followers) of the steps that at least ``least`` users take.

    ``steps`` has a user and the two overlapping shorter routes, ``head`` and
    ``tail``; ``shorter`` has the pages of those.
    """
    counted = steps.groupBy("head", "tail").agg(F.count("*").alias("users")).where(F.col("users") >= least)
    numbered = work_table(counted.withColumn("id", F.monotonically_increasing_id()), "routes")
    followers = steps.join(numbered.select("id", "head", "tail"), ["head", "tail"]).select("userid", "id", "head", "tail")
    begins = shorter.select(F.col("id").alias("head"), F.col("route").alias("_begin"))
    ends = shorter.select(F.col("id").alias("tail"), F.element_at("route", -1).alias("_end"))
    routes = numbered.join(begins, "head").join(ends, "tail").select(
        "id", F.concat("_begin", F.array("_end")).alias("route"), "users"
    )
    return work_table(routes, "routes"), work_table(followers, "route_followers")


def frequent_routes(cleaned: DataFrame, n: int = ONE_IN) -> DataFrame:
    """Routes of two or more pages followed by at least two users and one in ``n`` of all users.

    ``cleaned`` has one row per user and page. The pages that can be in a route
    are few at any size: fewer than ``n`` times the mean number of pages a user has.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    views = cleaned.where("userid is not null and fullurl is not null").select(
        "userid", "fullurl", F.struct("timestamp_format", "event_id", "fullurl").alias("at")
    )
    views = work_table(views, "route_views")
    least = max(2, -(-views.agg(F.count_distinct("userid")).first()[0] // n))
    counted = views.groupBy("fullurl").agg(F.count("*").alias("users")).where(F.col("users") >= least)
    pages = counted.select(F.monotonically_increasing_id().alias("id"), "fullurl", F.array("fullurl").alias("route"))
    pages = work_table(pages, "route_pages")
    seen = work_table(views.join(pages, "fullurl").select("userid", "id", "at"), "route_page_views")

    # Pairs grow with the square of a user's pages, so users are weighted by it when they are dealt out.
    weights = seen.groupBy("userid").agg((F.count("*") * F.count("*")).alias("n"))
    later = seen.select("userid", F.col("id").alias("tail"), F.col("at").alias("later"))
    steps = salted_join(seen.withColumnRenamed("id", "head"), later, "userid", weights, ["head"], "inner")
    steps = steps.where(F.col("at") < F.col("later")).select("userid", "head", "tail")

    levels, shorter = [], pages
    while True:
        shorter, followers = _frequent(work_table(steps, "route_steps"), shorter, least)
        levels.append(shorter.select("route", "users"))
        if shorter.isEmpty():
            return reduce(DataFrame.union, levels)
        begin = followers.select("userid", F.col("tail").alias("overlap"), F.col("id").alias("head"))
        end = followers.select("userid", F.col("head").alias("overlap"), F.col("id").alias("tail"))
        steps = begin.join(end, ["userid", "overlap"]).select("userid", "head", "tail")
