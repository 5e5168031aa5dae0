"""Views by robots: which rows they are, and the log without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.cleaning import SPREAD_BY, url_views
from clickpath.operators.skew import salted_join
from clickpath.schema import PAGE_THRESHOLD

# Parts of a user agent that name a robot, in any case.
ROBOT_AGENT = "(?i)bot|crawler|spider"


def without_robots(log: DataFrame) -> DataFrame:
    """The rows of ``log`` that no robot made.

    A visitor who names a robot as user agent once is a robot in all rows.
    Rows without a user or without a user agent are judged by what they have.
    """
    named = F.coalesce(F.col("useragent").rlike(ROBOT_AGENT), F.lit(False))
    users = log.where("userid is not null").groupBy("userid").agg(F.count_if(~named).alias("n"), F.max(named).alias("robot"))
    # Rows that name a robot are gone before the join, so ``n`` counts the others.
    return salted_join(
        log.where(~named), users.where("robot").select("userid"), "userid", users.where("n > 0"), SPREAD_BY, "left_anti"
    ).select(*log.columns)


def robot_popularity(log: DataFrame, kept: DataFrame, page_threshold: int = PAGE_THRESHOLD) -> DataFrame:
    """Views per URL of ``log``, those by robots, and whether only robots make the page popular.

    ``kept`` is the log without robots, as a stored table.
    """
    others = F.coalesce("_kept", F.lit(0))
    views = url_views(log).join(url_views(kept).withColumnRenamed("n", "_kept"), "fullurl", "left")
    return views.select(
        "fullurl",
        F.col("n").alias("views"),
        (F.col("n") - others).alias("robot_views"),
        ((F.col("n") > page_threshold) & (others <= page_threshold)).alias("popular_by_robots"),
    )
