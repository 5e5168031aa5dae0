"""Pages related by their visitors: for each page the others that share most of its viewers.

Counting pairs costs the square of a user's pages, which a crawler that saw the
whole site would turn into the square of the site. The few users with most
pages are therefore not paired out. Each page keeps a bit mask of those of them
who saw it, and a pair's common bits are added to the count from all others.
Pairs that only such users share remain. All pages with the same mask have the
same number of common users with a given page there, so the least viewed of
them score best, and the first few of each mask are all that can be listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.operators.paths import url_dictionary
from clickpath.operators.skew import salted_join
from clickpath.runtime import work_table

RELATED = 10
MASKED_USERS = 12


def _score(users: F.Column, n: F.Column, m: F.Column) -> F.Column:
    """Common users as a share of those who saw at least one of two pages with n and m viewers."""
    return users.cast("double") / (n + m - users).cast("double")


def _first(rows: DataFrame, by: str, order: list[F.Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group, limited before the shuffle, with their ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= n)


def related_pages(cleaned: DataFrame, top: int = RELATED, masked_users: int = MASKED_USERS) -> DataFrame:
    """The ``top`` pages that share most viewers with each page, from rows with one per user and page.

    Two pages are related when at least two users saw both. ``score`` is their
    number divided by the users who saw at least one; ties go to the URL first in binary order.
    ``masked_users`` (0 to 60) only decides which way a user is counted.
    """
    views = cleaned.where("userid is not null and fullurl is not null").select("userid", "fullurl")
    views = work_table(views, "related_views")
    urls = work_table(url_dictionary(views), "dictionary")  # ids are in binary order of the text
    sizes = views.groupBy("userid").agg(F.count("*").alias("n"))
    largest = sizes.orderBy(F.desc("n"), "userid").limit(masked_users)
    numbered = largest.withColumn("place", F.row_number().over(Window.orderBy("userid")))
    bits = F.broadcast(numbered.selectExpr("userid", "shiftleft(1L, place) AS bit"))  # at most ``masked_users`` rows
    seen = work_table(views.join(bits, "userid", "left").join(urls, "fullurl").select("userid", "id", "bit"), "related_seen")
    pages = seen.groupBy("id").agg(F.count("*").alias("n"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("mask"))
    pages = work_table(pages, "related_page_viewers")

    rest = seen.where("bit is null").select("userid", "id")
    weights = rest.groupBy("userid").agg((F.count("*") * F.count("*")).alias("n"))
    others = rest.select("userid", F.col("id").alias("other"))
    pairs = salted_join(rest, others, "userid", weights, ["id"], "inner").where("id < other")
    pairs = pairs.groupBy("id", "other").agg(F.count("*").alias("users"))
    other_pages = pages.select(F.col("id").alias("other"), F.col("n").alias("m"), F.col("mask").alias("other_mask"))
    common = F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    met = pairs.join(pages, "id").join(other_pages, "other").withColumn("users", F.col("users") + common).where("users > 1")
    met = met.withColumn("score", _score(F.col("users"), F.col("n"), F.col("m")))
    met = met.select(F.explode(F.array(F.struct("id", "other", "users", "score"),
                                       F.struct(F.col("other").alias("id"), F.col("id").alias("other"), "users", "score"))).alias("p"))
    best = [F.desc("score"), F.col("other")]
    met = _first(met.select("p.*"), "id", best, top).drop("rank")

    # Masks that share two users, found through those two; a page itself may be among the first, hence one more.
    masks = pages.select("mask").distinct().where(F.bit_count("mask") > 1)
    users = F.filter(F.sequence(F.lit(1), F.lit(max(masked_users, 1))), lambda i: F.getbit("mask", i) == 1)
    two = masks.select("mask", F.explode(users).alias("a"), users.alias("_all")).select("mask", "a", F.explode("_all").alias("b")).where("a < b")
    linked = two.join(two.withColumnRenamed("mask", "other_mask"), ["a", "b"]).select("mask", "other_mask").distinct()
    offers = _first(other_pages, "other_mask", [F.col("m"), F.col("other")], top + 1).drop("rank")
    masked = pages.join(linked, "mask").join(offers, "other_mask").where("id != other").withColumn("users", common.cast("long"))
    masked = masked.select("id", "other", "users", _score(F.col("users"), F.col("n"), F.col("m")).alias("score"))

    # A pair found both ways counts with all its users.
    both = met.union(masked).groupBy("id", "other").agg(F.max(F.struct("users", "score")).alias("s")).select("id", "other", "s.*")
    listed = _first(both, "id", best, top)
    return (
        listed.join(urls, "id")
        .join(urls.select(F.col("id").alias("other"), F.col("fullurl").alias("related_url")), "other")
        .select("fullurl", "rank", "related_url", "users", "score")
    )
