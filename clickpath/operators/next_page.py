"""Predicting the page that a visitor opens next from the page they are on.

Pages are ranked by how many learned steps lead to them from the current page,
and pages that the visitor has seen are passed over. Only the ranks of seen
pages are looked up, from whichever side is shorter: the visitor's path so far
or the list of pages that follow the current one. So neither a crawler with a
very long path nor a page with very many followers makes the work explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.operators.paths import view_places
from clickpath.runtime import work_table


def path_steps(places: DataFrame) -> DataFrame:
    """Steps from each page of a path to the one after it: userid, pos, page, next_page.

    ``places`` has userid, fullurl and pos, each user's pages numbered from 0.
    """
    after = places.select("userid", (F.col("pos") - 1).alias("pos"), F.col("fullurl").alias("next_page"))
    return places.withColumnRenamed("fullurl", "page").join(after, ["userid", "pos"]).select("userid", "pos", "page", "next_page")


def ranked_followers(steps: DataFrame) -> DataFrame:
    """Pages that follow each page, most steps first, ties by URL: page, next_page, rank."""
    counts = steps.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("page").orderBy(F.desc("n"), "next_page")
    return counts.select("page", "next_page", F.row_number().over(order).alias("rank"))


def predict_next_pages(places: DataFrame, followers: DataFrame) -> DataFrame:
    """The predicted page for every step, and the place of the page really opened.

    Both arguments are stored tables; ``places`` has one row per user and page.
    ``predicted`` is NULL if no unseen page follows, ``place`` if the opened
    page never followed in the learned steps.
    """
    known = followers.groupBy("page").agg(F.count(F.lit(1)).alias("_followers"))
    steps = work_table(path_steps(places).join(known, "page", "left"), "steps")

    by_path = steps.where("_followers > pos").select("userid", "pos", "page", F.explode(F.sequence(F.lit(0), "pos")).alias("_at"))
    seen = places.select("userid", F.col("pos").alias("_at"), F.col("fullurl").alias("next_page"))
    from_path = by_path.join(seen, ["userid", "_at"]).join(followers, ["page", "next_page"]).select("userid", "pos", "rank")

    by_page = steps.where("_followers <= pos").select("userid", "pos", "page").join(followers, "page")
    from_page = by_page.join(seen, ["userid", "next_page"]).where("_at <= pos").select("userid", "pos", "rank")

    passed = from_path.union(from_page).groupBy("userid", "pos").agg(F.sort_array(F.collect_list("rank")).alias("_passed"))
    opened = steps.join(followers, ["page", "next_page"], "left").join(passed, ["userid", "pos"], "left")
    ranks = F.coalesce("_passed", F.array().cast("array<int>"))
    # Sorted ranks equal their own place as long as none is missing: the first gap is the first unseen page.
    first = F.size(F.filter(ranks, lambda r, i: r == i + 1)) + 1
    placed = opened.select(
        "userid", "pos", "page", "next_page", first.alias("_first"),
        (F.col("rank") - F.size(F.filter(ranks, lambda r: r < F.col("rank")))).alias("place"),
    )
    best = followers.select("page", F.col("next_page").alias("predicted"), F.col("rank").alias("_first"))
    return placed.join(best, ["page", "_first"], "left").select("userid", "pos", "page", "next_page", "predicted", "place")


def placed_pages(cleaned: DataFrame) -> DataFrame:
    """Each user's pages numbered in view order, stored: userid, fullurl, pos."""
    return work_table(view_places(cleaned.where("userid is not null")).select("userid", "fullurl", "pos"), "placed_pages")


def share_predicted(predictions: DataFrame) -> DataFrame:
    """One row: steps, steps predicted right, and their share (NULL without steps)."""
    counts = predictions.agg(F.count(F.lit(1)).alias("steps"), F.count_if(F.col("place") == 1).alias("predicted_right"))
    return counts.withColumn("share", F.try_divide(F.col("predicted_right").cast("double"), F.col("steps").cast("double")))
