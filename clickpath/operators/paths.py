"""URL dictionary, URL encoding, ordered user paths, interest vectors and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickpath.functions.columns import interest_vector, join_numbers, page_of, view_order_columns
from clickpath.runtime import cut_lineage, work_table
from clickpath.schema import PATH_CAP, VECTOR_WIDTH


def url_dictionary(urls: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Dense 0-based ids for the distinct non-NULL URLs, in binary order of the text.

    The distinct URLs are range-partitioned and sorted within partitions, then
    written to the shared checkpoint folder so that the sampled range bounds
    are fixed. Each row's id is its partition's offset (from a per-partition
    count, one row per partition) plus its index inside the partition. No
    step gathers the dictionary in one task or on the driver, and the ids do
    not depend on input order or partitioning.
    """
    distinct = urls.select("fullurl").where(F.col("fullurl").isNotNull()).distinct()
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data; it only merges neighbouring ranges, so order is kept.
    ranged = (
        distinct.repartitionByRange(num_partitions, "fullurl")
        if num_partitions
        else distinct.repartitionByRange("fullurl")
    )
    ranged = cut_lineage(ranged.sortWithinPartitions("fullurl"))
    indexed = ranged.select(
        "fullurl",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: bounded by the partition count by construction.
    offsets = F.broadcast(offsets)
    return indexed.join(offsets, "_part").select(
        "fullurl",
        (F.col("_offset") + F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)).alias("id"),
    )


def encode_urls(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows with the dictionary id of their URL; unknown and NULL URLs are dropped.

    The dictionary is stored as a table first. Spark then knows its size when
    it plans the join, and can split the rows of a hot page if both sides are
    shuffled.
    """
    return attach_ids(log, work_table(dictionary.select("fullurl", "id"), "dictionary"))


def attach_ids(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Like :func:`encode_urls`, for a dictionary that is a stored table already."""
    return log.join(stored, "fullurl").select(*log.columns, "id")


def user_paths(encoded: DataFrame) -> DataFrame:
    """One row per non-NULL user: page ids in view order, first occurrence of each id kept.

    Each (user, id) is reduced to its first view before the per-user list is
    built, so a heavy user's list holds at most one entry per distinct page.
    Ties on (view time, event id) put the smaller id first.
    """
    first = (
        encoded.where(F.col("userid").isNotNull())
        .groupBy("userid", "id")
        .agg(F.min(F.struct("timestamp_format", "event_id")).alias("at"))
    )
    paths = first.groupBy("userid").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("at.timestamp_format").alias("t"),
                    F.col("at.event_id").alias("e"),
                    F.col("id").alias("id"),
                )
            )
        ).alias("_seq")
    )
    return paths.select("userid", F.transform("_seq", lambda s: s["id"]).alias("path")).select(
        "userid", "path", join_numbers(F.col("path")).alias("path_text")
    )


def with_interest(paths: DataFrame, width: int = VECTOR_WIDTH, length_of: str = "path") -> DataFrame:
    """Adds the length-based interest vector and its text form ('29.0,28.0,...')."""
    interest = interest_vector(F.size(length_of), width)
    return paths.withColumn("interest", interest).withColumn("interest_text", join_numbers(F.col("interest")))


def kept_views(cleaned: DataFrame, cap: int = PATH_CAP) -> DataFrame:
    """Each user's first ``cap`` cleaned views, written once as a work table in the shared folder.

    They feed both the dictionary and the encoding; materializing them once
    keeps the cleaning shuffles from running twice.
    """
    from clickpath.operators.cleaning import first_n_clicks

    return work_table(first_n_clicks(cleaned, cap), "kept_views")


def featurize_kept(kept: DataFrame, width: int = VECTOR_WIDTH) -> tuple[DataFrame, DataFrame]:
    """(dictionary, features) of already cut views: a new dictionary, ordered paths, interest vectors."""
    dictionary = url_dictionary(kept)
    features = with_interest(user_paths(encode_urls(kept, dictionary)), width)
    return dictionary, features.select("userid", "path", "interest", "interest_text")


def featurize(
    cleaned: DataFrame, cap: int = PATH_CAP, width: int = VECTOR_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """(dictionary, features) of a training run.

    Users are cut to their first ``cap`` views, the kept URLs are numbered by
    a new dictionary, and each user gets an ordered path and an interest
    vector of ``width`` values.
    """
    return featurize_kept(kept_views(cleaned, cap), width)


def page_transitions(cleaned: DataFrame) -> DataFrame:
    """Counts of consecutive (from_url, to_url) views over users' cleaned paths.

    Cleaned rows hold one row per (user, URL), so a user's window is bounded
    by the number of distinct pages, not by their raw view count.
    """
    w = Window.partitionBy("userid").orderBy(*view_order_columns(["fullurl"]))
    steps = cleaned.select(
        "userid",
        F.col("fullurl").alias("from_url"),
        F.lead("fullurl").over(w).alias("to_url"),
        F.lead(F.lit(1)).over(w).alias("_has_next"),
    ).where(F.col("_has_next").isNotNull())
    # A user has each page once, so every transition is another user's.
    counted = steps.groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("transitions"))
    return counted.withColumn("users", F.col("transitions"))


def view_places(rows: DataFrame, name: str = "pos") -> DataFrame:
    """``rows`` with the 0-based place of each row in its user's view order (ties: event id, then URL).

    Rows are placed within one user's day, and the days before it are counted
    in one row each, so a user with very many views is spread over many tasks.
    """
    # Rows without a time come first in view order; this date is before any view.
    day = F.coalesce(F.to_date("timestamp_format"), F.lit("0001-01-01").cast("date"))
    dated = rows.withColumn("_day", day)
    in_day = Window.partitionBy("userid", "_day").orderBy(
        F.col("timestamp_format").asc_nulls_first(), F.col("event_id").asc_nulls_first(), F.col("fullurl").asc_nulls_first()
    )
    before = Window.partitionBy("userid").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("userid", "_day").agg(F.count(F.lit(1)).alias("_n"))
    days = days.select("userid", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = dated.withColumn("_place", F.row_number().over(in_day)).join(days, ["userid", "_day"])
    return placed.select(*rows.columns, (F.col("_before") + F.col("_place") - 1).cast("int").alias(name))


def page_interest(cleaned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Interest vectors that carry page identity, as their non-zero values: userid, id, interest.

    A vector is as wide as the site has pages. The first page of a user weighs
    one more than the width, every later page one less than the page before.
    ``dictionary`` is a stored table with the id of every page.
    """
    width = dictionary.agg(F.count(F.lit(1))).scalar()
    return attach_ids(view_places(cleaned), dictionary).select(
        "userid", "id", (width - F.col("pos") + 1).cast("double").alias("interest")
    )


def extend_dictionary(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """A stored dictionary with the pages of ``cleaned`` that it lacks, numbered after its largest id.

    Every old pair of URL and id stays, so what refers to old ids stays valid.
    ``is_new`` tells the added pages, which are numbered in binary order.
    """
    old = stored.select("fullurl", "id").distinct()
    new = url_dictionary(cleaned.select("fullurl").join(old, "fullurl", "left_anti"))
    first = F.coalesce(old.agg(F.max("id")).scalar() + 1, F.lit(0))
    return old.withColumn("is_new", F.lit(False)).union(
        new.select("fullurl", (first + F.col("id")).alias("id"), F.lit(True).alias("is_new"))
    )


def url_variants(log: DataFrame) -> DataFrame:
    """Every distinct URL of the log with the page it belongs to, as ``fullurl, page``."""
    return log.where("fullurl is not null").select("fullurl").distinct().withColumn("page", page_of(F.col("fullurl")))


def merged_pages(log: DataFrame) -> DataFrame:
    """Traffic per page with all its URL variants: variants, views, users, and views of other than '.html' URLs it regains."""
    views = log.where("fullurl is not null").withColumn("page", page_of(F.col("fullurl")))
    regained = F.col("page").endswith(".html") & ~F.col("fullurl").endswith(".html")
    return views.groupBy("page").agg(
        F.count_distinct("fullurl").alias("variants"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("userid").alias("users"),
        F.count_if(regained).alias("regained_views"),
    )
