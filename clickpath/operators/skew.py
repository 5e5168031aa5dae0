"""Semi joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits skewed partitions only when both join inputs are
plain shuffles; a semi join against keys counted from the same rows (popular
pages, active users) has an aggregate on one side, so a hot key (the crawler
cookie, the home page) would land whole in one task. Here every key is dealt
out in as many parts as its rows fill shuffle partitions of average size:
``ceil(n * partitions / total)``. Most keys need one part. Those that need more
are fewer than the partitions, so the list of them is always small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_parts(counts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``_parts`` of the keys that fill more than one average shuffle partition.

    ``counts`` holds ``key`` and ``n``, its number of rows. The result has
    fewer rows than there are shuffle partitions.
    """
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.col("n") * F.lit(partitions) / counts.agg(F.sum("n")).scalar()
    return counts.where(share > 1).select(key, F.ceil(share).cast("int").alias("_parts"))


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, counts: DataFrame, spread_by: Sequence[str], how: str
) -> DataFrame:
    """``rows`` joined with ``other`` on ``key``, with the rows of hot keys spread over several tasks.

    ``counts`` holds ``key`` and ``n`` (rows per key, NULL keys excluded);
    ``spread_by`` are columns of ``rows`` hashed to pick a row's part, which
    keeps the part the same when a task is retried.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(key_parts(counts, key))
    parts = F.coalesce("_parts", F.lit(1))
    # Rows without a key match nothing; an outer join still has to spread them.
    own_parts = F.when(F.col(key).isNull(), F.lit(partitions)).otherwise(parts)
    left = rows.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*spread_by), own_parts).cast("int"))
    right = other.join(hot, key, "left").select(
        *other.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_salt")
    )
    return left.join(right, [key, "_salt"], how).drop("_salt", "_parts")


def salted_semi_join(
    rows: DataFrame, keep: DataFrame, key: str, counts: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``keep``; see :func:`salted_join`."""
    return salted_join(rows, keep.select(key), key, counts, spread_by, "left_semi").select(*rows.columns)
