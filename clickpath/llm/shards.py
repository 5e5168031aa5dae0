"""Packing documents into shards of near equal size without splitting copies.

All rows with the same text form a group that stays together. Groups are packed
best-fit decreasing: the largest first, each into the shard with the least room
that still takes it, found in a balanced tree of free room. The capacity is the
smallest with which the wanted number of shards is enough.

Only a bounded number of items is ever packed at once, whatever the number of
rows: every group above a fixed share of the total is an item, and the small
groups are bundled by a hash of their text into a fixed number of items.

Edge cases: a null text counts as an empty one. A group larger than a shard's
capacity has a shard to itself, which is then over-full. Shards may stay empty
when there are fewer groups than shards. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm import text as tx
from clickpath.runtime import work_table

SHARDS = 40
ROW_BYTES = 16
BUNDLES = 1 << 14
CELL_ROWS = 50_000


class FreeRoom:
    """Bins ordered by free room in a balanced search tree (a treap with hashed priorities)."""

    def __init__(self):
        self.root = None

    def _split(self, node, key):
        """Two trees: keys below ``key``, and the rest."""
        if node is None:
            return None, None
        own, priority, left, right = node
        if own < key:
            below, rest = self._split(right, key)
            return (own, priority, left, below), rest
        below, rest = self._split(left, key)
        return below, (own, priority, rest, right)

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._merge(a[3], b)
        return b[0], b[1], self._merge(a, b[2]), b[3]

    def put(self, room: int, number: int) -> None:
        """Add a bin with the given free room."""
        below, rest = self._split(self.root, (room, number))
        node = ((room, number), hash((number, room)), None, None)
        self.root = self._merge(self._merge(below, node), rest)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free room that holds ``size``."""
        below, rest = self._split(self.root, (size, -1))
        if rest is None:
            self.root = below
            return None
        node = rest
        while node[2] is not None:
            node = node[2]
        first = node[0]
        _, others = self._split(rest, (first[0], first[1] + 1))
        self.root = self._merge(below, others)
        return first


def pack(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item, best-fit decreasing; an item above the capacity gets a bin to itself."""
    bins = [0] * len(sizes)
    room, used = FreeRoom(), 0
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = room.take(sizes[k])
        if found is None:
            found, used = (max(capacity, sizes[k]), used), used + 1
        bins[k] = found[1]
        room.put(found[0] - sizes[k], found[1])
    return bins


def pack_evenly(sizes: list[int], shards: int, precision: float = 1e-4) -> list[int]:
    """Pack into at most ``shards`` bins with the smallest capacity that allows it.

    The search starts from an even share of what is left once each item larger
    than that share has a bin to itself.
    """
    if not sizes:
        return []
    rest, left = sum(sizes), shards
    for size in sorted(sizes, reverse=True):
        if left == 1 or size * left <= rest:
            break
        rest, left = rest - size, left - 1
    low = max(1, math.ceil(rest / left))
    high, best = low, pack(sizes, low)
    while max(best) >= shards:
        low, high = high, math.ceil(high * 1.1)
        best = pack(sizes, high)
    while high - low > max(1, precision * high):
        middle = (low + high) // 2
        bins = pack(sizes, middle)
        if max(bins) < shards:
            high, best = middle, bins
        else:
            low = middle
    return best


def with_shards(rows: DataFrame, group: str, size: str, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """``rows`` with a shard number, equal values of the long column ``group`` in one shard.

    A column named ``shard`` is replaced. At most twice ``bundles`` items reach Spark's driver, and as many rows are broadcast.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_bytes"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    large = F.col("_bytes") * bundles >= total
    key = F.when(large, F.col("_group")).otherwise(F.pmod("_group", F.lit(bundles)))
    items = groups.groupBy(large.alias("large"), key.alias("key")).agg(F.sum("_bytes").alias("bytes")).collect()
    items.sort(key=lambda r: (r["large"], r["key"]))
    placed = pack_evenly([r["bytes"] for r in items], shards)
    schema = "_large boolean, _key long, _shard int"
    table = spark.createDataFrame([(r["large"], r["key"], k) for r, k in zip(items, placed, strict=True)], schema)
    own = F.broadcast(table.where("_large").select(F.col("_key").alias("_own"), F.col("_shard").alias("_s1")))
    rest = F.broadcast(table.where("not _large").select(F.col("_key").alias("_rest"), F.col("_shard").alias("_s2")))
    return (
        rows.join(own, F.col(group) == F.col("_own"), "left")
        .join(rest, F.pmod(group, F.lit(bundles)) == F.col("_rest"), "left")
        .select(*[F.col(c) for c in rows.columns if c != "shard"], F.coalesce("_s1", "_s2").alias("shard"))
    )


def with_slots(rows: DataFrame, order: list[str], cell_rows: int = CELL_ROWS) -> DataFrame:
    """``rows`` numbered from 0 without gaps within each shard.

    A shard's rows are numbered in cells of about ``cell_rows`` rows, each on
    top of the rows in the cells before it, so no task holds a whole shard.
    """
    largest = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    cells = max(1, math.ceil(largest / cell_rows))
    spread = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    own = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(*order))
    return (
        spread.withColumn("_row", own)
        .join(starts, ["shard", "_cell"])
        .select(*[F.col(c) for c in rows.columns if c != "slot"], (F.col("_start") + F.col("_row") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document in 40 shards of near equal bytes, copies together."""
    text = F.coalesce("text", F.lit(""))
    rows = tx.documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    placed = with_shards(work_table(rows, "document-sizes"), "group", "size", SHARDS)
    return with_slots(placed, ["doc_id", "group"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
