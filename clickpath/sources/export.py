"""The export table: appending the segment, upserting it by event id, and reading it back.

The export table is the training job's input. It can live in parquet files,
in a catalog table, or in a database reached over JDBC (see
:mod:`clickpath.sources.jdbc`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import greatest_row, unpack_row
from clickpath.runtime import work_table
from clickpath.schema import LOG_COLUMNS
from clickpath.sources.tables import read_log


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the parquet table at ``path`` without looking at its content.

    A second run with the same input appends the same rows again. Returns the
    appended rows.
    """
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(path)
    return rows


def merged_export(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``event_id``.

    For an event in ``updates`` its row replaces the target's; other target
    rows stay. Among competing rows of one side the greatest by
    ``received_at`` and then the other columns in table order wins (NULL
    lowest); identical copies count once. It is one map-side-combined
    aggregation over both sides, so a rerun on its own output changes nothing.
    """
    side = F.lit
    both = target.select(side(0).alias("_side"), *LOG_COLUMNS).unionByName(
        updates.select(side(1).alias("_side"), *LOG_COLUMNS)
    )
    order = ["_side", "received_at"]
    best = both.groupBy("event_id").agg(greatest_row(["_side", *LOG_COLUMNS], order).alias("_row"))
    return best.select(*unpack_row("_row", LOG_COLUMNS))


def merge_into_export(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge ``updates`` into the parquet export table at ``path`` and rewrite it in place.

    The merged rows are first written as a table in the shared work folder, so
    the rewrite does not read the files it replaces. That table stays: if the
    rewrite is cut off, the merged rows can be taken from it.
    """
    merged = work_table(merged_export(read_log(spark, path), updates), "merged_export")
    merged.write.mode("overwrite").parquet(path)
    return read_log(spark, path)
