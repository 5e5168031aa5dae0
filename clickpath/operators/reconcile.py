"""Comparing two tables of log rows event by event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.schema import LOG_COLUMNS


def reconcile(log: DataFrame, export: DataFrame) -> DataFrame:
    """One row per event id of either table: how often each has it, and how their rows differ.

    ``status`` is 'missing' (only in ``log``), 'orphaned' (only in ``export``),
    'same' (equal sets of distinct rows, NULL equal to NULL) or 'changed', with
    the names of the differing columns. Repeated rows are counted before an
    event's rows come together, so a row logged many times over is one row there.
    """
    sides = log.select(F.lit(0).alias("side"), *LOG_COLUMNS).union(export.select(F.lit(1).alias("side"), *LOG_COLUMNS))
    row = F.struct(*LOG_COLUMNS)
    counted = sides.groupBy("side", *LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for side, name in enumerate(("log", "export")):
        own = F.col("side") == side
        parts.append(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(f"{name}_rows"))
        parts.append(F.collect_list(F.when(own, row)).alias(f"_{name}"))
    events = counted.groupBy("event_id").agg(*parts)

    def differs(a, b):
        return (F.size(F.array_except(a, b)) > 0) | (F.size(F.array_except(b, a)) > 0)

    def values(side, column):
        return F.transform(side, lambda r: r[column])

    columns = F.array(*[F.when(differs(values("_log", c), values("_export", c)), F.lit(c)) for c in LOG_COLUMNS])
    status = (
        F.when(F.col("export_rows") == 0, "missing")
        .when(F.col("log_rows") == 0, "orphaned")
        .when(differs("_log", "_export"), "changed")
        .otherwise("same")
    )
    return events.withColumn("status", status).select(
        "event_id",
        "status",
        "log_rows",
        "export_rows",
        F.when(F.col("status") == "changed", F.array_compact(columns)).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
