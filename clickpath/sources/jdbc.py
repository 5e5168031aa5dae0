"""Reading and writing log tables in a relational database over JDBC, and catalog tables.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column (``event_id`` by default) so that a large table is not fetched by a
single task. Writes append and never inspect what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.schema import LOG_SCHEMA
from clickpath.sources.tables import check_schema


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "event_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    push_down_predicate: bool = True,
) -> DataFrame:
    """A whole database table, read in ``num_partitions`` ranges of ``partition_column``.

    The bounds only shape the ranges; rows outside them are still read by
    the first and last range. ``push_down_predicate=False`` keeps filters in
    Spark, for databases whose collation would change their meaning.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("pushDownPredicate", str(push_down_predicate).lower())
    reader = reader.option("preferTimestampNTZ", "true")
    if num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def scan_jdbc_log(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """A page-view log table from a database, checked against the declared schema."""
    return check_schema(scan_jdbc(spark, url, table, **options), LOG_SCHEMA, table)


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, num_partitions: int | None = None
) -> None:
    """Append rows to a database table; a second run appends them again."""
    out = df if num_partitions is None else df.coalesce(num_partitions)
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table (partition pruning and pushdown apply)."""
    return spark.table(name)
