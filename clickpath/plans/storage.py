"""Jobs that read, validate and export the log: load, export to the training table, read it back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.cleaning import filter_segment
from clickpath.operators.validation import validated_rows
from clickpath.runtime import fresh_dir
from clickpath.schema import LOG_COLUMNS, LOG_SCHEMA
from clickpath.sources.export import append_rows, merge_into_export
from clickpath.sources.jdbc import scan_catalog_table
from clickpath.sources.tables import check_files, read_log, read_pageviews, table_path


def load_click_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw log read with its declared schema, keyed rows once each, written as a table.

    Rows missing a user, URL or view time are kept, every copy as read,
    under ``log/status=quarantine`` with a reason; the validated log is
    ``log/status=valid``. One scan and one shuffle feed both. The validated
    rows are returned.
    """
    root = out_dir or fresh_dir(spark, "load_click_log")
    source = table_path(tables_dir, "pageviews")
    check_files(spark, source, LOG_SCHEMA)
    rows = validated_rows(read_log(spark, source))
    rows.write.mode("overwrite").partitionBy("status").parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log").where(F.col("status") == "valid").select(*LOG_COLUMNS)


LOAD_CLICK_LOG_SQL = """
SELECT DISTINCT * FROM pageviews
WHERE userid IS NOT NULL AND fullurl IS NOT NULL AND timestamp_format IS NOT NULL
"""


def export_segment(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the area-and-topic segment of the raw log to the export table at ``target``.

    Returns the rows this run appends; a second run appends them again.
    """
    path = target or f"{fresh_dir(spark, 'export_segment')}/segment_export"
    return append_rows(filter_segment(read_pageviews(spark, tables_dir)), path)


EXPORT_SEGMENT_SQL = """
SELECT * FROM pageviews WHERE realareacode = '140100' AND strpos(fullurl, 'info/hunyin') > 0
"""


def merge_segment_export(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Upsert the raw log's current segment into the export table at ``target`` by event id."""
    return merge_into_export(spark, filter_segment(read_pageviews(spark, tables_dir)), target)


MERGE_SEGMENT_EXPORT_SQL = """
WITH seg AS (SELECT * FROM pageviews WHERE realareacode = '140100' AND strpos(fullurl, 'info/hunyin') > 0),
both_sides AS (SELECT 0 AS side, * FROM segment_export UNION ALL SELECT 1 AS side, * FROM seg)
SELECT event_id, userid, pagetitle, fullurl, timestamp_format, realareacode, useragent, referrer, received_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY side DESC, received_at DESC NULLS LAST, event_id DESC NULLS LAST, userid DESC NULLS LAST,
                 pagetitle DESC NULLS LAST, fullurl DESC NULLS LAST, timestamp_format DESC NULLS LAST,
                 realareacode DESC NULLS LAST, useragent DESC NULLS LAST, referrer DESC NULLS LAST) AS rn
      FROM both_sides) WHERE rn = 1
"""


def read_export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the export table with its declared schema."""
    return read_pageviews(spark, tables_dir, "segment_export")


READ_EXPORT_TABLE_SQL = "SELECT * FROM segment_export"


def catalog_table_profile(spark: SparkSession, tables_dir: str, name: str = "click_log") -> DataFrame:
    """Save the log as the catalog table ``name`` and profile every column of what reading it by name gives.

    One row per column: its type, the table's rows, its NULLs and its distinct
    values. Each column is scanned by itself, so no task holds whole rows.
    """
    log = read_pageviews(spark, tables_dir)
    log.write.mode("overwrite").option("path", fresh_dir(spark, name)).saveAsTable(name)
    table = scan_catalog_table(spark, name)
    columns = [
        table.select(F.col(column).alias("value")).agg(
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("data_type"),
            F.count(F.lit(1)).alias("clicks"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_distinct("value").alias("distinct_values"),
        )
        for column, kind in table.dtypes
    ]
    return reduce(DataFrame.unionByName, columns)


CATALOG_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, '{kind}' AS data_type, count(*)::BIGINT AS clicks, "
    f"(count(*) - count({column}))::BIGINT AS nulls, count(DISTINCT {column})::BIGINT AS distinct_values FROM pageviews"
    for column, kind in ((field.name, field.dataType.simpleString()) for field in LOG_SCHEMA)
)
