"""Jobs that keep saved tables in order: the export, the URL dictionary, URL variants and the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import cleaning, paths, reconcile, validation
from clickpath.plans.cleaning import clean_log_sql
from clickpath.plans.clusters import center_lines_sql
from clickpath.runtime import fresh_dir, work_table
from clickpath.schema import LOG_COLUMNS
from clickpath.sources.artifacts import save_dictionary
from clickpath.sources.tables import read_center_lines, read_centers, read_pageviews, read_table, read_views, table_exists


def _stored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of URL and id of the saved dictionary, ids as numbers."""
    return read_table(spark, tables_dir, "url_ids").select("fullurl", F.col("id").cast("bigint").alias("id"))


def reconcile_segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export table against the log's segment: missing, orphaned, changed and repeated events."""
    segment = cleaning.filter_segment(read_pageviews(spark, tables_dir))
    return reconcile.reconcile(segment, read_pageviews(spark, tables_dir, "segment_export"))


def _column_differs_sql(column: str) -> str:
    one, two = (f"list_sort(list(DISTINCT struct_pack(v := {column})) FILTER (side = {side}))" for side in (0, 1))
    return f"CASE WHEN {one} IS DISTINCT FROM {two} THEN '{column}' END"


RECONCILE_SEGMENT_EXPORT_SQL = f"""
WITH sides AS (
  SELECT 0 AS side, * FROM pageviews WHERE realareacode = '140100' AND strpos(fullurl, 'info/hunyin') > 0
  UNION ALL SELECT 1 AS side, * FROM segment_export),
marked AS (SELECT *, md5(struct_pack({', '.join(f'{c} := {c}' for c in LOG_COLUMNS)})::VARCHAR) AS whole FROM sides),
events AS (
  SELECT event_id, count(*) FILTER (side = 0) AS log_rows, count(*) FILTER (side = 1) AS export_rows,
         list_sort(list(DISTINCT whole) FILTER (side = 0)) = list_sort(list(DISTINCT whole) FILTER (side = 1)) AS same,
         list_filter([{', '.join(map(_column_differs_sql, LOG_COLUMNS))}], lambda c: c IS NOT NULL) AS columns
  FROM marked GROUP BY event_id)
SELECT event_id,
       CASE WHEN export_rows = 0 THEN 'missing' WHEN log_rows = 0 THEN 'orphaned' WHEN same THEN 'same' ELSE 'changed' END AS status,
       log_rows::BIGINT AS log_rows, export_rows::BIGINT AS export_rows,
       CASE WHEN export_rows > 0 AND log_rows > 0 AND NOT same THEN columns ELSE [] END AS changed_columns
FROM events
"""


def validate_model_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misfits between the saved dictionary, centroids and cluster paths and today's cleaned log."""
    cleaned = work_table(cleaning.clean_clicks(read_views(spark, tables_dir)).select("userid", "fullurl"), "cleaned")
    return validation.model_findings(
        _stored_pairs(spark, tables_dir), read_centers(spark, tables_dir), read_center_lines(spark, tables_dir), cleaned
    )


VALIDATE_MODEL_ARTIFACTS_SQL = f"""
WITH {clean_log_sql('pageviews')},
ids AS (SELECT DISTINCT fullurl, id::BIGINT AS id FROM url_ids),
lines AS ({center_lines_sql('center_lines')}),
path_ids AS (SELECT DISTINCT unnest(cluster_path) AS id FROM lines)
SELECT 'url_with_several_ids' AS problem, fullurl AS item, NULL::BIGINT AS users FROM ids GROUP BY fullurl HAVING count(*) > 1
UNION ALL SELECT 'id_with_several_urls', id::VARCHAR, NULL FROM ids GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'unknown_path_id', id::VARCHAR, NULL FROM path_ids WHERE id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'unvisited_path_id', id::VARCHAR, NULL FROM path_ids
          WHERE id IN (SELECT id FROM ids) AND id NOT IN (SELECT id FROM ids WHERE fullurl IN (SELECT fullurl FROM s4))
UNION ALL SELECT 'cluster_without_path', cluster::VARCHAR, NULL FROM kmeans_centers
          WHERE cluster NOT IN (SELECT prediction FROM lines)
UNION ALL SELECT DISTINCT 'path_without_cluster', prediction::VARCHAR, NULL FROM lines
          WHERE prediction NOT IN (SELECT cluster FROM kmeans_centers)
UNION ALL SELECT 'cluster_with_several_paths', prediction::VARCHAR, NULL FROM lines GROUP BY prediction HAVING count(*) > 1
UNION ALL SELECT 'page_not_in_dictionary', fullurl, count(DISTINCT userid)::BIGINT FROM s4
          WHERE fullurl NOT IN (SELECT fullurl FROM ids) GROUP BY fullurl
"""


def extend_url_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The saved dictionary with today's new pages numbered after the old ones.

    The result becomes the dictionary at ``out_dir/url_dictionary``. If one is
    there already it is the one extended, else the table ``url_ids`` is.
    """
    path = f"{out_dir or fresh_dir(spark, 'extend_url_dictionary')}/url_dictionary"
    stored = spark.read.parquet(path) if table_exists(spark, path) else _stored_pairs(spark, tables_dir)
    # Stored first, since the files it is read from are replaced.
    extended = work_table(paths.extend_dictionary(stored, cleaning.clean_clicks(read_views(spark, tables_dir))), "extended")
    save_dictionary(extended, path)
    return extended


EXTEND_URL_DICTIONARY_SQL = f"""
WITH {clean_log_sql('pageviews')},
ids AS (SELECT DISTINCT fullurl, id::BIGINT AS id FROM url_ids)
SELECT fullurl, id, false AS is_new FROM ids
UNION ALL
SELECT fullurl, coalesce((SELECT max(id) FROM ids), -1) + row_number() OVER (ORDER BY fullurl), true
FROM (SELECT DISTINCT fullurl FROM s4 WHERE fullurl NOT IN (SELECT fullurl FROM ids))
"""


def merge_url_variants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Traffic per page with all its URL variants together.

    The page of every distinct URL is written to ``out_dir/url_pages`` for other jobs to join.
    """
    log = read_views(spark, tables_dir)
    root = out_dir or fresh_dir(spark, "merge_url_variants")
    paths.url_variants(log).write.mode("overwrite").parquet(f"{root}/url_pages")
    return paths.merged_pages(log)


MERGE_URL_VARIANTS_SQL = r"""
WITH pages AS (SELECT *, regexp_replace(trim(regexp_extract(fullurl, '^[^?#]*'), ' '), '(?i)\.html$', '.html') AS page
               FROM pageviews WHERE fullurl IS NOT NULL)
SELECT page, count(DISTINCT fullurl)::BIGINT AS variants, count(*)::BIGINT AS views, count(DISTINCT userid)::BIGINT AS users,
       count(*) FILTER (suffix(page, '.html') AND NOT suffix(fullurl, '.html'))::BIGINT AS regained_views
FROM pages GROUP BY page
"""
