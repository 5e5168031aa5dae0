"""Visit and sketch jobs: sessionization, per-visit dedup and approximate traffic figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import sessions, sketches
from clickpath.sources.tables import read_pageviews


def sessionize_clicks(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each user, split by more than ``gap_seconds`` without a view."""
    return sessions.sessionize_clicks(read_pageviews(spark, tables_dir), gap_seconds)


def visits_sql(source: str) -> str:
    return f"""
d AS (SELECT DISTINCT * FROM {source} WHERE userid IS NOT NULL AND timestamp_format IS NOT NULL),
st AS (SELECT DISTINCT userid, timestamp_format FROM d),
mk AS (SELECT userid, timestamp_format,
              CASE WHEN lag(timestamp_format) OVER w IS NULL
                     OR epoch_us(timestamp_format) - epoch_us(lag(timestamp_format) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS opens
       FROM st WINDOW w AS (PARTITION BY userid ORDER BY timestamp_format)),
vn AS (SELECT userid, timestamp_format,
              (sum(opens) OVER (PARTITION BY userid ORDER BY timestamp_format
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INTEGER AS visit_no
       FROM mk),
rows AS (SELECT d.*, vn.visit_no FROM d JOIN vn USING (userid, timestamp_format))"""


SESSIONIZE_CLICKS_SQL = f"""
WITH {visits_sql('pageviews')}
SELECT userid, visit_no, min(timestamp_format) AS start, max(timestamp_format) AS finish,
       count(*)::BIGINT AS views, count(DISTINCT fullurl)::BIGINT AS pages
FROM rows GROUP BY userid, visit_no
"""


def visit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's first view within each visit."""
    return sessions.visit_dedup(read_pageviews(spark, tables_dir))


VISIT_DEDUP_SQL = f"""
WITH {visits_sql('pageviews')}
SELECT userid, visit_no, fullurl, event_id, timestamp_format FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, visit_no, fullurl
                               ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST,
                                        received_at ASC NULLS FIRST, pagetitle ASC NULLS FIRST,
                                        realareacode ASC NULLS FIRST, useragent ASC NULLS FIRST,
                                        referrer ASC NULLS FIRST) AS rn
  FROM rows WHERE fullurl IS NOT NULL) WHERE rn = 1
"""


def approx_distinct_users_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per URL."""
    return sketches.approx_distinct_users_per_page(read_pageviews(spark, tables_dir))


def approx_clicks_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of views per user."""
    return sketches.approx_clicks_per_user_quantiles(read_pageviews(spark, tables_dir))


def approx_heavy_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs taking at least one percent of all views, with estimated counts."""
    return sketches.approx_heavy_pages(read_pageviews(spark, tables_dir))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per viewing day."""
    return sketches.approx_daily_visitors(read_pageviews(spark, tables_dir))


def visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit's distinct pages in the order first viewed within the visit."""
    return sessions.visit_paths(read_pageviews(spark, tables_dir))


VISIT_PATHS_SQL = f"""
WITH {visits_sql('pageviews')},
firsts AS (SELECT userid, visit_no, fullurl, event_id, timestamp_format FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, visit_no, fullurl
                               ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST,
                                        received_at ASC NULLS FIRST, pagetitle ASC NULLS FIRST,
                                        realareacode ASC NULLS FIRST, useragent ASC NULLS FIRST,
                                        referrer ASC NULLS FIRST) AS rn
  FROM rows WHERE fullurl IS NOT NULL) WHERE rn = 1)
SELECT userid, visit_no, count(*)::INTEGER AS pages,
       list(fullurl ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST, fullurl ASC) AS path
FROM firsts GROUP BY userid, visit_no
"""


def visit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, users, views and single-page visits per outside or own site that visits come from."""
    return sessions.visit_sources(read_pageviews(spark, tables_dir))


VISIT_SOURCES_SQL = f"""
WITH {visits_sql('pageviews')},
v AS (SELECT userid, visit_no, count(*) AS views, count(DISTINCT fullurl) AS pages,
             (list(struct_pack(r := referrer) ORDER BY timestamp_format, event_id, referrer NULLS FIRST))[1].r AS referrer
      FROM rows GROUP BY userid, visit_no)
SELECT CASE WHEN strpos(referrer, '://') > 0 THEN lower(regexp_extract(referrer, '://([^/?#]*)', 1)) END AS source,
       count(*)::BIGINT AS visits, count(DISTINCT userid)::BIGINT AS users, sum(views)::BIGINT AS views,
       count(*) FILTER (pages <= 1)::BIGINT AS single_page_visits
FROM v GROUP BY 1
"""
