"""Cleaning jobs: the four cleaning rules, their funnel, the segment profile and the first-N cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import cleaning, profiling, robots
from clickpath.runtime import fresh_dir
from clickpath.sources.tables import read_pageviews, read_views, table_path


def first_visit_sql(source: str) -> str:
    """One row per (userid, fullurl) of ``source``: the earliest in view order, then full-row order."""
    return f"""
SELECT event_id, userid, pagetitle, fullurl, timestamp_format, realareacode, useragent, referrer, received_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY userid, fullurl
          ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST, received_at ASC NULLS FIRST,
                   pagetitle ASC NULLS FIRST, realareacode ASC NULLS FIRST, useragent ASC NULLS FIRST,
                   referrer ASC NULLS FIRST) AS rn
      FROM {source}) WHERE rn = 1"""


def clean_log_sql(source: str) -> str:
    """CTEs ``pop``, ``s1`` .. ``s4`` cleaning the table ``source`` (s4 is the cleaned log)."""
    return f"""
pop AS (SELECT fullurl FROM {source} WHERE fullurl IS NOT NULL GROUP BY fullurl HAVING count(*) > 10),
s1 AS (SELECT * FROM {source} WHERE fullurl IN (SELECT fullurl FROM pop)),
s2 AS ({first_visit_sql('s1')}),
s3 AS (SELECT * FROM s2 WHERE suffix(fullurl, '.html')),
act AS (SELECT userid FROM s3 WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1),
s4 AS (SELECT * FROM s3 WHERE userid IN (SELECT userid FROM act))"""


def keep_popular_pages(spark: SparkSession, tables_dir: str, num: int = 10) -> DataFrame:
    """Rows of URLs viewed more than ``num`` times."""
    return cleaning.keep_popular_pages(read_pageviews(spark, tables_dir), num)


KEEP_POPULAR_PAGES_SQL = f"WITH {clean_log_sql('pageviews')} SELECT * FROM s1"


def first_visit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first view of each URL over the whole log."""
    return cleaning.first_visit_dedup(read_pageviews(spark, tables_dir))


FIRST_VISIT_DEDUP_SQL = first_visit_sql("pageviews")


def keep_active_users(spark: SparkSession, tables_dir: str, num: int = 1) -> DataFrame:
    """All rows of users with more than ``num`` logged rows."""
    return cleaning.keep_active_users(read_pageviews(spark, tables_dir), num)


KEEP_ACTIVE_USERS_SQL = """
SELECT * FROM pageviews WHERE userid IN (
  SELECT userid FROM pageviews WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1)
"""


def first_n_clicks(spark: SparkSession, tables_dir: str, num: int = 28) -> DataFrame:
    """Each user's earliest ``num`` views: event id, user, URL and time."""
    return cleaning.first_n_clicks(read_pageviews(spark, tables_dir), num)


def first_n_sql(source: str, num: int) -> str:
    return f"""
SELECT event_id, userid, fullurl, timestamp_format FROM (
  SELECT *, row_number() OVER (
      PARTITION BY userid
      ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST, received_at ASC NULLS FIRST,
               fullurl ASC NULLS FIRST) AS rn
  FROM {source}) WHERE rn <= {num}"""


FIRST_N_CLICKS_SQL = first_n_sql("pageviews", 28)


def clean_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned log, written as a parquet table and read back.

    ``out_dir`` defaults to a new folder below the session's shared work root.
    """
    path = out_dir or fresh_dir(spark, "clean_clicks")
    cleaning.clean_clicks(read_pageviews(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CLEAN_CLICKS_SQL = f"WITH {clean_log_sql('pageviews')} SELECT * FROM s4"


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return cleaning.cleaning_funnel(read_pageviews(spark, tables_dir))


CLEANING_FUNNEL_SQL = f"""
WITH {clean_log_sql('pageviews')}
SELECT 'popular_pages' AS stage, (SELECT count(*) FROM s1)::BIGINT AS clicks
UNION ALL SELECT 'first_visit', (SELECT count(*) FROM s2)::BIGINT
UNION ALL SELECT 'html_only', (SELECT count(*) FROM s3)::BIGINT
UNION ALL SELECT 'active_users', (SELECT count(*) FROM s4)::BIGINT
"""


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct URLs of the area-and-topic segment, before and after cleaning."""
    return cleaning.segment_profile(read_pageviews(spark, tables_dir))


SEGMENT_PROFILE_SQL = f"""
WITH seg AS (SELECT * FROM pageviews WHERE realareacode = '140100' AND strpos(fullurl, 'info/hunyin') > 0),
{clean_log_sql('seg')}
SELECT 'segment' AS stage, count(*)::BIGINT AS clicks,
       (count(DISTINCT fullurl) + coalesce(max(CASE WHEN fullurl IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS urls
FROM seg
UNION ALL
SELECT 'cleaned', count(*)::BIGINT,
       (count(DISTINCT fullurl) + coalesce(max(CASE WHEN fullurl IS NULL THEN 1 ELSE 0 END), 0))::BIGINT
FROM s4
"""


def path_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per number of cleaned rows, with the cumulative share."""
    return profiling.path_length_histogram(cleaning.clean_clicks(read_views(spark, tables_dir)))


PATH_LENGTH_HISTOGRAM_SQL = f"""
WITH {clean_log_sql('pageviews')},
l AS (SELECT userid, count(*) AS path_length FROM s4 GROUP BY userid),
h AS (SELECT path_length::BIGINT AS path_length, count(*)::BIGINT AS users FROM l GROUP BY path_length)
SELECT path_length, users,
       (sum(users) OVER (ORDER BY path_length ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         / (SELECT sum(users) FROM h)::DOUBLE AS cum_share
FROM h
"""


def remove_robot_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per URL its views, those by robots, and whether only robots make it popular.

    Writes the log without robots as ``pageviews.parquet`` in the new folder
    ``out_dir``, so that cleaning jobs can read that folder instead.
    """
    root = out_dir or fresh_dir(spark, "remove_robot_views")
    log = read_pageviews(spark, tables_dir)
    robots.without_robots(log).write.parquet(table_path(root, "pageviews"))
    return robots.robot_popularity(log, read_pageviews(spark, root))


REMOVE_ROBOT_VIEWS_SQL = """
WITH named AS (SELECT *, coalesce(regexp_matches(useragent, '[bB][oO][tT]|[cC][rR][aA][wW][lL][eE][rR]|[sS][pP][iI][dD][eE][rR]'),
                                  false) AS robot FROM pageviews),
marked AS (SELECT fullurl, robot OR coalesce(userid IN (SELECT userid FROM named WHERE robot AND userid IS NOT NULL), false)
                  AS robot FROM named)
SELECT fullurl, count(*)::BIGINT AS views, count(*) FILTER (robot)::BIGINT AS robot_views,
       count(*) > 10 AND count(*) FILTER (NOT robot) <= 10 AS popular_by_robots
FROM marked WHERE fullurl IS NOT NULL GROUP BY fullurl
"""
