"""Profiling and traffic-report jobs over a folder of tables.

Each job takes the Spark session and the folder holding ``pageviews.parquet``
(and the other tables) and returns a DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over views named like the tables; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import cleaning, profiling
from clickpath.schema import SEGMENT_AREA, SEGMENT_KEYWORD
from clickpath.sources.tables import read_pageviews


def log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct URLs (NULL counted once) of the raw log."""
    return profiling.log_profile(read_pageviews(spark, tables_dir))


LOG_PROFILE_SQL = """
SELECT count(*)::BIGINT AS clicks,
       (count(DISTINCT fullurl) + coalesce(max(CASE WHEN fullurl IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS urls
FROM pageviews
"""


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct URLs and distinct users of the raw log, tagged by key."""
    return profiling.distinct_keys(read_pageviews(spark, tables_dir))


DISTINCT_KEYS_SQL = """
SELECT DISTINCT 'fullurl' AS key_name, fullurl AS key_value FROM pageviews
UNION ALL
SELECT DISTINCT 'userid' AS key_name, userid AS key_value FROM pageviews
"""


def page_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL and each URL's percentage of all views."""
    return profiling.page_popularity(read_pageviews(spark, tables_dir))


PAGE_POPULARITY_SQL = """
WITH c AS (SELECT fullurl, count(fullurl)::BIGINT AS urlcount FROM pageviews GROUP BY fullurl)
SELECT fullurl, urlcount,
       100.0::DOUBLE * urlcount::DOUBLE / nullif((SELECT sum(urlcount) FROM c), 0)::DOUBLE AS url_per
FROM c
"""


def top_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed URLs with their counts and shares."""
    return profiling.top_pages(profiling.page_popularity(read_pageviews(spark, tables_dir)), n)


TOP_PAGES_SQL = f"""
SELECT * FROM ({PAGE_POPULARITY_SQL}) p
ORDER BY urlcount DESC, fullurl ASC NULLS LAST
LIMIT 10
"""


def rare_pages(spark: SparkSession, tables_dir: str, num: int = 10) -> DataFrame:
    """URLs with at most ``num`` views, with counts and shares of all views."""
    return profiling.rare_pages(profiling.page_popularity(read_pageviews(spark, tables_dir)), num)


RARE_PAGES_SQL = f"""
SELECT * FROM ({PAGE_POPULARITY_SQL}) p WHERE urlcount <= 10
"""


def page_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of URLs, number of rarely viewed URLs and the 1,000 most viewed URLs."""
    return profiling.page_traffic_report(read_pageviews(spark, tables_dir))


PAGE_TRAFFIC_REPORT_SQL = """
WITH v AS (SELECT fullurl, count(fullurl) AS views FROM pageviews GROUP BY fullurl),
     t AS (SELECT fullurl, views FROM v ORDER BY views DESC, fullurl ASC NULLS LAST LIMIT 1000)
SELECT (SELECT count(*) FROM v)::BIGINT AS urls,
       (SELECT count(*) FROM v WHERE views <= 10)::BIGINT AS rare_urls,
       coalesce((SELECT list(fullurl ORDER BY views DESC, fullurl ASC NULLS LAST) FROM t), []::VARCHAR[]) AS top_pages
"""


def user_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per (distinct pages, views) pair and their percentage of all users."""
    return profiling.user_activity_histogram(read_pageviews(spark, tables_dir))


USER_ACTIVITY_HISTOGRAM_SQL = """
WITH u AS (SELECT userid, count(fullurl) AS fcount, count(DISTINCT fullurl) AS fcount_dis
           FROM pageviews GROUP BY userid),
     h AS (SELECT fcount_dis::BIGINT AS fcount_dis, fcount::BIGINT AS fcount, count(userid)::BIGINT AS ucount
           FROM u GROUP BY fcount_dis, fcount)
SELECT fcount_dis, fcount, ucount,
       100.0::DOUBLE * ucount::DOUBLE / nullif((SELECT sum(ucount) FROM h), 0)::DOUBLE AS user_per
FROM h
"""


def active_users(spark: SparkSession, tables_dir: str, num: int = 3) -> DataFrame:
    """Users with more than ``num`` logged rows."""
    return profiling.active_users(read_pageviews(spark, tables_dir), num)


ACTIVE_USERS_SQL = """
SELECT userid FROM pageviews WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 3
"""


def activity_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left when keeping users with more than 3, 4 or 5 rows."""
    return profiling.activity_threshold_sweep(read_pageviews(spark, tables_dir))


ACTIVITY_THRESHOLD_SWEEP_SQL = """
WITH u AS (SELECT userid, count(*) AS n FROM pageviews WHERE userid IS NOT NULL GROUP BY userid)
SELECT t.threshold::INTEGER AS threshold,
       coalesce((SELECT sum(n) FROM u WHERE n > t.threshold), 0)::BIGINT AS clicks
FROM (VALUES (3), (4), (5)) t(threshold)
"""


def earliest_clicks(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the log in view order."""
    return profiling.earliest_clicks(read_pageviews(spark, tables_dir), n)


EARLIEST_CLICKS_SQL = """
SELECT * FROM pageviews
ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST, received_at ASC NULLS FIRST,
         userid ASC NULLS FIRST, pagetitle ASC NULLS FIRST, fullurl ASC NULLS FIRST,
         realareacode ASC NULLS FIRST, useragent ASC NULLS FIRST, referrer ASC NULLS FIRST
LIMIT 100
"""


def area_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct users and distinct URLs per visitor area."""
    return profiling.area_traffic_profile(read_pageviews(spark, tables_dir))


AREA_TRAFFIC_PROFILE_SQL = """
SELECT realareacode, count(*)::BIGINT AS clicks, count(DISTINCT userid)::BIGINT AS users,
       count(DISTINCT fullurl)::BIGINT AS urls
FROM pageviews GROUP BY realareacode
"""


def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct users and distinct URLs per viewing day."""
    return profiling.daily_traffic(read_pageviews(spark, tables_dir))


DAILY_TRAFFIC_SQL = """
SELECT CAST(timestamp_format AS DATE) AS day, count(*)::BIGINT AS clicks,
       count(DISTINCT userid)::BIGINT AS users, count(DISTINCT fullurl)::BIGINT AS urls
FROM pageviews GROUP BY 1
"""


def section_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct users per site section."""
    return profiling.section_traffic(read_pageviews(spark, tables_dir))


SECTION_TRAFFIC_SQL = """
SELECT regexp_extract(fullurl, '^[^/]*/[^/]*/[^/]*/([^/?#]*)', 1) AS section,
       count(*)::BIGINT AS clicks, count(DISTINCT userid)::BIGINT AS users
FROM pageviews GROUP BY 1
"""


def duplicate_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids logged more than once, with copies and distinct variants."""
    return profiling.duplicate_events_report(read_pageviews(spark, tables_dir))


DUPLICATE_EVENTS_REPORT_SQL = """
WITH v AS (SELECT event_id, userid, pagetitle, fullurl, timestamp_format, realareacode, useragent,
                  referrer, received_at, count(*) AS n
           FROM pageviews GROUP BY ALL)
SELECT event_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS variants
FROM v GROUP BY event_id HAVING sum(n) > 1
"""


def late_arrivals_report(spark: SparkSession, tables_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per viewing day: rows, rows received later than ``lateness_seconds``, and the largest delay."""
    return profiling.late_arrivals_report(read_pageviews(spark, tables_dir), lateness_seconds)


LATE_ARRIVALS_REPORT_SQL = """
WITH r AS (SELECT CAST(timestamp_format AS DATE) AS day,
                  epoch_us(received_at) - epoch_us(timestamp_format) AS d
           FROM pageviews WHERE timestamp_format IS NOT NULL)
SELECT day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE d > 3600000000)::BIGINT AS late_rows,
       floor(max(d) / 1000000.0)::BIGINT AS max_delay_seconds
FROM r GROUP BY day
"""


def filter_segment(
    spark: SparkSession, tables_dir: str, area: str = SEGMENT_AREA, keyword: str = SEGMENT_KEYWORD
) -> DataFrame:
    """Rows of one area whose URL contains ``keyword`` literally."""
    return cleaning.filter_segment(read_pageviews(spark, tables_dir), area, keyword)


SEGMENT_SQL = """
SELECT * FROM pageviews
WHERE realareacode = '140100' AND strpos(fullurl, 'info/hunyin') > 0
"""

FILTER_SEGMENT_SQL = SEGMENT_SQL


def keep_html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose URL ends with '.html'."""
    return cleaning.keep_html_pages(read_pageviews(spark, tables_dir))


KEEP_HTML_PAGES_SQL = """
SELECT * FROM pageviews WHERE suffix(fullurl, '.html')
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors come back in the weeks after their first view, by first week."""
    return profiling.visitor_retention(read_pageviews(spark, tables_dir))


VISITOR_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT userid, date_trunc('week', timestamp_format)::DATE AS week FROM pageviews
              WHERE userid IS NOT NULL AND timestamp_format IS NOT NULL),
started AS (SELECT userid, min(week) AS first_week FROM seen GROUP BY userid),
sizes AS (SELECT first_week, count(*) AS n FROM started GROUP BY first_week)
SELECT first_week, ((week - first_week) / 7)::INTEGER AS weeks_later, count(*)::BIGINT AS users,
       count(*)::DOUBLE / any_value(n)::DOUBLE AS share
FROM seen JOIN started USING (userid) JOIN sizes USING (first_week) GROUP BY first_week, weeks_later
"""
