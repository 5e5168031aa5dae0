"""Jobs that show how pages belong together: frequent routes, related pages and the page opened next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import cleaning, next_page, related, routes
from clickpath.operators.recommend import split_test_users
from clickpath.plans.cleaning import clean_log_sql
from clickpath.plans.scoring import split_sql
from clickpath.runtime import fresh_dir, work_table
from clickpath.sources.tables import read_views


def frequent_routes(spark: SparkSession, tables_dir: str, n: int = routes.ONE_IN) -> DataFrame:
    """Page sequences of any length that at least one in ``n`` cleaned users follow, with their number."""
    return routes.frequent_routes(cleaning.clean_clicks(read_views(spark, tables_dir)), n)


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cleaned page the ten pages that share most of its visitors."""
    return related.related_pages(cleaning.clean_clicks(read_views(spark, tables_dir)))


RELATED_PAGES_SQL = f"""
WITH {clean_log_sql('pageviews')},
viewers AS (SELECT fullurl, count(*) AS n FROM s4 GROUP BY fullurl),
pairs AS (SELECT a.fullurl, b.fullurl AS related_url, count(*)::BIGINT AS users
          FROM s4 a JOIN s4 b ON a.userid = b.userid AND a.fullurl <> b.fullurl
          GROUP BY a.fullurl, b.fullurl HAVING count(*) > 1),
scored AS (SELECT p.*, p.users::DOUBLE / (v.n + w.n - p.users)::DOUBLE AS score
           FROM pairs p JOIN viewers v ON v.fullurl = p.fullurl JOIN viewers w ON w.fullurl = p.related_url)
SELECT fullurl, rank, related_url, users, score
FROM (SELECT *, (row_number() OVER (PARTITION BY fullurl ORDER BY score DESC, related_url))::INTEGER AS rank FROM scored)
WHERE rank <= 10
"""


def predict_next_page(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every step of a test user the page predicted from other users' steps, and the place of the one opened.

    Writes these rows and the share predicted right to the new folder
    ``out_dir`` (``predictions`` and ``share``).
    """
    root = out_dir or fresh_dir(spark, "predict_next_page")
    places = next_page.placed_pages(cleaning.clean_clicks(read_views(spark, tables_dir)))
    test_users = work_table(split_test_users(places).where("is_test").select("userid"), "test_users")
    learned = next_page.path_steps(places.join(test_users, "userid", "left_anti"))
    followers = work_table(next_page.ranked_followers(learned), "followers")
    tested = work_table(places.join(test_users, "userid"), "tested_pages")
    next_page.predict_next_pages(tested, followers).write.parquet(f"{root}/predictions")
    stored = spark.read.parquet(f"{root}/predictions")
    next_page.share_predicted(stored).write.parquet(f"{root}/share")
    return stored


PREDICT_NEXT_PAGE_SQL = f"""
WITH {clean_log_sql('pageviews')}, sp AS ({split_sql('s4')}),
placed AS (SELECT userid, fullurl AS page, (row_number() OVER w - 1)::INTEGER AS pos, lead(fullurl) OVER w AS next_page,
                  userid IN (SELECT userid FROM sp WHERE is_test) AS is_test
           FROM s4 WINDOW w AS (PARTITION BY userid ORDER BY timestamp_format NULLS FIRST, event_id, fullurl)),
learned AS (SELECT page, next_page AS candidate, count(*) AS n FROM placed
            WHERE NOT is_test AND next_page IS NOT NULL GROUP BY page, next_page),
ranked AS (SELECT t.userid, t.pos, l.candidate,
                  (row_number() OVER (PARTITION BY t.userid, t.pos ORDER BY l.n DESC, l.candidate))::INTEGER AS place
           FROM placed t JOIN learned l ON l.page = t.page
           WHERE t.is_test AND NOT EXISTS (FROM placed q WHERE q.userid = t.userid AND q.page = l.candidate AND q.pos <= t.pos))
SELECT t.userid, t.pos, t.page, t.next_page, f.candidate AS predicted, o.place
FROM placed t
LEFT JOIN ranked f ON f.userid = t.userid AND f.pos = t.pos AND f.place = 1
LEFT JOIN ranked o ON o.userid = t.userid AND o.pos = t.pos AND o.candidate = t.next_page
WHERE t.is_test AND t.next_page IS NOT NULL
"""
