"""Scoring jobs: test users, history/holdout, saved-model cluster paths, recommendations, precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.functions.sql import register_sql_functions
from clickpath.operators import cleaning, recommend, sessions
from clickpath.operators.paths import encode_urls
from clickpath.plans.analytics import visits_sql
from clickpath.plans.cleaning import clean_log_sql
from clickpath.plans.clusters import center_lines_sql
from clickpath.plans.paths import SAVED_DICTIONARY_SQL, encode_sql, interest_sql, paths_sql
from clickpath.runtime import fresh_dir, work_table
from clickpath.sources.tables import (
    collect_centers,
    read_center_lines,
    read_centers,
    read_pageviews,
    read_views,
    read_url_ids,
)


def _cleaned(spark: SparkSession, tables_dir: str, table: str = "pageviews") -> DataFrame:
    return cleaning.clean_clicks(read_views(spark, tables_dir, table))


def split_test_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible users of the cleaned log with a deterministic one-in-three test flag."""
    return recommend.split_test_users(_cleaned(spark, tables_dir))


def split_sql(cleaned: str) -> str:
    return f"""
SELECT userid, (('0x' || substr(md5('100:' || userid), 1, 8))::BIGINT % 3) < 1 AS is_test
FROM {cleaned} WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 10"""


SPLIT_TEST_USERS_SQL = f"WITH {clean_log_sql('pageviews')} {split_sql('s4')}"


def test_cohort_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned views of the test users."""
    return recommend.test_cohort_clicks(cleaning.clean_clicks(read_pageviews(spark, tables_dir)))


TEST_COHORT_CLICKS_SQL = f"""
WITH {clean_log_sql('pageviews')}, sp AS ({split_sql('s4')})
SELECT * FROM s4 WHERE userid IN (SELECT userid FROM sp WHERE is_test)
"""


def test_set_sql(cleaned: str) -> str:
    """CTEs ``sp``, ``cohort``, ``dict``, ``tenc``, ``tpaths``, ``tset`` over a cleaned table."""
    return f"""
sp AS ({split_sql(cleaned)}),
cohort AS (SELECT * FROM {cleaned} WHERE userid IN (SELECT userid FROM sp WHERE is_test)),
dict AS ({SAVED_DICTIONARY_SQL}),
tenc AS ({encode_sql('cohort', 'dict')}),
tpaths AS ({paths_sql('tenc')}),
tset AS (SELECT userid, path[1:10] AS history, path[11:] AS holdout,
                {interest_sql('len(path[1:10])', 28)} AS interest
         FROM tpaths WHERE len(path) > 0)"""


def build_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test users' saved-dictionary paths split into a 10-page history and the rest."""
    return recommend.build_test_set(_cleaned(spark, tables_dir), read_url_ids(spark, tables_dir))


BUILD_TEST_SET_SQL = f"""
WITH {clean_log_sql('pageviews')}, {test_set_sql('s4')}
SELECT userid, history, holdout, interest FROM tset
"""


def _predicted(spark: SparkSession, tables_dir: str, table: str = "pageviews") -> DataFrame:
    test_set = recommend.build_test_set(_cleaned(spark, tables_dir, table), read_url_ids(spark, tables_dir))
    centers = collect_centers(read_centers(spark, tables_dir))
    return recommend.predict_cluster_paths(test_set, centers, read_center_lines(spark, tables_dir))


def predict_sql(test_set: str) -> str:
    """CTEs ``lines`` and ``pred``: nearest saved centroid and that cluster's saved path."""
    return f"""
lines AS ({center_lines_sql('center_lines')}),
near AS (SELECT userid, history, holdout, prediction FROM (
           SELECT t.*, c.cluster::INTEGER AS prediction,
                  row_number() OVER (PARTITION BY t.userid ORDER BY
                      list_sum(list_transform(range(1, len(t.interest) + 1),
                          lambda i: (t.interest[i] - c.center[i]) * (t.interest[i] - c.center[i]))),
                      c.cluster) AS rn
           FROM {test_set} t, kmeans_centers c) WHERE rn = 1),
pred AS (SELECT n.userid, n.history, n.holdout, n.prediction, l.cluster_path
         FROM near n JOIN lines l ON n.prediction = l.prediction)"""


def predict_cluster_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test user's nearest saved cluster and that cluster's saved path."""
    return _predicted(spark, tables_dir).select("userid", "prediction", "cluster_path")


PREDICT_CLUSTER_PATHS_SQL = f"""
WITH {clean_log_sql('pageviews')}, {test_set_sql('s4')}, {predict_sql('tset')}
SELECT userid, prediction, cluster_path FROM pred
"""


def recs_sql(predicted: str) -> str:
    return f"""
SELECT userid, prediction,
       list_filter(holdout, lambda x: list_contains(cluster_path, x)) AS hits,
       list_filter(cluster_path, lambda x, i: len(list_filter(cluster_path[1:i], lambda y: y = x))
                                              > len(list_filter(history, lambda y: y = x))) AS recommended
FROM {predicted}"""


_RECS_CTE = f"""{clean_log_sql('pageviews')}, {test_set_sql('s4')}, {predict_sql('tset')},
recs AS ({recs_sql('pred')})"""


def per_user_recommendations(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """Per test user: recommended pages (cluster path minus history) and the held-out hits."""
    return recommend.recommend(_predicted(spark, tables_dir), distinct)


PER_USER_RECOMMENDATIONS_SQL = f"""
WITH {_RECS_CTE}
SELECT userid, prediction, hits, recommended, len(hits)::INTEGER AS n_hits,
       len(recommended)::INTEGER AS n_recommended
FROM recs
"""


def evaluation(spark: SparkSession, tables_dir: str) -> recommend.Evaluation:
    """Per-user recommendations of the saved model for held-out test users, and their pooled precision."""
    result = work_table(recommend.recommend(_predicted(spark, tables_dir)), "recommendations")
    return recommend.Evaluation(result, recommend.pooled_precision(result))


def evaluate_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled precision alone; see :func:`evaluation` for the per-user table beside it."""
    return evaluation(spark, tables_dir).score


SCORE_WITH_FUNCTIONS = """
SELECT userid, prediction, clickpath_interest_text(clickpath_count(history), 28) AS interest_text, hits, recommended,
       clickpath_count(hits) AS n_hits, clickpath_count(recommended) AS n_recommended
FROM (SELECT userid, prediction, history, clickpath_hits(holdout, cluster_path) AS hits,
             clickpath_recommend(cluster_path, history) AS recommended
      FROM {users})
"""


def score_with_sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test users' interest, hits and recommendations, computed in SQL text with the library's functions."""
    register_sql_functions(spark)
    return spark.sql(SCORE_WITH_FUNCTIONS, users=_predicted(spark, tables_dir))


def pooled_sql(recs: str) -> str:
    return f"""
SELECT coalesce(sum(len(hits)), 0)::BIGINT AS good, coalesce(sum(len(recommended)), 0)::BIGINT AS allurl,
       100.0::DOUBLE * coalesce(sum(len(hits)), 0)::DOUBLE / nullif(coalesce(sum(len(recommended)), 0), 0)::DOUBLE
         AS precision_pct
FROM {recs}"""


EVALUATE_RECOMMENDER_SQL = f"WITH {_RECS_CTE} {pooled_sql('recs')}"


def precision_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled precision per cluster of the test users."""
    return recommend.precision_by_cluster(recommend.recommend(_predicted(spark, tables_dir)))


PRECISION_BY_CLUSTER_SQL = f"""
WITH {_RECS_CTE}
SELECT prediction, count(*)::BIGINT AS users, sum(len(hits))::BIGINT AS good,
       sum(len(recommended))::BIGINT AS allurl,
       100.0::DOUBLE * sum(len(hits))::DOUBLE / nullif(sum(len(recommended)), 0)::DOUBLE AS precision_pct
FROM recs GROUP BY prediction
"""


def evaluate_segment_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled precision with test users drawn from the cleaned export table."""
    return recommend.pooled_precision(recommend.recommend(_predicted(spark, tables_dir, "segment_export")))


EVALUATE_SEGMENT_RECOMMENDER_SQL = f"""
WITH {clean_log_sql('segment_export')}, {test_set_sql('s4')}, {predict_sql('tset')},
recs AS ({recs_sql('pred')})
{pooled_sql('recs')}
"""


def recommend_for_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cleaned visitor: predicted cluster and its pages not yet visited."""
    centers = collect_centers(read_centers(spark, tables_dir))
    return recommend.recommend_for_visitors(
        _cleaned(spark, tables_dir), read_url_ids(spark, tables_dir), centers, read_center_lines(spark, tables_dir)
    )


def visitors_sql(cleaned: str) -> str:
    return f"""
dict AS ({SAVED_DICTIONARY_SQL}),
venc AS ({encode_sql(cleaned, 'dict')}),
vpaths AS (SELECT userid, path, {interest_sql('len(path)', 28)} AS interest FROM ({paths_sql('venc')})
           WHERE len(path) > 0),
lines AS ({center_lines_sql('center_lines')}),
vnear AS (SELECT userid, path, prediction FROM (
            SELECT v.*, c.cluster::INTEGER AS prediction,
                   row_number() OVER (PARTITION BY v.userid ORDER BY
                       list_sum(list_transform(range(1, len(v.interest) + 1),
                           lambda i: (v.interest[i] - c.center[i]) * (v.interest[i] - c.center[i]))),
                       c.cluster) AS rn
            FROM vpaths v, kmeans_centers c) WHERE rn = 1),
visitors AS (SELECT n.userid, n.prediction,
                    list_filter(l.cluster_path, lambda x, i: NOT list_contains(n.path, x)
                                AND NOT list_contains(l.cluster_path[1:i - 1], x)) AS recommended
             FROM vnear n JOIN lines l ON n.prediction = l.prediction)"""


RECOMMEND_FOR_VISITORS_SQL = f"""
WITH {clean_log_sql('pageviews')}, {visitors_sql('s4')}
SELECT userid, prediction, recommended FROM visitors
"""


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely the served recommendations reach: visitors served, share with a
    non-empty list, distinct pages used and mean list length."""
    return recommend.recommendation_coverage(recommend_for_visitors(spark, tables_dir))


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {clean_log_sql('pageviews')}, {visitors_sql('s4')}
SELECT count(*)::BIGINT AS visitors,
       count(*) FILTER (WHERE len(recommended) > 0)::BIGINT AS with_recommendations,
       (count(*) FILTER (WHERE len(recommended) > 0))::DOUBLE / nullif(count(*), 0)::DOUBLE AS share,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(recommended) AS x FROM visitors))::BIGINT AS distinct_pages,
       avg(len(recommended))::DOUBLE AS mean_length
FROM visitors
"""


def next_visit_precision(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per visit: how many of the pages recommended from the user's earlier visits it brings.

    Writes these rows and the precision pooled over all visits under ``out_dir``
    (``visits`` and ``precision``).
    """
    root = out_dir or fresh_dir(spark, "next_visit_precision")
    visits = sessions.visit_numbers(read_views(spark, tables_dir))
    encoded = encode_urls(_cleaned(spark, tables_dir), read_url_ids(spark, tables_dir))
    centers = collect_centers(read_centers(spark, tables_dir))
    scored = recommend.visit_recommendations(encoded, visits, centers, read_center_lines(spark, tables_dir))
    scored.write.mode("overwrite").parquet(f"{root}/visits")
    stored = spark.read.parquet(f"{root}/visits")
    recommend.pooled_precision(stored).write.mode("overwrite").parquet(f"{root}/precision")
    return stored


NEXT_VISIT_PRECISION_SQL = f"""
WITH {clean_log_sql('pageviews')}, {visits_sql('pageviews')},
dict AS ({SAVED_DICTIONARY_SQL}), enc AS ({encode_sql('s4', 'dict')}),
firsts AS (SELECT userid, id, min(visit_no) AS visit_no FROM enc JOIN vn USING (userid, timestamp_format) GROUP BY userid, id),
split AS (SELECT struct_pack(userid := v.userid, visit_no := v.visit_no) AS userid,
                 list(f.id) FILTER (f.visit_no < v.visit_no) AS history,
                 list(f.id) FILTER (f.visit_no = v.visit_no) AS holdout
          FROM (SELECT DISTINCT userid, visit_no FROM firsts) v JOIN firsts f ON f.userid = v.userid
          GROUP BY v.userid, v.visit_no HAVING count(*) FILTER (f.visit_no < v.visit_no) > 0),
tset AS (SELECT *, {interest_sql('len(history)', 28)} AS interest FROM split),
{predict_sql('tset')}, recs AS ({recs_sql('pred')})
SELECT userid.userid AS userid, userid.visit_no AS visit_no, prediction, len(hits)::INTEGER AS n_hits,
       len(recommended)::INTEGER AS n_recommended,
       100.0::DOUBLE * len(hits)::DOUBLE / nullif(len(recommended), 0)::DOUBLE AS precision_pct
FROM recs
"""


def compare_recommenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision for the test users of their cluster's path and of as many of the most viewed pages."""
    cleaned = work_table(_cleaned(spark, tables_dir), "cleaned")
    dictionary = read_url_ids(spark, tables_dir)
    centers = collect_centers(read_centers(spark, tables_dir))
    predicted = recommend.predict_cluster_paths(
        recommend.build_test_set(cleaned, dictionary), centers, read_center_lines(spark, tables_dir)
    )
    others = cleaned.join(recommend.split_test_users(cleaned).where("is_test"), "userid", "left_anti")
    return recommend.compare_with_most_viewed(
        work_table(predicted, "predicted"), recommend.page_viewers(encode_urls(others, dictionary))
    )


COMPARE_RECOMMENDERS_SQL = f"""
WITH {clean_log_sql('pageviews')}, {test_set_sql('s4')}, {predict_sql('tset')},
others AS (SELECT * FROM s4 WHERE userid NOT IN (SELECT userid FROM sp WHERE is_test)),
oenc AS ({encode_sql('others', 'dict')}),
viewers AS (SELECT id, count(DISTINCT userid) AS viewers FROM oenc GROUP BY id),
own AS (SELECT userid, holdout, history, list_filter(list_distinct(cluster_path), lambda x: NOT list_contains(history, x)) AS pages
        FROM pred),
ranked AS (SELECT o.userid, o.holdout, len(o.pages) AS n, v.id,
                  row_number() OVER (PARTITION BY o.userid ORDER BY v.viewers DESC, v.id) AS place
           FROM own o JOIN viewers v ON NOT list_contains(o.history, v.id)),
scores AS (
  SELECT 'cluster_path' AS method, sum(len(list_filter(pages, lambda x: list_contains(holdout, x)))) AS good, sum(len(pages)) AS allurl
  FROM own
  UNION ALL
  SELECT 'most_viewed', count(*) FILTER (list_contains(holdout, id)), count(*) FROM ranked WHERE place <= n)
SELECT method, (SELECT count(*) FROM own)::BIGINT AS users, coalesce(good, 0)::BIGINT AS good, coalesce(allurl, 0)::BIGINT AS allurl,
       100.0::DOUBLE * good::DOUBLE / nullif(allurl, 0)::DOUBLE AS precision_pct
FROM scores
"""
