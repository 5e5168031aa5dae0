"""Cluster jobs against the saved path model: assignment, sizes, cost and cluster paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import cleaning, clustering, paths
from clickpath.plans.cleaning import clean_log_sql
from clickpath.plans.paths import features_sql
from clickpath.runtime import fresh_dir
from clickpath.sources.artifacts import write_center_lines as write_lines
from clickpath.sources.tables import collect_centers, read_center_lines, read_centers, read_views


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurized users of the cleaned log (28 views, width 28)."""
    return paths.featurize(cleaning.clean_clicks(read_views(spark, tables_dir)), 28, 28)[1]


def _assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    centers = collect_centers(read_centers(spark, tables_dir))
    return clustering.assign_clusters(_features(spark, tables_dir), centers)


def assign_sql(features: str) -> str:
    """Nearest saved centroid per user of ``features``; ties to the lower cluster."""
    return f"""
SELECT userid, path, prediction, distance FROM (
  SELECT f.userid, f.path, c.cluster::INTEGER AS prediction,
         list_sum(list_transform(range(1, len(f.interest) + 1),
                  lambda i: (f.interest[i] - c.center[i]) * (f.interest[i] - c.center[i])))::DOUBLE AS distance,
         row_number() OVER (PARTITION BY f.userid ORDER BY
              list_sum(list_transform(range(1, len(f.interest) + 1),
                  lambda i: (f.interest[i] - c.center[i]) * (f.interest[i] - c.center[i]))), c.cluster) AS rn
  FROM {features} f, kmeans_centers c) WHERE rn = 1"""


_ASSIGNED_CTE = f"{clean_log_sql('pageviews')}, {features_sql('s4', 28, 28)}, asg AS ({assign_sql('feats')})"


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each featurized user's nearest saved centroid and squared distance."""
    return _assigned(spark, tables_dir).select("userid", "prediction", "distance")


ASSIGN_CLUSTERS_SQL = f"WITH {_ASSIGNED_CTE} SELECT userid, prediction, distance FROM asg"


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurized users per saved cluster, 0 for empty clusters."""
    return clustering.cluster_sizes(_assigned(spark, tables_dir), read_centers(spark, tables_dir))


CLUSTER_SIZES_SQL = f"""
WITH {_ASSIGNED_CTE}
SELECT c.cluster::INTEGER AS prediction, count(a.userid)::BIGINT AS users
FROM kmeans_centers c LEFT JOIN asg a ON a.prediction = c.cluster GROUP BY c.cluster
"""


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of featurized users and their summed squared distance to the saved centroids."""
    return clustering.kmeans_cost(_assigned(spark, tables_dir))


KMEANS_COST_SQL = f"""
WITH {_ASSIGNED_CTE}
SELECT count(*)::BIGINT AS users, coalesce(sum(distance), 0.0)::DOUBLE AS cost FROM asg
"""


def position_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per (cluster, path position, page)."""
    return clustering.position_page_counts(_assigned(spark, tables_dir))


_COUNTS_CTE = f"""{_ASSIGNED_CTE},
ex AS (SELECT prediction, (pos - 1)::INTEGER AS pos, path[pos] AS id
       FROM (SELECT prediction, path, unnest(range(1, len(path) + 1)) AS pos FROM asg)),
cnt AS (SELECT prediction, pos, id, count(*)::BIGINT AS users FROM ex GROUP BY prediction, pos, id),
modal AS (SELECT prediction, pos, id, users FROM (
            SELECT *, row_number() OVER (PARTITION BY prediction, pos ORDER BY users DESC, id ASC) AS rn FROM cnt)
          WHERE rn = 1),
routes AS (SELECT prediction, list(id ORDER BY pos) AS cluster_path FROM modal GROUP BY prediction)"""

POSITION_PAGE_COUNTS_SQL = f"WITH {_COUNTS_CTE} SELECT prediction, pos, id, users FROM cnt"


def position_modal_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent page at each position of each cluster's paths."""
    return clustering.position_modal_page(clustering.position_page_counts(_assigned(spark, tables_dir)))


POSITION_MODAL_PAGE_SQL = f"WITH {_COUNTS_CTE} SELECT prediction, pos, id, users FROM modal"


def cluster_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster's representative path of modal pages."""
    return clustering.routes_of(_assigned(spark, tables_dir))


CLUSTER_ROUTES_SQL = f"WITH {_COUNTS_CTE} SELECT prediction, cluster_path FROM routes"


def write_center_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster paths written as text lines '(C.0,id,...)', replacing earlier files; returns the lines."""
    path = f"{out_dir or fresh_dir(spark, 'write_center_lines')}/center_lines"
    write_lines(clustering.center_lines(clustering.routes_of(_assigned(spark, tables_dir))), path)
    return spark.read.text(path)


WRITE_CENTER_LINES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT '(' || prediction::VARCHAR || '.0' || coalesce(array_to_string(list_transform(cluster_path,
       lambda x: ',' || x::VARCHAR), ''), '') || ')' AS value
FROM routes
"""


def parse_center_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved cluster-path lines parsed into cluster numbers and page-id paths."""
    return read_center_lines(spark, tables_dir)


def center_lines_sql(table: str) -> str:
    return f"""
SELECT string_split(trim(value, '()'), ',')[1]::DOUBLE::INTEGER AS prediction,
       list_transform(list_filter(string_split(trim(value, '()'), ',')[2:], lambda t: len(trim(t)) > 0),
                      lambda t: trim(t)::BIGINT) AS cluster_path
FROM {table}"""


PARSE_CENTER_LINES_SQL = center_lines_sql("center_lines")


def cluster_section_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each site section in the featurized views of each saved cluster's members."""
    kept = paths.kept_views(cleaning.clean_clicks(read_views(spark, tables_dir)), 28)
    centers = collect_centers(read_centers(spark, tables_dir))
    assigned = clustering.assign_clusters(paths.featurize_kept(kept, 28)[1], centers)
    return clustering.cluster_section_mix(kept, assigned)


CLUSTER_SECTION_MIX_SQL = f"""
WITH {_ASSIGNED_CTE},
mix AS (SELECT a.prediction, regexp_extract(k.fullurl, '^[^/]*/[^/]*/[^/]*/([^/?#]*)', 1) AS section,
               count(*)::BIGINT AS views
        FROM kept k JOIN asg a ON k.userid = a.userid GROUP BY 1, 2)
SELECT prediction, section, views,
       views::DOUBLE / (sum(views) OVER (PARTITION BY prediction))::DOUBLE AS share
FROM mix
"""
