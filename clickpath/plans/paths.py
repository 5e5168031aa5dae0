"""Path jobs: URL dictionary, encoding, ordered user paths, interest features, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import cleaning, paths
from clickpath.plans.cleaning import clean_log_sql, first_n_sql
from clickpath.runtime import fresh_dir, work_table
from clickpath.schema import VIEW_COLUMNS
from clickpath.sources.tables import read_pageviews, read_url_ids, read_views
from clickpath.sources.artifacts import save_dictionary, load_dictionary


def url_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for the distinct URLs of the raw log, in binary order."""
    return paths.url_dictionary(read_pageviews(spark, tables_dir))


URL_DICTIONARY_SQL = """
SELECT fullurl, (row_number() OVER (ORDER BY fullurl) - 1)::BIGINT AS id
FROM (SELECT DISTINCT fullurl FROM pageviews WHERE fullurl IS NOT NULL)
"""


def encode_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw views with the saved dictionary's page id; unknown URLs dropped."""
    return paths.encode_urls(read_pageviews(spark, tables_dir), read_url_ids(spark, tables_dir))


SAVED_DICTIONARY_SQL = "SELECT fullurl, min(CAST(id AS BIGINT)) AS id FROM url_ids GROUP BY fullurl"


def encode_sql(source: str, dictionary: str) -> str:
    return f"""
SELECT p.event_id, p.userid, p.pagetitle, p.fullurl, p.timestamp_format, p.realareacode, p.useragent,
       p.referrer, p.received_at, d.id
FROM {source} p JOIN {dictionary} d ON p.fullurl = d.fullurl"""


ENCODE_URLS_SQL = f"WITH dict AS ({SAVED_DICTIONARY_SQL}) {encode_sql('pageviews', 'dict')}"


def paths_sql(encoded: str) -> str:
    """Per non-NULL user of ``encoded``: ids in view order, first occurrence kept."""
    return f"""
SELECT userid,
       list(id ORDER BY t ASC NULLS FIRST, e ASC NULLS FIRST, id ASC) AS path,
       array_to_string(list(id ORDER BY t ASC NULLS FIRST, e ASC NULLS FIRST, id ASC), ',') AS path_text
FROM (SELECT userid, id, timestamp_format AS t, event_id AS e,
             row_number() OVER (PARTITION BY userid, id
                                ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST) AS rn
      FROM {encoded} WHERE userid IS NOT NULL)
WHERE rn = 1 GROUP BY userid"""


def user_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ordered path of saved-dictionary page ids."""
    encoded = paths.encode_urls(read_pageviews(spark, tables_dir), read_url_ids(spark, tables_dir))
    return paths.user_paths(encoded)


USER_PATHS_SQL = f"""
WITH dict AS ({SAVED_DICTIONARY_SQL}), enc AS ({encode_sql('pageviews', 'dict')})
{paths_sql('enc')}
"""


def interest_sql(length: str, width: int) -> str:
    return (
        f"list_transform(range({width}), lambda i: CASE WHEN i < {length} "
        f"THEN ({width + 1} - i)::DOUBLE ELSE 0.0::DOUBLE END)"
    )


def features_sql(cleaned: str, cap: int, width: int) -> str:
    """CTEs ``kept``, ``newdict``, ``fenc``, ``fpaths``, ``feats`` featurizing the cleaned table."""
    return f"""
kept AS ({first_n_sql(cleaned, cap)}),
newdict AS (SELECT fullurl, (row_number() OVER (ORDER BY fullurl) - 1)::BIGINT AS id
            FROM (SELECT DISTINCT fullurl FROM kept WHERE fullurl IS NOT NULL)),
fenc AS (SELECT k.*, d.id FROM kept k JOIN newdict d ON k.fullurl = d.fullurl),
fpaths AS ({paths_sql('fenc')}),
feats AS (SELECT userid, path, {interest_sql('len(path)', width)} AS interest FROM fpaths)"""


def _featurize_job(
    spark: SparkSession, log: DataFrame, cap: int, width: int, out_dir: str | None, name: str
) -> DataFrame:
    dictionary, features = paths.featurize(cleaning.clean_clicks(log.select(*VIEW_COLUMNS)), cap, width)
    root = out_dir or fresh_dir(spark, name)
    save_dictionary(dictionary, f"{root}/url_dictionary")
    features.write.mode("overwrite").parquet(f"{root}/features")
    return spark.read.parquet(f"{root}/features")


def featurize_paths(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned log cut to 28 views per user, new dictionary, paths and width-28 interest.

    Writes the dictionary and the features side by side under ``out_dir``.
    """
    return _featurize_job(spark, read_pageviews(spark, tables_dir), 28, 28, out_dir, "featurize_paths")


FEATURIZE_PATHS_SQL = f"""
WITH {clean_log_sql('pageviews')}, {features_sql('s4', 28, 28)}
SELECT userid, path, interest, array_to_string(list_transform(interest, lambda x: x::VARCHAR), ',') AS interest_text
FROM feats
"""


def featurize_segment_paths(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The export table cleaned, cut to 200 views per user, width-28 interest."""
    log = read_pageviews(spark, tables_dir, "segment_export")
    return _featurize_job(spark, log, 200, 28, out_dir, "featurize_segment_paths")


FEATURIZE_SEGMENT_PATHS_SQL = f"""
WITH {clean_log_sql('segment_export')}, {features_sql('s4', 200, 28)}
SELECT userid, path, interest, array_to_string(list_transform(interest, lambda x: x::VARCHAR), ',') AS interest_text
FROM feats
"""


def save_url_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training run's dictionary (cleaned log, first 28 views per user), saved and read back."""
    kept = cleaning.first_n_clicks(cleaning.clean_clicks(read_views(spark, tables_dir)), 28)
    path = f"{out_dir or fresh_dir(spark, 'save_url_dictionary')}/url_dictionary"
    save_dictionary(paths.url_dictionary(kept), path)
    return load_dictionary(spark, path)


SAVE_URL_DICTIONARY_SQL = f"""
WITH {clean_log_sql('pageviews')}, {features_sql('s4', 28, 28)}
SELECT fullurl, id FROM newdict
"""


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive page pairs over users' cleaned paths."""
    return paths.page_transitions(cleaning.clean_clicks(read_views(spark, tables_dir)))


PAGE_TRANSITIONS_SQL = f"""
WITH {clean_log_sql('pageviews')},
st AS (SELECT userid, fullurl AS from_url,
              lead(fullurl) OVER w AS to_url, lead(1) OVER w AS has_next
       FROM s4
       WINDOW w AS (PARTITION BY userid ORDER BY timestamp_format ASC NULLS FIRST, event_id ASC NULLS FIRST,
                                                 received_at ASC NULLS FIRST, fullurl ASC NULLS FIRST))
SELECT from_url, to_url, count(*)::BIGINT AS transitions, count(DISTINCT userid)::BIGINT AS users
FROM st WHERE has_next IS NOT NULL GROUP BY from_url, to_url
"""


def page_interest_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each cleaned user's weight for every page they saw, earlier pages weighing more.

    Writes the dictionary of the pages and the vectors side by side under ``out_dir``.
    """
    root = out_dir or fresh_dir(spark, "page_interest_vectors")
    cleaned = work_table(cleaning.clean_clicks(read_views(spark, tables_dir)), "cleaned")
    save_dictionary(paths.url_dictionary(cleaned), f"{root}/url_dictionary")
    vectors = paths.page_interest(cleaned, load_dictionary(spark, f"{root}/url_dictionary"))
    vectors.write.mode("overwrite").parquet(f"{root}/vectors")
    return spark.read.parquet(f"{root}/vectors")


PAGE_INTEREST_VECTORS_SQL = f"""
WITH {clean_log_sql('pageviews')},
ids AS (SELECT fullurl, row_number() OVER (ORDER BY fullurl) - 1 AS id FROM (SELECT DISTINCT fullurl FROM s4)),
placed AS (SELECT userid, fullurl, row_number() OVER (
               PARTITION BY userid ORDER BY timestamp_format ASC NULLS FIRST, event_id, fullurl) - 1 AS pos
           FROM s4)
SELECT userid, id::BIGINT AS id, ((SELECT count(*) FROM ids) - pos + 1)::DOUBLE AS interest
FROM placed JOIN ids USING (fullurl)
"""
