"""A key holding a third of the rows is spread over several tasks, and results stay whole."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickpath.operators import cleaning, paths
from clickpath.operators.skew import key_parts, salted_semi_join, salted_join
from clickpath.plans.cleaning import path_length_histogram
from clickpath.schema import LOG_SCHEMA

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_user_is_split_and_kept_whole(spark):
    base = dt.datetime(2026, 3, 1)
    # Made-up log: one crawler-like cookie with a third of the rows, many light users.
    rows = [(i, "hot", None, f"/p/{i % 50}.html", base + dt.timedelta(seconds=i), "140100", None, None, base)
            for i in range(3000)]
    rows += [(10_000 + i, f"u{i % 1500}", None, f"/p/{i % 70}.html", base + dt.timedelta(seconds=i), "140100",
              None, None, base) for i in range(6000)]
    log = spark.createDataFrame(rows, LOG_SCHEMA).repartition(8)
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        kept = cleaning.keep_active_users(log, 3)
        tagged = kept.select("userid", F.spark_partition_id().alias("part"))
        parts = tagged.collect()
        plan = tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(parts) == 9000
    assert sum(r.userid == "hot" for r in parts) == 3000
    assert len({r.part for r in parts if r.userid == "hot"}) > 1
    assert "_salt" in plan
    counted = kept.groupBy("userid").count()
    assert counted.where("count <= 3").count() == 0


def test_parts_follow_the_counts_and_the_partitions(spark):
    """Made-up counts: a key gets a part for every average partition that its rows fill."""
    counts = spark.createDataFrame([("hot", 700), ("warm", 150), ("cool", 100), ("cold", 50)], "k string, n bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = {}
        for partitions in (8, 100, 2000):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            found[partitions] = {r["k"]: r["_parts"] for r in key_parts(counts, "k").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {
        8: {"hot": 6, "warm": 2},
        100: {"hot": 70, "warm": 15, "cool": 10, "cold": 5},
        2000: {"hot": 1400, "warm": 300, "cool": 200, "cold": 100},
    }


def test_encoding_keeps_every_row_of_a_hot_page(spark):
    base = dt.datetime(2026, 3, 1)
    # Made-up log: one page takes half of the views.
    rows = [(i, f"u{i % 40}", None, "/hot.html" if i % 2 else f"/p/{i % 30}.html", base + dt.timedelta(seconds=i),
             "140100", None, None, base) for i in range(2000)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    dictionary = paths.url_dictionary(log)
    ids = {r["fullurl"]: r["id"] for r in dictionary.collect()}
    encoded = paths.encode_urls(log, dictionary).select("event_id", "fullurl", "id").collect()
    assert sorted(map(tuple, encoded)) == [(r[0], r[3], ids[r[3]]) for r in rows]


def test_salted_semi_join_equals_plain_semi_join(spark):
    rng = random.Random(3)
    # Made-up keys: key 0 takes about half of the rows.
    rows = spark.createDataFrame(
        [(i, 0 if rng.random() < 0.5 else rng.randint(1, 40)) for i in range(3000)], "rid bigint, k int"
    )
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    keep = counts.where("n > 60").select("k")
    salted = salted_semi_join(rows, keep, "k", counts, ["rid"])
    plain = rows.join(keep, "k", "left_semi").select(*rows.columns)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_jobs_on_views_do_not_read_page_titles(spark, tables_root):
    plan = path_length_histogram(spark, f"{tables_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "fullurl" in plan
    reads = plan.split("Relation")[0]
    assert not any(column in reads for column in ("pagetitle", "useragent", "referrer"))


def test_funnel_spreads_a_page_that_every_user_saw(spark):
    rows = spark.range(4000).selectExpr(
        "string(id) userid", "if(id % 4 = 0, null, '/home.html') fullurl", "1L n"
    )
    views = rows.where("fullurl is not null").groupBy("fullurl").count().withColumnRenamed("count", "n")
    popular = views.selectExpr("fullurl", "true popular")
    found = salted_join(rows.repartition(8), popular, "fullurl", views, ["userid"], "left")
    assert found.count() == 4000 and found.where("popular").count() == 3000
    assert found.columns == ["fullurl", "userid", "n", "popular"]
