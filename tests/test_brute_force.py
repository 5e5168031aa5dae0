"""Column functions and sessionization against plain-Python versions on random made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickpath.functions.columns import distinct_difference, members_of, multiset_difference
from clickpath.operators.sessions import visit_numbers
from clickpath.sources import jdbc


def py_multiset_difference(a, b):
    out, seen = [], {}
    for x in a:
        seen[x] = seen.get(x, 0) + 1
        if seen[x] > b.count(x):
            out.append(x)
    return out


def py_distinct_difference(a, b):
    out = []
    for x in a:
        if x not in b and x not in out:
            out.append(x)
    return out


def test_list_functions_match_python(spark):
    rng = random.Random(7)
    cases = [
        ([rng.randint(0, 5) for _ in range(rng.randint(0, 12))], [rng.randint(0, 5) for _ in range(rng.randint(0, 6))])
        for _ in range(300)
    ]
    df = spark.createDataFrame(cases, "a array<bigint>, b array<bigint>")
    got = df.select(
        "a",
        "b",
        multiset_difference(F.col("a"), F.col("b")).alias("m"),
        distinct_difference(F.col("a"), F.col("b")).alias("d"),
        members_of(F.col("a"), F.col("b")).alias("k"),
    ).collect()
    for r in got:
        a, b = list(r.a), list(r.b)
        assert list(r.m) == py_multiset_difference(a, b)
        assert list(r.d) == py_distinct_difference(a, b)
        assert list(r.k) == [x for x in a if x in b]


def py_visits(times, gap):
    out, visit, prev = {}, 0, None
    for t in sorted(set(times)):
        if prev is None or (t - prev).total_seconds() > gap:
            visit += 1
        out[t] = visit
        prev = t
    return out


@pytest.mark.parametrize("bucket_seconds", [600, 3600])
def test_visits_match_python_across_bucket_edges(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    base = dt.datetime(2026, 3, 1, 23, 50)
    rows = []
    for u in range(12):
        t = base + dt.timedelta(seconds=rng.randint(0, 600))
        for _ in range(rng.randint(1, 40)):
            rows.append((f"u{u}", t))
            step = rng.choice([0, 1, 59, 600, 1799, 1800, 1801, 3600, 7200])
            t = t + dt.timedelta(seconds=step)
    df = spark.createDataFrame(rows, "userid string, timestamp_format timestamp_ntz")
    got = {(r.userid, r.timestamp_format): r.visit_no for r in visit_numbers(df, 1800, bucket_seconds).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        for t, v in py_visits([r[1] for r in rows if r[0] == u], 1800).items():
            want[(u, t)] = v
    assert got == want


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.scan_jdbc(spark, "jdbc:none://nowhere", "t", num_partitions=4)
