"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb

TABLES = ("pageviews", "segment_export", "url_ids", "kmeans_centers", "center_lines")


def duck(tables_dir: str, tables: Iterable[str] = TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records, columns, digits: int = 6):
    return [tuple(_norm(r[c], digits) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, sorted(rows_of([r.asDict() for r in df.collect()], cols, digits), key=_sort_key)


def duck_rows(con, sql: str, columns, digits: int = 6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return sorted(rows_of(recs, columns, digits), key=_sort_key)


def assert_same(df, con, sql: str, digits: int = 6):
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark  {g}\n duckdb {w}"
