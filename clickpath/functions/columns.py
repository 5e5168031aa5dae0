"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions (higher-order array functions
included), so they stay inside whole-stage code generation and never call
back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.schema import LOG_COLUMNS

# View order of the log: view time (NULL first), then the collector id, then
# the receipt time. NULLs sort first in every Spark ascending order.
VIEW_ORDER = ["timestamp_format", "event_id", "received_at"]


def view_order_columns(extra: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULL-first sort columns for the view order."""
    return [F.col(c).asc_nulls_first() for c in [*VIEW_ORDER, *extra]]


def earliest_row(columns: Sequence[str] = LOG_COLUMNS, order: Sequence[str] = VIEW_ORDER) -> Column:
    """Aggregate: the least row by ``order``, then by all other columns.

    Struct comparison in Spark is field by field with NULL lowest, so this is
    the earliest row in view order with a full-row tie-break that makes the
    choice deterministic. Being an ordinary aggregate it combines map-side,
    so a heavy key never gathers all its rows in one task.
    """
    rest = [c for c in columns if c not in order]
    return F.min(F.struct(*[F.col(c) for c in [*order, *rest]]))


def greatest_row(columns: Sequence[str] = LOG_COLUMNS, order: Sequence[str] = ("received_at",)) -> Column:
    """Aggregate: the greatest row by ``order``, then the other columns in table order."""
    rest = [c for c in columns if c not in order]
    return F.max(F.struct(*[F.col(c) for c in [*order, *rest]]))


def unpack_row(struct_col: str, columns: Sequence[str] = LOG_COLUMNS) -> list[Column]:
    """Columns of a row struct made by :func:`earliest_row`, in ``columns`` order."""
    return [F.col(f"{struct_col}.{c}").alias(c) for c in columns]


def in_segment(area: str, keyword: str) -> Column:
    """Filter condition: one visitor area and a URL containing ``keyword`` as literal text.

    ``contains`` is a case-sensitive substring test in which ``%`` and ``_``
    are plain characters; both parts are pushed down to the parquet scan.
    A NULL area or URL makes the condition NULL, so ``where`` drops the row.
    """
    return (F.col("realareacode") == F.lit(area)) & F.col("fullurl").contains(keyword)


def interest_vector(length: Column, width: int) -> Column:
    """Length-based interest: value i is ``width + 1 - i`` for i < length, else 0.

    Earlier positions weigh more. The vector depends only on the path length.
    """
    if width < 1:
        raise ValueError("interest width must be at least 1")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i < length, (F.lit(width + 1) - i).cast("double")).otherwise(F.lit(0.0)),
    )


def join_numbers(values: Column) -> Column:
    """An array of numbers as comma-joined text without spaces."""
    return F.array_join(F.transform(values, lambda x: x.cast("string")), ",")


def split_numbers(text: Column, to_type: str = "bigint") -> Column:
    """Comma-joined numbers back to an array, ignoring empty tokens."""
    return F.transform(
        F.filter(F.split(text, ","), lambda t: F.length(t) > 0),
        lambda t: t.cast(to_type),
    )


def multiset_difference(a: Column, b: Column) -> Column:
    """``a`` minus ``b`` as an order-keeping multiset difference.

    The element at position p of ``a`` is kept when its occurrences in ``a``
    up to and including p exceed its occurrences in ``b``.
    """
    return F.filter(
        a,
        lambda x, i: F.size(F.filter(F.slice(a, 1, i + 1), lambda y: y == x))
        > F.size(F.filter(b, lambda y: y == x)),
    )


def distinct_difference(a: Column, b: Column) -> Column:
    """Distinct elements of ``a`` absent from ``b``, in first-occurrence order."""
    return F.array_except(a, b)


def members_of(a: Column, b: Column) -> Column:
    """Elements of ``a`` present anywhere in ``b``, in ``a``'s order."""
    return F.filter(a, lambda x: F.array_contains(b, x))


def url_section(url: Column) -> Column:
    """The first path segment of a URL: text after the third '/' up to '/', '?', '#' or the end.

    A URL with fewer than three '/' gives ''; NULL stays NULL.
    """
    return F.regexp_extract(url, r"^[^/]*/[^/]*/[^/]*/([^/?#]*)", 1)


def page_of(url: Column) -> Column:
    """The page a URL variant belongs to: no query, anchor or outer spaces, and '.html' in lower case.

    Everything else stays as it is. A page is its own page.
    """
    page = F.trim(F.regexp_extract(url, r"^[^?#]*", 0))
    return F.regexp_replace(page, r"(?i)\.html\z", ".html")


def source_site(referrer: Column) -> Column:
    """The host a referrer names, in lower case; NULL without a '://'."""
    return F.when(F.contains(referrer, F.lit("://")), F.lower(F.regexp_extract(referrer, "://([^/?#]*)", 1)))


def hash_bucket(key: Column, seed: int) -> Column:
    """The first 8 hex digits of md5('seed:key') read as a number (0 to 2^32 - 1)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_user(userid: Column, seed: int, weights: tuple[int, int] = (1, 2)) -> Column:
    """Deterministic split: a user is a test user when bucket mod (a + b) < a."""
    a, b = weights
    if a < 0 or b < 0 or a + b == 0:
        raise ValueError("split weights must be non-negative and not both zero")
    return (hash_bucket(userid, seed) % F.lit(a + b)) < F.lit(a)


def center_line(cluster: Column, path: Column) -> Column:
    """A cluster path as one text line: '(C.0,id,id,...)'."""
    return F.concat(
        F.lit("("),
        cluster.cast("string"),
        F.lit(".0"),
        F.array_join(F.transform(path, lambda x: F.concat(F.lit(","), x.cast("string"))), ""),
        F.lit(")"),
    )


def parse_center_line(value: Column) -> tuple[Column, Column]:
    """(cluster, path) of a line '(C.0,id,...)': the decimal read as a whole number."""
    inner = F.regexp_replace(F.regexp_replace(value, r"^\s*\(", ""), r"\)\s*$", "")
    tokens = F.split(inner, ",")
    cluster = F.element_at(tokens, 1).cast("double").cast("int")
    path = F.transform(
        F.filter(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t: F.length(F.trim(t)) > 0),
        lambda t: F.trim(t).cast("bigint"),
    )
    return cluster, path


def squared_distance(v: Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance of an array column to a fixed vector, summed in index order."""
    lit_center = F.array(*[F.lit(float(x)) for x in center])
    return F.aggregate(
        F.zip_with(v, lit_center, lambda a, c: (a - c) * (a - c)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def nearest_center(v: Column, centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """struct(distance, cluster) of the nearest fixed center; ties go to the lower cluster."""
    if not centers:
        raise ValueError("no centers given")
    candidates = [
        F.struct(squared_distance(v, center).alias("distance"), F.lit(int(cluster)).alias("cluster"))
        for cluster, center in sorted(centers, key=lambda c: c[0])
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)
