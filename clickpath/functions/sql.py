"""SQL functions for featurizing and scoring from plain Spark SQL.

:func:`register_sql_functions` defines temporary SQL functions whose bodies
are built-in expressions (higher-order array functions included), so a SQL
query using them is optimized and code-generated like any other:

* ``clickpath_interest(n INT, width INT) -> ARRAY<DOUBLE>``: the length-based
  interest vector of a path with ``n`` pages;
* ``clickpath_interest_text(n INT, width INT) -> STRING``: the same as text;
* ``clickpath_hits(holdout, path) -> ARRAY<BIGINT>``: holdout ids on the path,
  each as often as the path has it, in holdout order;
* ``clickpath_recommend(path, history) -> ARRAY<BIGINT>``: path minus history
  as an order-keeping multiset difference;
* ``clickpath_count(list) -> INT``: the number of elements.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "clickpath_interest": """
CREATE OR REPLACE TEMPORARY FUNCTION clickpath_interest(n INT, width INT)
RETURNS ARRAY<DOUBLE>
RETURN transform(sequence(0, width - 1), i -> IF(i < n, CAST(width + 1 - i AS DOUBLE), 0D))
""",
    "clickpath_interest_text": """
CREATE OR REPLACE TEMPORARY FUNCTION clickpath_interest_text(n INT, width INT)
RETURNS STRING
RETURN array_join(transform(sequence(0, width - 1),
                            i -> CAST(IF(i < n, CAST(width + 1 - i AS DOUBLE), 0D) AS STRING)), ',')
""",
    "clickpath_hits": """
CREATE OR REPLACE TEMPORARY FUNCTION clickpath_hits(holdout ARRAY<BIGINT>, path ARRAY<BIGINT>)
RETURNS ARRAY<BIGINT>
RETURN filter(holdout, (x, i) -> size(filter(slice(holdout, 1, i + 1), y -> y = x))
                                 <= size(filter(path, y -> y = x)))
""",
    "clickpath_recommend": """
CREATE OR REPLACE TEMPORARY FUNCTION clickpath_recommend(path ARRAY<BIGINT>, history ARRAY<BIGINT>)
RETURNS ARRAY<BIGINT>
RETURN filter(path, (x, i) -> size(filter(slice(path, 1, i + 1), y -> y = x))
                              > size(filter(history, y -> y = x)))
""",
    "clickpath_count": """
CREATE OR REPLACE TEMPORARY FUNCTION clickpath_count(xs ARRAY<BIGINT>)
RETURNS INT
RETURN size(xs)
""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the temporary SQL functions in ``spark``; returns their names."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)
