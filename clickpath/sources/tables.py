"""Reading the log and the saved artifacts from a folder of parquet tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.functions.columns import parse_center_line
from clickpath.schema import LOG_COLUMNS, LOG_SCHEMA, VIEW_COLUMNS

# The most centroids a model may have for them to be inlined into every task.
MAX_CENTERS = 10_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a parquet table at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared columns and types; returns them in declared order.

    Nothing is coerced or dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"undeclared column {name}" for name in actual if name not in expected.names]
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A page-view log stored as parquet, checked against the nine declared columns."""
    return check_schema(spark.read.parquet(path), LOG_SCHEMA, path)


def check_files(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Fail unless every parquet file below ``path`` has exactly the declared columns and types.

    Spark takes the schema of a folder from one of its files and reads a column
    that another file lacks as NULL. Only the files' footers are read here.
    """
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda file: check_schema(spark.read.parquet(file), expected, file), spark.read.parquet(path).inputFiles()))


def read_pageviews(spark: SparkSession, tables_dir: str, name: str = "pageviews") -> DataFrame:
    """The raw page-view log (or a table of the same shape, such as the export table)."""
    return read_log(spark, table_path(tables_dir, name)).select(*LOG_COLUMNS)


def read_views(spark: SparkSession, tables_dir: str, name: str = "pageviews") -> DataFrame:
    """The log's :data:`VIEW_COLUMNS`, for jobs that do not return whole log rows."""
    return read_pageviews(spark, tables_dir, name).select(*VIEW_COLUMNS)


def saved_dictionary(url_ids: DataFrame) -> DataFrame:
    """A stored URL dictionary as ``fullurl string, id bigint``, one row per URL.

    Ids are stored as decimal text; a URL listed twice (a run appended again)
    keeps its smallest id.
    """
    return (
        url_ids.where(F.col("fullurl").isNotNull() & F.col("id").isNotNull())
        .groupBy("fullurl")
        .agg(F.min(F.col("id").cast("bigint")).alias("id"))
    )


def read_url_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_dictionary(read_table(spark, tables_dir, "url_ids"))


def read_centers(spark: SparkSession, tables_dir: str, name: str = "kmeans_centers") -> DataFrame:
    return read_table(spark, tables_dir, name).select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("center").cast("array<double>").alias("center"),
    )


def collect_centers(centers: DataFrame) -> list[tuple[int, list[float]]]:
    """The centroids of a saved model on the driver, after checking their number."""
    rows = centers.select("cluster", "center").limit(MAX_CENTERS + 1).collect()
    if len(rows) > MAX_CENTERS:
        raise ValueError(f"centroid table has more than {MAX_CENTERS} rows; refusing to inline it")
    out = [(int(r["cluster"]), [float(x) for x in r["center"]]) for r in rows]
    widths = {len(c) for _, c in out}
    if len(widths) > 1:
        raise ValueError(f"centroids have different widths: {sorted(widths)}")
    return sorted(out)


def parse_center_lines(lines: DataFrame) -> DataFrame:
    """Saved cluster-path lines '(C.0,id,...)' to ``prediction int, cluster_path array<bigint>``."""
    cluster, path = parse_center_line(F.col("value"))
    return lines.where(F.col("value").isNotNull()).select(
        cluster.alias("prediction"), path.alias("cluster_path")
    )


def read_center_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_center_lines(read_table(spark, tables_dir, "center_lines"))
