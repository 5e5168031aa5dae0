"""Declared schemas and column names of the page-view log and saved artifacts."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the raw page-view log, in table order.
LOG_COLUMNS = [
    "event_id",
    "userid",
    "pagetitle",
    "fullurl",
    "timestamp_format",
    "realareacode",
    "useragent",
    "referrer",
    "received_at",
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("userid", T.StringType(), True),
        T.StructField("pagetitle", T.StringType(), True),
        T.StructField("fullurl", T.StringType(), True),
        T.StructField("timestamp_format", T.TimestampNTZType(), True),
        T.StructField("realareacode", T.StringType(), True),
        T.StructField("useragent", T.StringType(), True),
        T.StructField("referrer", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# Columns kept by the attribute cut (user, URL, time, plus the tie-breaker).
CLICK_COLUMNS = ["event_id", "userid", "fullurl", "timestamp_format"]

# What cleaning itself reads: user, URL and the columns that order views.
VIEW_COLUMNS = [*CLICK_COLUMNS, "received_at"]

URL_IDS_SCHEMA = T.StructType(
    [
        T.StructField("fullurl", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
    ]
)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("fullurl", T.StringType(), True),
        T.StructField("id", T.LongType(), True),
    ]
)

KMEANS_CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("center", T.ArrayType(T.DoubleType(), True), True),
    ]
)

CENTER_LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

# Defaults of the training and scoring jobs.
PAGE_THRESHOLD = 10  # keep pages with more than this many views
USER_THRESHOLD = 1  # keep users with more than this many cleaned rows
SEGMENT_AREA = "140100"
SEGMENT_KEYWORD = "info/hunyin"
PATH_CAP = 28  # first views kept per user by the segment training job
FULL_LOG_CAP = 200  # first views kept per user by the full-log job
VECTOR_WIDTH = 28  # width of the interest vector
K = 10
SEED = 100
TEST_MIN_ROWS = 10  # test users have more than this many cleaned rows
HISTORY_LENGTH = 10
