"""Readers for the three raw feeds.

Each feed is a dump of a message log as a reader gets it: an arrival position
``seq``, an arrival time ``ts`` and the record's ``key`` and ``value`` bytes.
Replayed segments repeat rows with the same ``seq``; such copies are identical,
so one of them is kept. Records redelivered later under a new ``seq`` are new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

POST_FEED = "post_feed"
SUBSCRIPTION_FEED = "subscription_feed"
SUBSCRIBER_FEED = "subscriber_feed"
FEEDS = (POST_FEED, SUBSCRIPTION_FEED, SUBSCRIBER_FEED)


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw feed with its fixed schema (no inference), copies included."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw(spark, feed_path(tables_dir, name))


def distinct_seq(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per ``seq`` (or per ``keys``). Copies are identical, so which one
    survives does not matter."""
    return df.dropDuplicates(keys or ["seq"])


def scan_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The first step of every job: the raw feed with replayed copies removed."""
    return distinct_seq(read_feed(spark, tables_dir, name)).select("seq", "ts", "key", "value")


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same feed read as a stream, from the earliest file on.

    ``path`` is a folder where the feed's Parquet files land, or a single table
    file (then its folder is watched for files of that name).
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def key_text(col: str = "key"):
    """The record key as UTF-8 text, exactly as sent (no trimming or case folding)."""
    return F.col(col).cast("string")
