"""Writing deliveries out, and cleaning up after an at-least-once writer.

Output records have the form of a message topic: the key is the subscriber
id, the value a JSON object, and records are laid out in one folder per output
partition. Every record carries a ``deliveryId`` derived from what identifies a
delivery (version seq, subscriber id, subscription category), so a replayed
write can be removed downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.operators import temporal
from tidings.plans.enrich import REJECT_COLUMNS, Enrichment
from tidings.session import fresh_dir, materialize

# Files that a task writes side by side; past the limit Spark sorts the task's other rows first.
OPEN_FILES, MOST_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 64
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("out_partition", T.IntegerType()),
])


def delivery_id(seq: Column, subscriber_id: Column, subscription_category: Column) -> Column:
    """A stable text id of a delivery: the same on every run for the same triple."""
    return F.sha2(F.to_json(F.struct(seq.alias("s"), subscriber_id.alias("u"), subscription_category.alias("c"))), 256)


def to_records(routed: DataFrame) -> DataFrame:
    """Enriched rows (with ``raw_partition`` and ``out_partition``) as keyed JSON records.

    Null fields are written as JSON null rather than left out.
    """
    value = F.to_json(F.struct(
        F.col("id"), F.col("title"), F.col("text"), F.col("author"), F.col("category"), F.col("status"),
        F.col("subscriber_id").alias("subscriberId"), F.col("subscription_category").alias("subscriptionCategory"),
        F.col("name"), F.col("email"), F.col("language"), F.col("tier"), F.col("raw_partition").alias("partition"),
        delivery_id(F.col("seq"), F.col("subscriber_id"), F.col("subscription_category")).alias("deliveryId"),
        F.col("seq")), {"ignoreNullFields": "false"})
    return routed.select(F.col("subscriber_id").alias("key"), value.alias("value"),
                         F.col("out_partition").cast("int").alias("out_partition"))


def routed_deliveries(job: Enrichment) -> DataFrame:
    """Deliveries with both the profile's raw partition and the routed one."""
    post = job.deliverable_versions.select("seq", "title", "text", "author", "category", "status")
    return temporal.with_versions(job.routed.where(F.col("out_partition").isNotNull()), post)


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records as JSON lines, one folder per output partition.

    Records repeat whole texts, so they are neither shuffled nor sorted by partition:
    each task keeps a file open for every output partition it meets. The number of
    writers grows with the data and not only with the number of partitions.
    """
    conf = records.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        records.write.mode(mode).partitionBy("out_partition").option("compression", "gzip").json(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).json(path).select("key", "value", "out_partition")


def write_outputs(job: Enrichment, path: str) -> DataFrame:
    """Write the job's keyed records to ``path``/deliveries and all rejects to ``path``/quarantine.

    Returns the deliveries (as ``routed_deliveries``), which are joined with their posts once and stored.
    """
    sent = materialize(routed_deliveries(job), "deliveries")
    write_records(to_records(sent), f"{path}/deliveries")
    job.rejects.select(*REJECT_COLUMNS).write.parquet(f"{path}/quarantine")
    return sent


def enriched_json_sink(spark: SparkSession, tables_dir: str, n: int = 4, path: str | None = None) -> DataFrame:
    """Run the job, write its deliveries as keyed JSON per output partition, and
    return what was written."""
    path = path or fresh_dir(spark, "deliveries")
    write_records(to_records(routed_deliveries(Enrichment.from_tables(spark, tables_dir, n=n))), path)
    return read_records(spark, path)


def dedup_records(records: DataFrame) -> DataFrame:
    """One record per ``deliveryId``; copies of a record are identical, so any is kept.

    Records are brought together by post version and output partition, which copies
    share. A version's records then travel side by side and its text compresses to one.
    """
    ids = F.from_json("value", "deliveryId string, seq bigint")
    place = F.when(F.col("__ids.deliveryId").isNotNull(), F.struct("__ids.seq", "out_partition"))
    placed = records.withColumn("__ids", ids).select(
        "key", "value", "out_partition", F.col("__ids.deliveryId").alias("__did"), place.alias("__place"))
    return placed.repartition("__place").dropDuplicates(["__place", "__did"]).select("key", "value", "out_partition")
