"""Approximate reports that stay cheap at any delivery volume, and an audit sample.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) sketches, which
aggregate partially on every task and merge in fixed memory; percentiles use the
Greenwald-Khanna summary of ``percentile_approx``. Heavy categories come from a
map-side combined count, which holds one counter per category seen by a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import utc_day
from tidings.plans.core import audience_lists
from tidings.plans.enrich import DELIVERY_COLUMNS, Enrichment

# Relative standard deviation of the distinct-count sketches; the reports promise
# 5% and 2%, which these settings keep with a wide margin.
REACH_RSD = 0.01
DAILY_RSD = 0.004
PERCENTILE_ACCURACY = 10_000
# Sketches built side by side for one day or category.
SKETCHES_PER_GROUP = 8


def _reach(deliveries: DataFrame, group: str, rsd: float) -> DataFrame:
    """Estimated distinct subscribers per value of ``group``.

    A sketch takes up to 100 KB, so rows are first brought together by group and a
    share of the subscribers. Else every task would send a sketch of every group.
    """
    share = F.pmod(F.xxhash64("subscriber_id"), F.lit(SKETCHES_PER_GROUP))
    return (deliveries.select(group, "subscriber_id").repartition(F.col(group), share).groupBy(group)
            .agg(F.approx_count_distinct("subscriber_id", rsd).cast("double").alias("reach_estimate")))


def approx_reach_per_category(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Estimated distinct subscribers reached per post category."""
    d = Enrichment.from_tables(spark, tables_dir, n=n).deliveries
    return _reach(d, "category", REACH_RSD)


def approx_daily_reach(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Estimated distinct subscribers reached per UTC day of the version's arrival."""
    d = Enrichment.from_tables(spark, tables_dir, n=n).deliveries
    return _reach(d.withColumn("day", utc_day(F.col("ts"))), "day", DAILY_RSD)


def approx_audience_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience sizes of published versions: count, p50, p90, p99 and the maximum."""
    lists = audience_lists(Enrichment.from_tables(spark, tables_dir))
    q = F.percentile_approx("audience", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return lists.agg(F.count(F.lit(1)).alias("versions"), q.alias("q"),
                     F.max("audience").alias("max_audience")).select(
        "versions", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"), F.col("max_audience").cast("int").alias("max_audience"))


def approx_top_categories(spark: SparkSession, tables_dir: str, n: int = 4, share: float = 0.0075) -> DataFrame:
    """Categories taking at least ``share`` of all deliveries, with their counts.

    Counts are combined map-side, so the shuffle carries one row per category per
    task; the reported count is exact, which is within any over-estimate bound.
    """
    d = Enrichment.from_tables(spark, tables_dir, n=n).deliveries
    per = d.groupBy("category").agg(F.count(F.lit(1)).alias("deliveries_estimate"))
    # The total is one number: fetch it with a small aggregate and filter by it.
    total = per.agg(F.sum("deliveries_estimate")).first()[0] or 0
    return per.where(F.col("deliveries_estimate") >= F.lit(float(total) * share)).select(
        "category", "deliveries_estimate")


def sample_fraction(key_cols: list, f: float, seed: int) -> F.Column:
    """True for a pseudo-random fraction ``f`` of rows, decided by a hash of the
    row's key columns and the seed, so the same rows are kept on every run and
    cluster layout."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(float(f))


def delivery_audit_sample(spark: SparkSession, tables_dir: str, f: float = 0.01, seed: int = 17,
                          n: int = 4) -> DataFrame:
    """Each delivery kept independently with probability ``f``, reproducibly."""
    d = Enrichment.from_tables(spark, tables_dir, n=n).deliveries
    return d.where(sample_fraction(["seq", "subscriber_id", "subscription_category"], f, seed)).select(
        *DELIVERY_COLUMNS)
