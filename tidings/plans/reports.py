"""Reports over deliveries, post versions and subscription lists.

All of them are grouped aggregates over the job's stages; distinct counts are
exact unless the name says otherwise. Top-k reports rank after aggregating, so
only k rows ever reach a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.time import utc_day, utc_hour
from tidings.operators import posts as post_ops
from tidings.operators import scan
from tidings.operators.subscriptions import active_subscriptions
from tidings.plans.enrich import Enrichment, routed_partition


def _job(spark: SparkSession, tables_dir: str, n: int = 4) -> Enrichment:
    return Enrichment.from_tables(spark, tables_dir, n=n)


def _count() -> F.Column:
    return F.count(F.lit(1))


def _ranked(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` (a global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def deliveries_per_partition(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Load per output partition: deliveries, distinct subscribers, distinct posts."""
    d = _job(spark, tables_dir, n).deliveries
    return d.groupBy("partition").agg(_count().alias("deliveries"),
                                      F.count_distinct("subscriber_id").alias("subscribers"),
                                      F.count_distinct("id").alias("posts"))


def deliveries_per_subscriber(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Per subscriber: deliveries, distinct posts, first and last delivery seq."""
    d = _job(spark, tables_dir, n).deliveries
    return d.groupBy("subscriber_id").agg(_count().alias("deliveries"), F.count_distinct("id").alias("posts"),
                                          F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def deliveries_per_category_daily(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Per UTC day of the version's arrival and post category: versions, deliveries, reach."""
    d = _job(spark, tables_dir, n).deliveries
    return (d.groupBy(utc_day(F.col("ts")).alias("day"), "category")
            .agg(F.count_distinct("seq").alias("versions"), _count().alias("deliveries"),
                 F.count_distinct("subscriber_id").alias("reach")))


def top_posts_by_reach(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 4) -> DataFrame:
    """The k posts that reached the most distinct subscribers.

    Deliveries come out of the profile join by subscriber, so a post's subscribers are
    told apart right there, and only sums per post are brought together.
    """
    sent = _job(spark, tables_dir, n).matched.where(F.col("partition").isNotNull())
    per = (sent.groupBy("subscriber_id", "id").agg(_count().alias("deliveries"))
           .groupBy("id").agg(_count().alias("reach"), F.sum("deliveries").alias("deliveries")))
    ranked = _ranked(per, k, [F.col("reach").desc(), F.col("deliveries").desc(), F.col("id").asc()])
    return ranked.select("rank", "id", "reach", "deliveries")


def top_categories_by_subscribers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k subscription keys with the largest live lists at the end of the feed."""
    lists = active_subscriptions(_job(spark, tables_dir).intervals)
    per = lists.groupBy("sub_key").agg(_count().alias("members"),
                                       F.count_distinct("subscriber_id").alias("subscribers"))
    ranked = _ranked(per, k, [F.col("members").desc(), F.col("sub_key").asc()])
    return ranked.select("rank", "sub_key", "members", "subscribers")


def hourly_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of arrival: versions, published versions, distinct posts."""
    v = _job(spark, tables_dir).versions
    return (v.groupBy(utc_hour(F.col("ts")).alias("hour"))
            .agg(_count().alias("versions"),
                 F.count_if(F.col("status") == F.lit(post_ops.PUBLISHED)).alias("published"),
                 F.count_distinct("id").alias("posts")))


def publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from a post's first recorded change to its first published version."""
    v = _job(spark, tables_dir).versions
    is_pub = F.col("status") == F.lit(post_ops.PUBLISHED)
    per = v.groupBy("id").agg(F.min(F.struct("seq", "ts")).alias("first"),
                              F.min(F.when(is_pub, F.struct("seq", "ts"))).alias("pub"))
    return (per.where(F.col("pub").isNotNull())
            .select("id", F.col("first.seq").alias("first_seq"), F.col("pub.seq").alias("first_published_seq"),
                    ((F.unix_micros("pub.ts") - F.unix_micros("first.ts")) / F.lit(1e6)).cast("double")
                    .alias("latency_seconds")))


def subscription_churn_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, from the first to the last day with subscription events: joins,
    leaves and the number of list entries after the day's last event."""
    job = _job(spark, tables_dir)
    iv = job.intervals
    moves = (iv.select(utc_day(F.col("valid_from_ts")).alias("day"), F.lit(1).alias("j"), F.lit(0).alias("l"))
             .unionByName(iv.where(F.col("valid_to").isNotNull())
                          .select(utc_day(F.col("valid_to_ts")).alias("day"), F.lit(0).alias("j"), F.lit(1).alias("l"))))
    per_day = moves.groupBy("day").agg(F.sum("j").alias("joins"), F.sum("l").alias("leaves"))
    span = job.subscription_events.agg(F.min(utc_day(F.col("ts"))).alias("lo"), F.max(utc_day(F.col("ts"))).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # Days are few (one row per calendar day), so one ordered window over them is cheap.
    out = days.join(per_day, "day", "left").select(
        "day", F.coalesce("joins", F.lit(0)).cast("long").alias("joins"),
        F.coalesce("leaves", F.lit(0)).cast("long").alias("leaves"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("live_end", F.sum(F.col("joins") - F.col("leaves")).over(w).cast("long"))


def subscription_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription key: closed and open intervals, mean and max closed duration."""
    iv = _job(spark, tables_dir).intervals
    dur = (F.unix_micros("valid_to_ts") - F.unix_micros("valid_from_ts")) / F.lit(1e6)
    closed = F.col("valid_to").isNotNull()
    return iv.groupBy("sub_key").agg(
        F.count_if(closed).alias("closed"), F.count_if(~closed).alias("open"),
        F.avg(F.when(closed, dur)).cast("double").alias("mean_seconds"),
        F.max(F.when(closed, dur)).cast("double").alias("max_seconds"))


def author_activity(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Per merged author (null is its own row): posts, versions, published, deliveries."""
    job = _job(spark, tables_dir, n)
    v = job.versions.select("author", "id", F.lit(1).alias("ver"),
                            (F.col("status") == F.lit(post_ops.PUBLISHED)).cast("int").alias("pub"),
                            F.lit(0).alias("dlv"))
    d = job.deliveries.select("author", F.lit(None).cast("string").alias("id"), F.lit(0).alias("ver"),
                              F.lit(0).alias("pub"), F.lit(1).alias("dlv"))
    return (v.unionByName(d).groupBy("author")
            .agg(F.count_distinct("id").alias("posts"), F.sum("ver").cast("long").alias("versions"),
                 F.sum("pub").cast("long").alias("published"), F.sum("dlv").cast("long").alias("deliveries"))
            .where(F.col("versions") > 0))


def partition_balance(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Live profiles and their list entries per routed partition (null is its own row)."""
    job = _job(spark, tables_dir, n)
    prof = job.profiles.select("subscriber_id", routed_partition(F.col("partition"), n).alias("out_partition"))
    lists = active_subscriptions(job.intervals).select("subscriber_id")
    entries = lists.join(prof, "subscriber_id").select("out_partition", F.lit(0).alias("p"), F.lit(1).alias("e"))
    both = prof.select("out_partition", F.lit(1).alias("p"), F.lit(0).alias("e")).unionByName(entries)
    return both.groupBy("out_partition").agg(F.sum("p").cast("long").alias("subscribers"),
                                             F.sum("e").cast("long").alias("subscriptions"))


def repeat_deliveries(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """(post, subscriber) pairs delivered more than once."""
    d = _job(spark, tables_dir, n).deliveries
    # Deliveries lie together by version, so these are counted where they lie.
    return (d.groupBy("id", "subscriber_id", "seq").agg(_count().alias("copies"))
            .groupBy("id", "subscriber_id")
            .agg(F.sum("copies").alias("deliveries"), _count().alias("versions"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("deliveries") >= 2))


def unpublished_after_delivery(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Delivered posts whose current status is no longer exactly ``Published``."""
    job = _job(spark, tables_dir, n)
    per = job.deliveries.groupBy("id").agg(_count().alias("deliveries"), F.max("seq").alias("last_delivery_seq"))
    cur = job.current_posts.select("id", F.col("status").alias("final_status"))
    return (per.join(cur, "id")
            .where(~F.col("final_status").eqNullSafe(F.lit(post_ops.PUBLISHED)))
            .select("id", "final_status", "deliveries", "last_delivery_seq"))


def category_cooccurrence(spark: SparkSession, tables_dir: str, m: int = 2) -> DataFrame:
    """Pairs of subscription keys held together by at least ``m`` live subscribers.

    A self-join of the live entries on subscriber id: the work is the number of
    key pairs per subscriber, which is what the report counts. Adaptive execution
    splits a subscriber with an outsized list across tasks.
    """
    keys = active_subscriptions(_job(spark, tables_dir).intervals).select("subscriber_id", "sub_key").distinct()
    a = keys.withColumnRenamed("sub_key", "key_a")
    b = keys.withColumnRenamed("sub_key", "key_b")
    pairs = a.join(b, "subscriber_id").where(F.col("key_a") < F.col("key_b"))
    return (pairs.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= F.lit(m)))


def deliveries_rollup(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Deliveries and distinct subscribers by partition, tier and language, with
    subtotals per (partition, tier), per partition, and a grand total."""
    d = _job(spark, tables_dir, n).deliveries
    g = (d.rollup("partition", "tier", "language")
         .agg(_count().alias("deliveries"), F.count_distinct("subscriber_id").alias("subscribers"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2)
             .otherwise(3).cast("int"))
    return g.select(level.alias("level"), "partition", "tier", "language", "deliveries", "subscribers")


def edit_sessions(spark: SparkSession, tables_dir: str, g: int = 1800) -> DataFrame:
    """Each post's changes grouped into sessions split by gaps longer than ``g`` seconds."""
    job = _job(spark, tables_dir)
    v = job.versions.withColumn("__bucket", scan.time_bucket(F.col("ts"), job.bucket_seconds))
    v = scan.carry_forward(v, ["id"], ["seq"], "__bucket", fills={"__prev_ts": F.col("ts")}, inclusive=False)
    gap = F.unix_micros("ts") - F.unix_micros("__prev_ts")
    v = v.withColumn("__start", (F.col("__prev_ts").isNull() | (gap > F.lit(int(g) * 1_000_000))).cast("int"))
    v = scan.carry_forward(v, ["id"], ["seq"], "__bucket", sums={"__session": F.col("__start")})
    return (v.groupBy("id", "__session")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 _count().alias("changes"),
                 F.max(F.col("status").eqNullSafe(F.lit(post_ops.PUBLISHED))).alias("published"))
            .select("id", "session_start", "session_end", "changes", "published"))


def pending_audience(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Unpublished posts with a category: who would receive them if published now."""
    job = _job(spark, tables_dir, n)
    cur = job.current_posts.where(~F.col("status").eqNullSafe(F.lit(post_ops.PUBLISHED))
                                  & F.col("category").isNotNull())
    lists = active_subscriptions(job.intervals).select("sub_key", "subscriber_id")
    reach = (lists.join(job.profiles.select("subscriber_id", "partition"), "subscriber_id")
             .groupBy("sub_key").agg(_count().alias("audience"),
                                     F.count_if(F.col("partition").isNotNull()).alias("routable")))
    return (cur.join(reach, cur["category"] == reach["sub_key"], "left")
            .select("id", "category", "status", F.coalesce("audience", F.lit(0)).cast("long").alias("audience"),
                    F.coalesce("routable", F.lit(0)).cast("long").alias("routable")))
