"""Core jobs over a folder of raw feed tables.

Each function takes a SparkSession and the folder holding ``post_feed``,
``subscription_feed`` and ``subscriber_feed`` (Parquet, one table each) and
returns a DataFrame with fixed column names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import cdc, posts, subscribers, subscriptions, temporal
from tidings.operators.cdc import POST_FIELDS
from tidings.plans import sinks
from tidings.plans.enrich import DELIVERY_COLUMNS, REJECT_COLUMNS, Enrichment
from tidings.session import fresh_dir
from tidings.sources.feeds import POST_FEED, distinct_seq, scan_feed


def post_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw post feed with its fixed schema, one row per distinct seq."""
    return scan_feed(spark, tables_dir, POST_FEED)


def cdc_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed change row per accepted post event: seq, ts, kind, id and five fields."""
    return Enrichment.from_tables(spark, tables_dir).changes


def cdc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post events that cannot become a typed change: seq, reason, key, value."""
    return distinct_seq(cdc.rejected(Enrichment.from_tables(spark, tables_dir).decoded_slim))


def cdc_key_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids recovered from key-shaped events: seq, id."""
    return distinct_seq(cdc.key_ids(Enrichment.from_tables(spark, tables_dir).post_decoded))


def cdc_full_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of full-document events: seq, id and five fields."""
    return distinct_seq(cdc.full_images(Enrichment.from_tables(spark, tables_dir).post_decoded))


def cdc_set_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse typed rows of ``$set`` patches: seq, id and five fields (null = unchanged)."""
    return distinct_seq(cdc.set_patches(Enrichment.from_tables(spark, tables_dir).post_decoded))


def subscription_scan(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Accepted subscription events: seq, ts, sub_key, subscriber_id, category, status.

    The others are written with their reason to ``quarantine`` (default: a new
    folder below the work folder).
    """
    job = Enrichment.from_tables(spark, tables_dir)
    distinct_seq(job.subscription_rejects).write.parquet(quarantine or fresh_dir(spark, "quarantine"))
    return job.subscription_events


def subscriber_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current subscriber profiles, one row per live key."""
    return Enrichment.from_tables(spark, tables_dir).profiles.select(*subscribers.TABLE_COLUMNS)


def subscriber_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile version with the seq range during which it was current."""
    job = Enrichment.from_tables(spark, tables_dir)
    return subscribers.subscriber_history(job.profile_changes, job.bucket_seconds).select(
        "subscriber_id", "valid_from", "valid_to", "ended_by_delete", "name", "email", "language", "tier",
        "partition")


def subscriber_snapshot_as_of(spark: SparkSession, tables_dir: str, t: int | None = None) -> DataFrame:
    """Subscriber profiles as they stood after seq ``t`` (default: the feed's median seq)."""
    job = Enrichment.from_tables(spark, tables_dir)
    t = _default_cut(job.subscriber_raw) if t is None else t
    return subscribers.table_as_of(job.profile_changes, t).select(*subscribers.TABLE_COLUMNS)


def post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged post after every change: seq, id, version and five fields."""
    return Enrichment.from_tables(spark, tables_dir).versions.select(*posts.VERSION_COLUMNS)


def merge_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every post: id, last_seq, versions and five fields."""
    return Enrichment.from_tables(spark, tables_dir).current_posts


def post_snapshot_as_of(spark: SparkSession, tables_dir: str, t: int | None = None) -> DataFrame:
    """``merge_posts`` as of seq ``t`` (default: the feed's median seq)."""
    job = Enrichment.from_tables(spark, tables_dir)
    t = _default_cut(job.post_raw) if t is None else t
    return posts.merge_as_of(job.changes, t)


def published_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose merged status is exactly ``Published``."""
    return Enrichment.from_tables(spark, tables_dir).published.select(*posts.VERSION_COLUMNS)


def membership_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription list membership as (valid_from, valid_to] intervals."""
    return Enrichment.from_tables(spark, tables_dir).intervals.select(
        "sub_key", "subscriber_id", "category", "valid_from", "valid_to")


def active_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered subscription list of every key after all events."""
    return subscriptions.active_subscriptions(Enrichment.from_tables(spark, tables_dir).intervals)


def subscriptions_as_of(spark: SparkSession, tables_dir: str, t: int | None = None) -> DataFrame:
    """The subscription lists as they stood after seq ``t`` (default: the feed's median seq)."""
    job = Enrichment.from_tables(spark, tables_dir)
    t = _default_cut(job.subscription_raw) if t is None else t
    return subscriptions.active_subscriptions(subscriptions.intervals_as_of(job.intervals, t))


def join_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deliverable version with the list its category had then: audience and members.

    Versions whose category was never seen as a subscription key before them give
    no row; a seen key with an empty list gives audience 0 and empty members.
    """
    job = Enrichment.from_tables(spark, tables_dir)
    return audience_lists(job)


def audience_lists(job: Enrichment) -> DataFrame:
    seen = subscriptions.first_seen(job.subscription_events)
    versions = (job.deliverable_versions.join(seen, job.deliverable_versions["category"] == seen["sub_key"])
                .where(F.col("first_seen_seq") < F.col("seq"))
                .select("seq", "id", "category"))
    members = (job.fanned_out.groupBy("seq")
               .agg(F.count(F.lit(1)).alias("audience"),
                    F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "subscriber_id"))),
                                             lambda e: e["subscriber_id"]), " ").alias("members")))
    return (versions.join(members, "seq", "left")
            .select("seq", "id", "category",
                    F.coalesce(F.col("audience"), F.lit(0)).cast("int").alias("audience"),
                    F.coalesce(F.col("members"), F.lit("")).alias("members")))


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per deliverable version and entry of its category's list at that moment."""
    job = Enrichment.from_tables(spark, tables_dir)
    versions = job.deliverable_versions.select("seq", *POST_FIELDS)
    return (temporal.with_versions(job.fanned_out, versions)
            .select("seq", "id", *POST_FIELDS, "subscriber_id", "subscription_category",
                    F.col("position").cast("int").alias("position")))


def join_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fanned-out rows with the subscriber's profile as it stood then (raw partition)."""
    job = Enrichment.from_tables(spark, tables_dir)
    return (job.matched
            .select("seq", "id", "subscriber_id", "subscription_category",
                    F.col("position").cast("int").alias("position"),
                    "name", "email", "language", "tier", "partition"))


def route_partition(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Routed partition of every delivery: raw profile partition and out_partition."""
    job = Enrichment.from_tables(spark, tables_dir, n=n)
    return (job.routed.where(F.col("out_partition").isNotNull())
            .select("seq", "subscriber_id", "subscription_category", "raw_partition", "out_partition"))


def enrich_posts(spark: SparkSession, tables_dir: str, n: int = 4, path: str | None = None) -> DataFrame:
    """The whole batch job: one routed delivery per published version and follower.

    Writes the deliveries as keyed JSON records with delivery ids to
    ``path``/deliveries and everything unusable to ``path``/quarantine (default: a
    new folder below the work folder), and returns the deliveries.
    """
    job = Enrichment.from_tables(spark, tables_dir, n=n)
    sent = sinks.write_outputs(job, path or fresh_dir(spark, "enriched"))
    return sent.withColumnRenamed("out_partition", "partition").select(*DELIVERY_COLUMNS)


def feed_rejects(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Quarantine of every raw row or derived record the job cannot use."""
    return Enrichment.from_tables(spark, tables_dir, n=n).rejects.select(*REJECT_COLUMNS)


def _default_cut(raw: DataFrame) -> int:
    """A seq in the middle of a feed, for as-of views when no point is given."""
    return int(raw.select(F.percentile_approx("seq", 0.5)).first()[0])
