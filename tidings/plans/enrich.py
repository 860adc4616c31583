"""The enrichment job: three raw feeds in, routed deliveries out.

Every published post version (status exactly ``Published``, category set) at
seq ``s`` is delivered once to each entry of the subscription list whose key
equals its category, as the list stood just before ``s``, enriched with the
subscriber's profile as it stood just before ``s``. Entries without a live
profile are dropped. The output partition is the profile's ``partition`` modulo
``n``, taken non-negative; deliveries whose profile has no partition go to the
quarantine table instead.

``Enrichment`` builds each intermediate DataFrame once, lazily, so reports that
need several of them share one plan per query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import cdc, posts, subscribers, subscriptions, temporal
from tidings.session import materialize, run_key
from tidings.operators.cdc import POST_FIELDS
from tidings.sources.feeds import POST_FEED, SUBSCRIBER_FEED, SUBSCRIPTION_FEED, distinct_seq, feed_path, read_feed

DELIVERY_COLUMNS = ["seq", "id", *POST_FIELDS, "subscriber_id", "subscription_category", "position",
                    "name", "email", "language", "tier", "partition"]
REJECT_COLUMNS = ["feed", "seq", "reason", "key", "value"]
# Part of every stage key: bump it when a stage's content or layout changes, so
# stage tables written by an older version are never read back.
STAGE_FORMAT = "v3"


def routed_partition(raw_partition, n: int):
    """Output partition: the profile's partition modulo ``n``, taken in 0..n-1."""
    return F.pmod(raw_partition, F.lit(int(n))).cast("int")


class Enrichment:
    """Lazily built stages of the enrichment job over three raw feed DataFrames."""

    def __init__(self, post_raw: DataFrame, subscription_raw: DataFrame, subscriber_raw: DataFrame,
                 n: int = 4, bucket_seconds: int = 60, staged: bool = True, input_key: str | None = None,
                 patch_id_from_key: bool = False):
        self.post_raw = post_raw
        self.subscription_raw = subscription_raw
        self.subscriber_raw = subscriber_raw
        self.n = n
        self.bucket_seconds = bucket_seconds
        self.staged = staged
        self.patch_id_from_key = patch_id_from_key
        self.stage_key = None
        if input_key is not None:
            self.stage_key = f"{STAGE_FORMAT}-{input_key}-n{n}-b{bucket_seconds}-k{int(patch_id_from_key)}"

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise a stage that several later steps read (see ``session.materialize``)."""
        return materialize(df, name, self.stage_key) if self.staged else df

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, n: int = 4, bucket_seconds: int = 60,
                    patch_id_from_key: bool = False) -> "Enrichment":
        """The job over a folder holding the three feed tables. Its stage tables are
        keyed by the Spark application and a fingerprint of the input files, so
        later jobs of the same application over the same, unchanged tables reuse
        them (a scheduled run of the job and its reports); other applications
        never read them."""
        paths = [feed_path(tables_dir, f) for f in (POST_FEED, SUBSCRIPTION_FEED, SUBSCRIBER_FEED)]
        return cls(read_feed(spark, tables_dir, POST_FEED), read_feed(spark, tables_dir, SUBSCRIPTION_FEED),
                   read_feed(spark, tables_dir, SUBSCRIBER_FEED), n=n, bucket_seconds=bucket_seconds,
                   input_key=run_key(spark, paths), patch_id_from_key=patch_id_from_key)

    # -- posts ---------------------------------------------------------------
    @cached_property
    def post_decoded(self) -> DataFrame:
        """Every raw post row decoded, replayed copies included (they decode alike).

        Decoding needs no shuffle; each consumer drops copies from its own, much
        narrower output instead of shuffling the raw values first.
        """
        return cdc.decode_posts(self.post_raw, self.patch_id_from_key)

    @cached_property
    def decoded_slim(self) -> DataFrame:
        """The raw post feed decoded once (replayed copies included), raw bytes kept
        only on rejected rows; typed changes and rejects both read it."""
        return self._stage(cdc.slim(self.post_decoded), "post_decoded")

    @cached_property
    def typed_changes(self) -> DataFrame:
        """Typed changes decoded straight from the raw feed (replayed copies included)."""
        return cdc.typed_changes(self.decoded_slim)

    @cached_property
    def changes(self) -> DataFrame:
        """Typed changes, one per distinct seq."""
        return self.typed_changes.dropDuplicates(["seq"])

    @cached_property
    def versions(self) -> DataFrame:
        """Post versions with the arrival time of their change (``ts``).

        The raw feed is decoded once, without a shuffle; replayed copies are
        dropped inside the scan's own (id, time bucket) shuffle, so the raw values
        are never shuffled.
        """
        return self._stage(posts.post_versions(self.typed_changes, bucket_seconds=self.bucket_seconds, keep_ts=True,
                                               dedupe=True), "versions")

    @cached_property
    def published(self) -> DataFrame:
        return posts.published(self.versions)

    @cached_property
    def current_posts(self) -> DataFrame:
        return posts.latest_versions(self.versions)

    # -- subscriptions -------------------------------------------------------
    @cached_property
    def subscription_decoded(self) -> DataFrame:
        """Every raw subscription row decoded, replayed copies included."""
        return subscriptions.decode_subscriptions(self.subscription_raw)

    @cached_property
    def subscription_events(self) -> DataFrame:
        return self._stage(distinct_seq(subscriptions.accepted_events(self.subscription_decoded)),
                           "subscription_events")

    @cached_property
    def intervals(self) -> DataFrame:
        return self._stage(subscriptions.membership_intervals(self.subscription_events, self.bucket_seconds),
                           "intervals")

    @cached_property
    def subscription_rejects(self) -> DataFrame:
        """Subscription rows that cannot be used, with a reason (replayed copies included)."""
        return (self.subscription_decoded.where(F.col("reason").isNotNull())
                .select(F.lit("subscription").alias("feed"), "seq", "reason", "key", "value"))

    # -- subscribers ---------------------------------------------------------
    @cached_property
    def subscriber_decoded(self) -> DataFrame:
        """Every raw subscriber row decoded, replayed copies included."""
        return subscribers.decode_subscribers(self.subscriber_raw)

    @cached_property
    def profile_changes(self) -> DataFrame:
        return self._stage(distinct_seq(subscribers.accepted_changes(self.subscriber_decoded)), "profile_changes")

    @cached_property
    def profiles(self) -> DataFrame:
        return subscribers.subscriber_table(self.profile_changes)

    # -- the joins -----------------------------------------------------------
    @cached_property
    def deliverable_versions(self) -> DataFrame:
        """Published versions that have a category, the only ones that can be delivered."""
        return self.published.where(F.col("category").isNotNull())

    @cached_property
    def fanned_out(self) -> DataFrame:
        """(version, list entry) pairs: seq, ts, sub_key, subscriber_id,
        subscription_category, valid_from, position, id."""
        return self._stage(temporal.fan_out(self.deliverable_versions.select("seq", "ts", "category", "id"),
                                            self.intervals, self.bucket_seconds), "fanned_out")

    @cached_property
    def with_profiles(self) -> DataFrame:
        rows = self.fanned_out.select("seq", "ts", "id", "subscriber_id", "subscription_category", "position")
        return temporal.attach_profiles(rows, self.profile_changes, self.bucket_seconds)

    @cached_property
    def matched(self) -> DataFrame:
        """Fanned-out rows with a live profile: seq, id, subscriber_id, subscription_category,
        position, profile fields (raw partition)."""
        live = self.with_profiles.where(F.col("profile_state").isNotNull() & ~F.col("profile_state.deleted"))
        return live.select("seq", "id", "subscriber_id", "subscription_category", "position",
                           *[F.col(f"profile_state.{f}").alias(f) for f in subscribers.PROFILE_FIELDS])

    @cached_property
    def routed(self) -> DataFrame:
        """Matched rows with ``raw_partition`` and ``out_partition`` (null when unroutable)."""
        return self._stage(self.matched.withColumnRenamed("partition", "raw_partition")
                           .withColumn("out_partition", routed_partition(F.col("raw_partition"), self.n)), "routed")

    @cached_property
    def deliveries(self) -> DataFrame:
        """The job's output rows (``DELIVERY_COLUMNS``, then the version's arrival ``ts``);
        ``partition`` is the routed one."""
        ok = self.routed.where(F.col("out_partition").isNotNull())
        post = self.deliverable_versions.select("seq", "ts", *POST_FIELDS)
        joined = temporal.with_versions(ok, post)
        return joined.select(*[F.col("out_partition").alias("partition") if c == "partition" else F.col(c)
                               for c in DELIVERY_COLUMNS], "ts")

    # -- quarantine ----------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        """Every raw row or derived record the job cannot use, with the feed and a reason."""
        post_rows = cdc.rejected(self.decoded_slim).select(F.lit("post").alias("feed"), "seq", "reason", "key", "value")
        no_category = (self.published.where(F.col("category").isNull())
                       .select(F.lit("post").alias("feed"), "seq", F.lit("null_category").alias("reason"),
                               F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value")))
        prof_rows = (self.subscriber_decoded.where(F.col("reason").isNotNull())
                     .select(F.lit("subscriber").alias("feed"), "seq", "reason", "key", "value"))
        unroutable = (self.routed.where(F.col("out_partition").isNull())
                      .select(F.lit("delivery").alias("feed"), "seq", F.lit("null_partition").alias("reason"),
                              F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value")))
        raw_rows = distinct_seq(post_rows.unionByName(self.subscription_rejects).unionByName(prof_rows), ["feed", "seq"])
        return raw_rows.unionByName(no_category).unionByName(unroutable)
