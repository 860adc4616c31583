"""Data-quality reports on the raw feeds and what the job does with them.

They explain missing or surprising deliveries: copies and redeliveries, late
rows, hot keys, spellings the exact-match rules ignore, keys that disagree with
their values, subscribers who never get a profile, deleted posts, and document
fields the job does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.json import is_object, parse_object, utf8_text
from tidings.operators import cdc
from tidings.plans.enrich import Enrichment
from tidings.session import materialize
from tidings.sources.feeds import FEEDS, POST_FEED, SUBSCRIBER_FEED, SUBSCRIPTION_FEED, distinct_seq, read_feed

KNOWN_MEMBERS = ("id", "_id", "title", "text", "author", "category", "status")


def _job(spark: SparkSession, tables_dir: str, n: int = 4) -> Enrichment:
    return Enrichment.from_tables(spark, tables_dir, n=n)


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, distinct seq, replayed copies, and redelivered records (same
    key and value bytes as an earlier distinct-seq row)."""
    out = None
    for name in FEEDS:
        raw = read_feed(spark, tables_dir, name)
        counts = raw.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("seq").alias("distinct_seq"))
        repeats = (distinct_seq(raw).where(F.col("value").isNotNull())
                   .groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("redelivered")))
        row = (counts.withColumn("feed", F.lit(name)).join(repeats.withColumn("feed", F.lit(name)), "feed")
               .select("feed", "total_rows", "distinct_seq",
                       (F.col("total_rows") - F.col("distinct_seq")).alias("replayed_copies"), "redelivered"))
        out = row if out is None else out.unionByName(row)
    return out


def _source_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feed, seq, ts and the source time inside each readable value (copies included)."""
    post = read_feed(spark, tables_dir, POST_FEED)
    post_src = post.select(F.lit(POST_FEED).alias("feed"), "seq", "ts",
                           cdc.source_millis(utf8_text(F.col("value"))).alias("source_ts"))
    out = post_src
    for name in (SUBSCRIPTION_FEED, SUBSCRIBER_FEED):
        raw = read_feed(spark, tables_dir, name)
        parsed = parse_object(utf8_text(F.col("value")), "updatedAt string")
        src = F.when(is_object(parsed), F.try_to_timestamp(parsed["updatedAt"]))
        out = out.unionByName(raw.select(F.lit(name).alias("feed"), "seq", "ts", src.alias("source_ts")))
    return out.where(F.col("source_ts").isNotNull())


def late_event_report(spark: SparkSession, tables_dir: str, h: int = 3600) -> DataFrame:
    """Rows whose source time lags their arrival by more than ``h`` seconds."""
    lag = (F.unix_micros("ts") - F.unix_micros("source_ts")) / F.lit(1e6)
    late = (_source_times(spark, tables_dir).withColumn("lag_seconds", lag.cast("double"))
            .where(F.col("lag_seconds") > F.lit(float(h))))
    # Copies are identical, so they are dropped after the filter, among late rows only.
    return distinct_seq(late, ["feed", "seq"]).select("feed", "seq", "ts", "source_ts", "lag_seconds")


def hot_key_report(spark: SparkSession, tables_dir: str, f: float = 0.01) -> DataFrame:
    """Keys holding at least a share ``f`` of their feed's keyed rows."""
    job = _job(spark, tables_dir)
    keyed = (job.changes.select(F.lit("post").alias("feed"), F.col("id").alias("key_value"))
             .unionByName(job.subscription_events.select(F.lit("subscription").alias("feed"),
                                                         F.col("sub_key").alias("key_value")))
             .unionByName(distinct_seq(job.subscriber_decoded.where(F.col("key").isNotNull())
                                       .select("seq", "subscriber_id"))
                          .select(F.lit("subscriber").alias("feed"), F.col("subscriber_id").alias("key_value"))))
    per_key = keyed.groupBy("feed", "key_value").agg(F.count(F.lit(1)).alias("key_rows"))
    # One total per feed: a three-row table joined on the feed name.
    totals = per_key.groupBy("feed").agg(F.sum("key_rows").alias("feed_rows"))
    return (per_key.join(F.broadcast(totals), "feed")
            .withColumn("share", (F.col("key_rows") / F.col("feed_rows")).cast("double"))
            .where(F.col("share") >= F.lit(float(f)))
            .select("feed", "key_value", "key_rows", "share"))


def status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status spelling in post changes (when set) and accepted subscription
    events (null included), with its frequency."""
    job = _job(spark, tables_dir)
    post = job.changes.where(F.col("status").isNotNull()).select(F.lit("post").alias("feed"), "status")
    subs = job.subscription_events.select(F.lit("subscription").alias("feed"), "status")
    return post.unionByName(subs).groupBy("feed", "status").agg(F.count(F.lit(1)).alias("events"))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw categories and subscription keys that differ only in case or surrounding
    white space, with how often each raw value occurs."""
    job = _job(spark, tables_dir)
    raw = (job.versions.where(F.col("category").isNotNull())
           .select(F.col("category").alias("raw"), F.lit(1).alias("pv"), F.lit(0).alias("se"))
           .unionByName(job.subscription_events.select(F.col("sub_key").alias("raw"), F.lit(0).alias("pv"),
                                                       F.lit(1).alias("se"))))
    per_raw = raw.groupBy("raw").agg(F.sum("pv").cast("long").alias("post_versions"),
                                     F.sum("se").cast("long").alias("subscription_events"))
    per_raw = per_raw.withColumn("norm", F.lower(F.regexp_replace("raw", r"(?U)^\s+|\s+$", "")))
    groups = per_raw.groupBy("norm").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return per_raw.join(groups, "norm", "left_semi").select("norm", "raw", "post_versions", "subscription_events")


def key_value_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription events whose key differs from their category, and profile rows
    whose key differs from the subscriberId inside the value."""
    job = _job(spark, tables_dir)
    subs = (job.subscription_events.where(F.col("sub_key") != F.col("category"))
            .select(F.lit("subscription").alias("feed"), "seq", F.col("sub_key").alias("key_text"),
                    F.col("category").alias("value_field")))
    prof = (job.subscriber_decoded
            .where(F.col("reason").isNull() & ~F.col("deleted") & F.col("value_subscriber_id").isNotNull()
                   & (F.col("value_subscriber_id") != F.col("subscriber_id")))
            .select(F.lit("subscriber").alias("feed"), "seq", F.col("subscriber_id").alias("key_text"),
                    F.col("value_subscriber_id").alias("value_field")))
    return distinct_seq(subs.unionByName(prof), ["feed", "seq"])


def orphan_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers with accepted subscription events but never a usable profile."""
    job = _job(spark, tables_dir)
    has_profile = job.profile_changes.where(~F.col("deleted")).select("subscriber_id")
    return (job.subscription_events.join(has_profile, "subscriber_id", "left_anti")
            .groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq")))


def dropped_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fanned-out rows dropped at the profile join, with why: deleted, not_yet, never."""
    job = _job(spark, tables_dir)
    lost = job.with_profiles.where(F.col("profile_state").isNull() | F.col("profile_state.deleted"))
    last_live = (job.profile_changes.where(~F.col("deleted")).groupBy("subscriber_id")
                 .agg(F.max("seq").alias("last_live_seq")))
    reason = (F.when(F.col("profile_state.deleted"), F.lit("deleted"))
              .when(F.col("last_live_seq") > F.col("seq"), F.lit("not_yet"))
              .otherwise(F.lit("never")))
    return (lost.join(last_live, "subscriber_id", "left")
            .select("seq", "id", "subscriber_id", "subscription_category", reason.alias("reason")))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document members beyond the ones the job reads, per event kind, with row counts."""
    decoded = _job(spark, tables_dir).post_decoded
    names = distinct_seq(cdc.member_names(decoded.where(F.col("reason").isNull())), ["seq", "field"])
    return (names.where(~F.col("field").isin(*KNOWN_MEMBERS))
            .groupBy("kind", "field").agg(F.count(F.lit(1)).alias("rows")))


def deleted_posts(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Posts deleted at the source and what happened to them afterwards."""
    job = _job(spark, tables_dir, n)
    # Copies of a delete do not change the largest delete seq, so no de-duplication.
    raw = job.post_raw
    top = parse_object(utf8_text(F.col("value")), "payload struct<op: string, filter: string>")
    filt = parse_object(top["payload"]["filter"], "_id variant")
    deletes = (raw.select("seq", top.alias("__top"), filt.alias("__f"))
               .where(F.col("__top.payload.op") == "d")
               .select("seq", F.try_variant_get(F.col("__f._id"), "$['$oid']", "string").alias("id"))
               .where(F.col("id").isNotNull())
               .groupBy("id").agg(F.max("seq").alias("delete_seq")))
    deletes = materialize(deletes)
    later = (job.versions.select("id", "seq").join(deletes, "id")
             .where(F.col("seq") > F.col("delete_seq")).groupBy("id").agg(F.count(F.lit(1)).alias("later_changes")))
    after = (job.deliveries.select("id", "seq").join(deletes, "id")
             .where(F.col("seq") > F.col("delete_seq")).groupBy("id")
             .agg(F.count(F.lit(1)).alias("delivered_after")))
    status = job.current_posts.select("id", F.col("status").alias("final_status"))
    return (deletes.join(later, "id", "left").join(after, "id", "left").join(status, "id", "left")
            .select("id", "delete_seq", F.coalesce("later_changes", F.lit(0)).cast("long").alias("later_changes"),
                    F.coalesce("delivered_after", F.lit(0)).cast("long").alias("delivered_after"),
                    "final_status"))


def post_id_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts seen under more than one id, grouped through full documents whose
    ``id`` and ``_id`` disagree. Each id gets the smallest id of its group as root.

    Connected components by label propagation: every round each id takes the
    smallest label among itself and its neighbours, then follows its label's own
    label (pointer jumping). Each round is a distributed join and aggregate whose
    result is checkpointed; the loop ends when no label changes, which takes a
    number of rounds logarithmic to linear in the longest chain.
    """
    job = _job(spark, tables_dir)
    links = (cdc.after_document_ids(job.post_decoded)
             .where(F.col("doc_id").isNotNull() & F.col("doc_oid").isNotNull() & (F.col("doc_id") != F.col("doc_oid")))
             .select(F.col("doc_id").alias("a"), F.col("doc_oid").alias("b")))
    edges = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(edges.select(F.col("a").alias("v")).distinct().withColumn("label", F.col("v")))
    while True:
        offered = edges.join(labels.withColumnRenamed("v", "b"), "b").select(F.col("a").alias("v"), "label")
        stepped = (labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label")))
        hop = stepped.select(F.col("v").alias("hop_v"), F.col("label").alias("hop_label"))
        jumped = (stepped.join(hop, F.col("label") == F.col("hop_v"))
                  .select("v", F.least(F.col("label"), F.col("hop_label")).alias("label")))
        fresh = materialize(jumped)
        before = labels.select(F.col("v"), F.col("label").alias("old_label"))
        changed = (fresh.join(before, "v").where(F.col("label") != F.col("old_label")).limit(1).count())
        labels = fresh
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label").where(F.col("size") >= 2)
            .select(F.col("v").alias("id"), F.col("label").alias("root"), "size"))
