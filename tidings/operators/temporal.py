"""As-of joins of post versions against subscription lists and profiles.

Both joins see the right-hand side as it stood when the version arrived, so
later changes neither add nor retract rows.

Fan-out (versions x list members). Within a category, number the published
versions 1, 2, 3 ... in seq order. A membership interval (valid_from, valid_to]
then covers exactly the versions whose number lies in (lo, hi], where lo and hi
count the category's versions before its two ends. Both counts come from one
segmented running count over versions and interval ends (an interval that is
still open reaches the category's last version). Versions lie in blocks of
consecutive numbers. An interval is sent once to each block that it touches, and
expands there into exactly the versions it covers. No pair is built that is not a
delivery, no delivery is shuffled, and a hot category spreads over its blocks.

Positions. The same scan numbers a category's entries in append order. A version's
audience is ranked in stretches of that order, each on its own; the sizes of the
stretches before it give the rest, so no task sorts a whole audience.

Profiles. A subscriber's profile changes are put on pages of consecutive changes.
A row joins the one page whose range of seqs holds it and takes the last change
there before its seq. The rows are shuffled once, by subscriber, and a subscriber
with many changes and many rows does not pair them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.scan import carry_forward, time_bucket
from tidings.operators.subscribers import PROFILE_FIELDS

# Consecutive versions of a category that meet an interval in one task.
VERSION_BLOCK = 128
# Entries of a category, in append order, that one task ranks for a version.
RANK_STRETCH = 4096
# Profile changes of one subscriber on a page.
PAGE_CHANGES = 64


def fan_out(versions: DataFrame, intervals: DataFrame, bucket_seconds: int = 60,
            rank_stretch: int = RANK_STRETCH, version_block: int = VERSION_BLOCK) -> DataFrame:
    """One row per (version, list entry) whose interval covers the version's seq.

    ``versions``: seq, ts, category (non-null) of the published versions. Further columns
    come along into the output, which saves a join of all its rows with their versions.
    ``intervals``: sub_key, subscriber_id, category, valid_from, valid_to,
    valid_from_ts, valid_to_ts.
    Output: seq, ts, sub_key, subscriber_id, subscription_category, valid_from, position
    (1-based place in the list at that moment, in append order), then the versions' further columns.
    """
    further = [c for c in versions.columns if c not in ("seq", "ts", "category")]
    version = F.struct("ts", *further).alias("__version")
    v_points = versions.select(
        F.col("category").alias("__c"), "seq",
        time_bucket(F.col("ts"), bucket_seconds).alias("__bucket"),
        version, F.lit(1).alias("__w"), F.lit(None).cast("string").alias("__side"),
        F.lit(None).cast("string").alias("__sid"), F.lit(None).cast("string").alias("__cat"),
        F.lit(None).cast("long").alias("__vf"))
    ends = intervals.select(
        F.col("sub_key").alias("__c"), F.col("subscriber_id").alias("__sid"), F.col("category").alias("__cat"),
        F.col("valid_from").alias("__vf"),
        F.array(
            F.struct(F.lit("lo").alias("side"), F.col("valid_from").alias("seq"),
                     time_bucket(F.col("valid_from_ts"), bucket_seconds).alias("bucket")),
            F.struct(F.lit("hi").alias("side"), F.col("valid_to").alias("seq"),
                     time_bucket(F.col("valid_to_ts"), bucket_seconds).alias("bucket")),
        ).alias("__ends"))
    i_points = ends.select("__c", "__sid", "__cat", "__vf", F.explode("__ends").alias("e")).where("e.seq IS NOT NULL").select(
        "__c", F.col("e.seq").alias("seq"), F.col("e.bucket").alias("__bucket"),
        F.lit(None).cast(versions.select(version).schema[0].dataType).alias("__version"), F.lit(0).alias("__w"),
        F.col("e.side").alias("__side"), "__sid", "__cat", "__vf")
    points = v_points.unionByName(i_points)
    counted = carry_forward(points, ["__c"], ["seq", "__side", "__sid", "__cat"], "__bucket",
                            sums={"__n": F.col("__w"), "__nth": F.when(F.col("__side") == "lo", 1)})

    ranks = counted.where(F.col("__side").isNull()).select("__c", F.col("__n").alias("__r"), "seq", "__version")
    totals = versions.groupBy(F.col("category").alias("__c")).agg(F.count(F.lit(1)).alias("__all"))
    bounds = (counted.where(F.col("__side").isNotNull())
              .groupBy("__c", "__sid", "__cat", "__vf")
              .agg(F.max(F.when(F.col("__side") == "lo", F.col("__n"))).alias("__lo"),
                   F.max(F.when(F.col("__side") == "hi", F.col("__n"))).alias("__hi"),
                   F.max(F.when(F.col("__side") == "lo", F.col("__nth"))).alias("__nth"))
              .join(totals, "__c").withColumn("__hi", F.coalesce("__hi", "__all"))
              .where(F.col("__hi") > F.col("__lo")))
    block = ["__c", "__block", "__stretch"]
    spread = bounds.withColumn("__stretch", F.floor(F.col("__nth") / rank_stretch)).select(
        "*", F.explode(F.sequence(F.floor((F.col("__lo") + 1) / version_block), F.floor(F.col("__hi") / version_block))).alias("__block"))
    # Intervals are few next to what they expand into, so their bytes must not decide on the number of tasks.
    tasks = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(tasks, *block)

    first, last = F.col("__block") * version_block, (F.col("__block") + 1) * version_block - 1
    sizes = (spread.select(*block, F.explode(F.sequence(F.greatest(F.col("__lo") + 1, first), F.least("__hi", last))).alias("__r"))
             .groupBy(*block, "__r").agg(F.count(F.lit(1)).alias("__size")))
    earlier = Window.partitionBy("__c", "__r").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.join(ranks, ["__c", "__r"])
              .withColumn("__start", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
              .groupBy(*block).agg(F.collect_list(F.struct("__r", "seq", "__version", "__start")).alias("__versions")))
    covered = F.filter("__versions", lambda v: (v["__r"] > F.col("__lo")) & (v["__r"] <= F.col("__hi")))
    pairs = spread.hint("merge").join(starts, block).select(*block, "__sid", "__cat", "__vf", "__nth", F.inline(covered))
    place = F.row_number().over(Window.partitionBy(*block, "__r").orderBy("__nth"))
    return pairs.select(
        "seq", F.col("__version.ts").alias("ts"), F.col("__c").alias("sub_key"), F.col("__sid").alias("subscriber_id"),
        F.col("__cat").alias("subscription_category"), F.col("__vf").alias("valid_from"),
        (F.col("__start") + place).cast("int").alias("position"), *[F.col("__version")[c].alias(c) for c in further])


def with_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows joined with their post version by ``seq``.

    Fanned-out rows repeat so much that their files are tiny next to what they hold.
    Spark judges tables by their files and would broadcast them, so it is told to merge.
    """
    return rows.hint("merge").join(versions, "seq")


def attach_profiles(rows: DataFrame, profile_changes: DataFrame, bucket_seconds: int = 60,
                    page_changes: int = PAGE_CHANGES) -> DataFrame:
    """Add to each row the subscriber's profile as it stood just before ``seq``.

    ``rows``: at least seq and subscriber_id. ``profile_changes``: accepted
    subscriber changes (seq, ts, subscriber_id, deleted, profile fields), one per
    seq. Adds ``profile_state``: null when no profile existed yet, else
    struct(seq, deleted, fields...).
    """
    numbered = carry_forward(profile_changes.withColumn("__bucket", time_bucket(F.col("ts"), bucket_seconds)),
                             ["subscriber_id"], ["seq"], "__bucket", sums={"__nth": F.lit(1)}, inclusive=False)
    pages = (numbered.groupBy("subscriber_id", F.floor(F.col("__nth") / page_changes).alias("__page"))
             .agg(F.sort_array(F.collect_list(F.struct("seq", "deleted", *PROFILE_FIELDS))).alias("__changes"),
                  F.min("seq").alias("__first")))
    following = F.lead("__first").over(Window.partitionBy("subscriber_id").orderBy("__page"))
    pages = pages.select(F.col("subscriber_id").alias("__sid"), "__changes", "__first", following.alias("__next"))
    on_page = ((F.col("subscriber_id") == F.col("__sid")) & (F.col("seq") > F.col("__first"))
               & (F.col("__next").isNull() | (F.col("seq") <= F.col("__next"))))
    known = F.filter("__changes", lambda change: change["seq"] < F.col("seq"))
    # Merged rows come out by subscriber, and files and shuffles then hold each profile's copies side by side.
    return (rows.join(pages.hint("merge"), on_page, "left")
            .select(*rows.columns, F.try_element_at(known, F.lit(-1)).alias("profile_state")))
