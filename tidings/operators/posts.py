"""Rebuild posts from full documents and partial patches.

Changes of one id apply in ``seq`` order to a post that starts empty. Each
field takes its value from the latest change so far in which it is not null: a
change never clears a field (a delete is not a change here). Every change gives
a version, so an edit of a published post is delivered again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.cdc import POST_FIELDS
from tidings.operators.scan import carry_forward, time_bucket

PUBLISHED = "Published"
VERSION_COLUMNS = ["seq", "id", "version", *POST_FIELDS]
STATE_COLUMNS = ["id", "last_seq", "versions", *POST_FIELDS]
EARLIEST_BUCKET = -(1 << 62)


def post_versions(changes: DataFrame, state: DataFrame | None = None, bucket_seconds: int = 60,
                  keep_ts: bool = False, dedupe: bool = False) -> DataFrame:
    """The merged post after every change: seq, id, version and the five fields.

    ``changes`` are typed changes (seq, ts, id, fields). With ``dedupe`` they may
    still hold replayed copies (identical rows with the same seq); these are
    dropped inside the same shuffle that the ordered scan needs, instead of in a
    shuffle of their own. ``state`` is an optional stored ``merge_posts`` table
    that the changes continue from; its rows seed the fields and the version
    count and are not output themselves.
    """
    rows = changes.select("seq", "ts", "id", *POST_FIELDS, F.lit(1).alias("__w"), F.lit(False).alias("__state"))
    if state is not None:
        seed = state.select(F.col("last_seq").alias("seq"), F.lit(None).cast("timestamp").alias("ts"), "id",
                            *POST_FIELDS, F.col("versions").alias("__w"), F.lit(True).alias("__state"))
        rows = rows.unionByName(seed)
    rows = rows.withColumn("__bucket", F.coalesce(time_bucket(F.col("ts"), bucket_seconds), F.lit(EARLIEST_BUCKET)))
    # Texts are long, so the scan carries only the seq of the change that set them.
    texts = (rows.where(F.col("text").isNotNull()).groupBy("id", F.col("seq").alias("__text_seq"))
             .agg(F.max("text").alias("text")))  # copies are identical
    slim = rows.withColumn("text", F.when(F.col("text").isNotNull(), F.col("seq")))
    merged = carry_forward(
        slim.withColumnsRenamed({f: f"__raw_{f}" for f in POST_FIELDS}),
        ["id"], ["seq"], "__bucket",
        fills={"__text_seq" if f == "text" else f: F.col(f"__raw_{f}") for f in POST_FIELDS},
        sums={"version": F.col("__w")}, dedupe=dedupe)
    out = (merged.where(~F.col("__state")).withColumn("version", F.col("version").cast("int"))
           .join(texts, ["id", "__text_seq"], "left"))
    cols = VERSION_COLUMNS + (["ts"] if keep_ts else [])
    return out.select(*cols)


def latest_versions(versions: DataFrame) -> DataFrame:
    """``merge_posts`` from the versions table: the last version of every id."""
    last = versions.groupBy("id").agg(F.max_by(F.struct(F.col("seq"), F.col("version"), *POST_FIELDS),
                                               F.col("seq")).alias("v"))
    return last.select("id", F.col("v.seq").alias("last_seq"), F.col("v.version").alias("versions"),
                       *[F.col(f"v.{f}").alias(f) for f in POST_FIELDS])


def advance_posts(stored: DataFrame, changes: DataFrame, versions: DataFrame) -> DataFrame:
    """A stored ``merge_posts`` table after newer changes, from the versions that they gave.

    Texts are long, so only each post's newest is moved; the versions' own are not read.
    Copies among the changes do no harm.
    """
    short = [f for f in POST_FIELDS if f != "text"]
    rows = stored.select("id", "last_seq", "versions", *short).unionByName(
        versions.select("id", F.col("seq").alias("last_seq"), F.col("version").alias("versions"), *short))
    last = rows.groupBy("id").agg(F.max_by(F.struct("last_seq", "versions", *short), "last_seq").alias("v")).select("id", "v.*")
    texts = (stored.select("id", F.col("last_seq").alias("seq"), "text").unionByName(changes.select("id", "seq", "text"))
             .where(F.col("text").isNotNull()).groupBy("id").agg(F.max_by("text", "seq").alias("text")))
    return last.join(texts, "id", "left").select(*STATE_COLUMNS)


def merge_posts(changes: DataFrame) -> DataFrame:
    """Current state of every post: id, last_seq, versions and the five fields.

    A grouped aggregate (``max_by`` of each field over the rows where it is set),
    so it aggregates partially before the shuffle and a hot post is no special case.
    """
    aggs = [F.max("seq").alias("last_seq"), F.count(F.lit(1)).cast("int").alias("versions")]
    aggs += [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f) for f in POST_FIELDS]
    return changes.groupBy("id").agg(*aggs).select(*STATE_COLUMNS)


def published(versions: DataFrame) -> DataFrame:
    """Versions whose merged status is exactly ``Published`` (case and spaces count)."""
    return versions.where(F.col("status") == F.lit(PUBLISHED))


def merge_as_of(changes: DataFrame, t: int) -> DataFrame:
    """``merge_posts`` over the changes with seq at or before ``t``."""
    return merge_posts(changes.where(F.col("seq") <= F.lit(t)))


def saved_posts(changes: DataFrame) -> DataFrame:
    """``merge_posts`` with ``fields``: each field's value and the seq of the change that set it.

    With the seqs, rows of the same id merge in any order (``merge_saved``).
    """
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct("seq", F.col(f).alias("value")))).alias(f) for f in POST_FIELDS]
    return _shown(changes.groupBy("id").agg(F.max("seq").alias("last_seq"), F.count(F.lit(1)).cast("int").alias("versions"), *aggs))


def merge_saved(*tables: DataFrame) -> DataFrame:
    """One table from tables of ``saved_posts`` over different changes: each field keeps its newest value."""
    rows = reduce(DataFrame.unionByName, tables)
    return _shown(rows.groupBy("id").agg(F.max("last_seq").alias("last_seq"), F.sum("versions").cast("int").alias("versions"),
                                         *[F.max(f"fields.{f}").alias(f) for f in POST_FIELDS]))


def _shown(merged: DataFrame) -> DataFrame:
    return merged.select("id", "last_seq", "versions", *[F.col(f"{f}.value").alias(f) for f in POST_FIELDS],
                         F.struct(*POST_FIELDS).alias("fields"))
