"""Subscriber profiles from their changelog.

The key is the subscriber id. The newest accepted row of a key replaces the
profile; a null value deletes it. Rows with a null key, or a value that is not a
JSON object, are rejected and do not count as deletes. ``partition`` names the
output partition of the subscriber's deliveries: an integer, or a numeric string
read as that integer, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.json import is_object, parse_object, settled, utf8_text, vnull, vtext, vtype
from tidings.operators.scan import carry_backward, time_bucket
from tidings.sources.feeds import key_text

PROFILE_FIELDS = ("name", "email", "language", "tier", "partition")
PROFILE_DDL = "subscriberId string, name string, email string, language string, tier string, partition variant"
CHANGE_COLUMNS = ["seq", "ts", "subscriber_id", "deleted", *PROFILE_FIELDS]
TABLE_COLUMNS = ["subscriber_id", "seq", *PROFILE_FIELDS]

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def partition_number(v: Column) -> Column:
    """A JSON integer, or a string holding only an integer, as int; else null."""
    text = vtext(v)
    is_int = vtype(v).isin(*INTEGER_TYPES) | (
        (vtype(v) == "STRING") & text.rlike(r"^\s*[+-]?[0-9]+\s*$"))
    return F.when(~vnull(v) & is_int, F.trim(text).try_cast("int"))


def decode_subscribers(raw: DataFrame) -> DataFrame:
    """Raw subscriber rows as typed changes, with a ``reason`` for rejects.

    Output: seq, ts, key, value, subscriber_id, deleted, the profile fields,
    value_subscriber_id (the value's own id, for audits), reason.
    """
    text = utf8_text(F.col("value"))
    parsed = parse_object(text, PROFILE_DDL)
    d = raw.select("seq", "ts", "key", "value", key_text().alias("subscriber_id"),
                   parsed.alias("__v"), text.alias("__text"))
    v = F.col("__v")
    deleted = F.col("value").isNull()
    d = d.withColumn(
        "reason",
        F.when(F.col("key").isNull(), F.lit("null_key"))
         .when(~deleted & (F.col("__text").isNull() | ~is_object(v)), F.lit("malformed")))
    live = F.col("reason").isNull() & ~deleted
    cols = [F.when(live, v[f]).alias(f) for f in ("name", "email", "language", "tier")]
    decoded = F.struct(deleted.alias("deleted"), *cols,
                       F.when(live, partition_number(v["partition"])).alias("partition"),
                       F.when(live, v["subscriberId"]).alias("value_subscriber_id"), F.col("reason"))
    return d.select("seq", "ts", "key", "value", "subscriber_id", settled(decoded))


def accepted_changes(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*CHANGE_COLUMNS)


def subscriber_table(changes: DataFrame) -> DataFrame:
    """Current profiles: per key the accepted row with the largest seq, unless a delete.

    A grouped ``max_by`` aggregates partially before the shuffle, so a key with
    many changes costs no more than any other.
    """
    latest = (changes.groupBy("subscriber_id")
              .agg(F.max_by(F.struct(*[c for c in CHANGE_COLUMNS if c != "subscriber_id"]), F.col("seq")).alias("r")))
    return (latest.where(~F.col("r.deleted"))
            .select("subscriber_id", F.col("r.seq").alias("seq"), *[F.col(f"r.{f}").alias(f) for f in PROFILE_FIELDS]))


def subscriber_history(changes: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each non-delete profile version with the seq range during which it was current.

    Columns: subscriber_id, valid_from, valid_to (seq of the key's next accepted row,
    null if none), ended_by_delete, the profile fields, valid_from_ts.
    """
    c = changes.withColumn("__bucket", time_bucket(F.col("ts"), bucket_seconds))
    c = carry_backward(c, ["subscriber_id"], "seq", "__bucket",
                       fills={"__next": F.struct(F.col("seq"), F.col("deleted"))})
    return (c.where(~F.col("deleted"))
            .select("subscriber_id", F.col("seq").alias("valid_from"), F.col("__next.seq").alias("valid_to"),
                    F.coalesce(F.col("__next.deleted"), F.lit(False)).alias("ended_by_delete"),
                    *PROFILE_FIELDS, F.col("ts").alias("valid_from_ts")))


def table_as_of(changes: DataFrame, t: int) -> DataFrame:
    """Profiles as they stood after the row at seq ``t``."""
    return subscriber_table(changes.where(F.col("seq") <= F.lit(t)))


def upsert(stored: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """Apply a batch of accepted changes to a stored profile table by key.

    Keys in the batch take the batch's latest row (a delete removes the key);
    other keys keep their stored row. Applying the same batch twice changes nothing.
    """
    incoming = (batch_changes.groupBy("subscriber_id")
                .agg(F.max_by(F.struct(*[c for c in CHANGE_COLUMNS if c != "subscriber_id"]), F.col("seq")).alias("r")))
    stored_rows = stored.select("subscriber_id", F.struct(
        F.col("seq"), F.lit(None).cast("timestamp").alias("ts"), F.lit(False).alias("deleted"),
        *[F.col(f) for f in PROFILE_FIELDS]).alias("s"))
    merged = stored_rows.join(incoming, "subscriber_id", "full_outer")
    # The newer of the two versions wins, so replaying an applied batch is harmless.
    use_batch = F.col("r").isNotNull() & (F.col("s").isNull() | (F.col("r.seq") >= F.col("s.seq")))
    pick = F.when(use_batch, F.struct(F.col("r.seq").alias("seq"), F.col("r.deleted").alias("deleted"),
                                      *[F.col(f"r.{f}").alias(f) for f in PROFILE_FIELDS])) \
            .otherwise(F.struct(F.col("s.seq").alias("seq"), F.col("s.deleted").alias("deleted"),
                                *[F.col(f"s.{f}").alias(f) for f in PROFILE_FIELDS]))
    out = merged.select("subscriber_id", pick.alias("p"))
    return out.where(~F.col("p.deleted")).select("subscriber_id", "p.seq", *[f"p.{f}" for f in PROFILE_FIELDS])
