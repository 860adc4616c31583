"""Subscription events, membership intervals and subscription lists.

A subscription list belongs to a record key (``sub_key``), which decides which
post category it serves. An entry is identified by (subscriber_id, category)
within the key. Folding the key's events in ``seq`` order:

* status exactly ``UNSUBSCRIBED`` removes the entry if present;
* any other status, null included, appends it unless it is already present
  (the first entry then keeps its place).

So after any event the entry is present exactly when that event was not an
unsubscribe. The batch form of this state is a set of membership intervals:
an entry is in the list for seq ``s`` when ``valid_from < s`` and
(``valid_to`` is null or ``s <= valid_to``). List order is append order, i.e.
``valid_from`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.json import is_object, parse_object, settled, utf8_text
from tidings.operators.scan import carry_backward, carry_forward, time_bucket
from tidings.sources.feeds import key_text

UNSUBSCRIBED = "UNSUBSCRIBED"
ENTRY = ["sub_key", "subscriber_id", "category"]
EVENT_COLUMNS = ["seq", "ts", "sub_key", "subscriber_id", "category", "status"]


def decode_subscriptions(raw: DataFrame) -> DataFrame:
    """Raw subscription rows as typed events, with a ``reason`` for rejects.

    Reasons, first match wins: ``null_key``, ``null_value``, ``malformed``,
    ``missing_field`` (subscriberId or category null or absent).
    """
    text = utf8_text(F.col("value"))
    parsed = parse_object(text, "subscriberId string, category string, status string")
    d = raw.select("seq", "ts", "key", "value", key_text().alias("sub_key"), parsed.alias("__v"), text.alias("__text"))
    v = F.col("__v")
    d = d.withColumn(
        "reason",
        F.when(F.col("key").isNull(), F.lit("null_key"))
         .when(F.col("value").isNull(), F.lit("null_value"))
         .when(F.col("__text").isNull() | ~is_object(v), F.lit("malformed"))
         .when(v["subscriberId"].isNull() | v["category"].isNull(), F.lit("missing_field")))
    decoded = F.struct(v["subscriberId"].alias("subscriber_id"), v["category"].alias("category"),
                       v["status"].alias("status"), F.col("reason"))
    return d.select("seq", "ts", "key", "value", "sub_key", settled(decoded))


def accepted_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def membership_intervals(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """One row per time an entry joined a list: sub_key, subscriber_id, category,
    valid_from, valid_to (null while still present), with the arrival times of both
    events (valid_from_ts, valid_to_ts).

    ``events`` are accepted, de-duplicated subscription events. Repeated
    subscribes while present and unsubscribes while absent start or end nothing.
    """
    e = (events
         .withColumn("__bucket", time_bucket(F.col("ts"), bucket_seconds))
         .withColumn("__add", ~F.col("status").eqNullSafe(F.lit(UNSUBSCRIBED))))
    # Whether the entry was present just before each event.
    e = carry_forward(e, ENTRY, ["seq"], "__bucket", fills={"__was": F.col("__add")}, inclusive=False)
    was = F.coalesce(F.col("__was"), F.lit(False))
    e = e.withColumn("__start", F.col("__add") & ~was).withColumn("__end", ~F.col("__add") & was)
    t = e.where(F.col("__start") | F.col("__end"))
    # Starts and ends alternate per entry, so each start is closed by the next end.
    t = carry_backward(t, ENTRY, "seq", "__bucket",
                       fills={"__next_end": F.when(F.col("__end"), F.struct(F.col("seq"), F.col("ts")))})
    return (t.where("__start")
            .select(*ENTRY, F.col("seq").alias("valid_from"), F.col("__next_end.seq").alias("valid_to"),
                    F.col("ts").alias("valid_from_ts"), F.col("__next_end.ts").alias("valid_to_ts")))


def list_positions(intervals: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Open intervals (the current lists) with their 1-based position in list order.

    Ranks within a key use a segmented running count over ``valid_from`` so that a
    key holding a large share of all members is still ranked by many tasks.
    """
    live = intervals.where(F.col("valid_to").isNull())
    # Rank segments on valid_from's time bucket; ranks are exact across segments.
    live = live.withColumn("__bucket", time_bucket(F.col("valid_from_ts"), bucket_seconds))
    ranked = carry_forward(live, ["sub_key"], ["valid_from", "subscriber_id", "category"], "__bucket",
                           sums={"position": F.lit(1)})
    return ranked.drop("__bucket").withColumn("position", F.col("position").cast("int"))


def active_subscriptions(intervals: DataFrame) -> DataFrame:
    """The ordered subscription list of every key after all events.

    Columns: sub_key, position, subscriber_id, category, since_seq.
    """
    return list_positions(intervals).select(
        "sub_key", "position", "subscriber_id", "category", F.col("valid_from").alias("since_seq"))


def intervals_as_of(intervals: DataFrame, t: int) -> DataFrame:
    """Intervals as they stood after the event at seq ``t``: later starts are
    dropped and later ends are reopened."""
    later_end = F.col("valid_to") > F.lit(t)
    return (intervals.where(F.col("valid_from") <= F.lit(t))
            .withColumn("valid_to_ts", F.when(later_end, None).otherwise(F.col("valid_to_ts")))
            .withColumn("valid_to", F.when(later_end, None).otherwise(F.col("valid_to"))))


def first_seen(events: DataFrame) -> DataFrame:
    """Seq of the first accepted event of every subscription key."""
    return events.groupBy("sub_key").agg(F.min("seq").alias("first_seen_seq"))

