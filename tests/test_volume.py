"""Deliveries and long values are moved no more often than the jobs need."""

import re

import pytest
from builders import raw_rows
from pyspark.sql import functions as F

from tidings.operators import posts
from tidings.plans import reports
from tidings.sources.feeds import FEEDS, read_feed


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up feeds: a post that is published, edited and withdrawn, and two followers, one without a partition."""
    root = tmp_path_factory.mktemp("volume")
    post = {"id": "a" * 24, "title": "t", "text": "long", "category": "c", "status": "Published"}
    feeds = {"post_feed": [(5, None, post), (6, None, post | {"title": "u"}), (9, None, post | {"status": "Draft"})],
             "subscription_feed": [(s, "c", {"subscriberId": who, "category": "c", "status": "SUBSCRIBED"}) for s, who in ((1, "s"), (2, "r"), (7, "q"))],
             "subscriber_feed": [(3, "s", {"subscriberId": "s", "name": "n", "partition": 1}), (4, "r", {"subscriberId": "r"})]}
    for name, rows in feeds.items():
        raw_rows(spark, rows).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def feed_rows(spark, tables):
    """All rows of the three feeds, with the feed's name."""
    first, *others = [read_feed(spark, tables, name).withColumn("feed", F.lit(name)) for name in FEEDS]
    return first.unionByName(others[0]).unionByName(others[1])


def exchanges(df):
    """The columns that each shuffle of a plan deals rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


def test_reach_is_counted_where_profiles_were_joined(spark, tables):
    top = reports.top_posts_by_reach(spark, tables)
    assert [tuple(r) for r in top.collect()] == [(1, "a" * 24, 1, 2)]
    assert {"subscriber_id"} in exchanges(top) and not any({"subscriber_id", "id"} <= keys for keys in exchanges(top))


def test_saved_posts_advance_by_changes_that_hold_copies(spark):
    def changes(rows):
        return spark.createDataFrame([(s, i, t, x, None, None, None) for s, i, t, x in rows],
                                     "seq long, id string, title string, text string, author string, category string, status string"
                                     ).withColumn("ts", F.timestamp_seconds("seq"))

    old, new = [(1, "a", "t", "x"), (2, "b", "u", "y"), (3, "c", None, None)], [(4, "a", "v", None), (5, "b", None, "z"), (6, "d", "w", "q")]
    stored = posts.merge_posts(changes(old))
    blank = [rows.withColumn("text", F.lit(None).cast("string")) for rows in (changes(new + new), stored)]
    versions = posts.post_versions(blank[0], state=blank[1], dedupe=True)
    got = posts.advance_posts(stored, changes(new + new), versions)
    assert sorted(map(str, got.collect())) == sorted(map(str, posts.merge_posts(changes(old + new)).collect()))
