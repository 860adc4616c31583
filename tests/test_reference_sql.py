"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tidings.plans import core, quality, reports
from tidings.plans.reference_sql import BY_QUERY

JOBS = {
    "post_feed_scan": core.post_feed_scan,
    "feed_duplicates": quality.feed_duplicates,
    "subscription_scan": core.subscription_scan,
    "membership_intervals": core.membership_intervals,
    "active_subscriptions": core.active_subscriptions,
    "top_categories_by_subscribers": reports.top_categories_by_subscribers,
    "subscription_duration": reports.subscription_duration,
    "subscriber_table": core.subscriber_table,
    "subscriber_history": core.subscriber_history,
    "orphan_subscriptions": quality.orphan_subscriptions,
    "key_value_mismatch": quality.key_value_mismatch,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 3)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("post_feed", "subscription_feed", "subscriber_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_sql(spark, tables, duck, name):
    got = _rows(JOBS[name](spark, tables).collect())
    expected = _rows(duck.execute(BY_QUERY[name]).fetchall())
    assert len(got) == len(expected)
    assert got == expected
