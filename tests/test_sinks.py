"""The keyed JSON sink: folders per partition, null fields kept, stable delivery ids."""

import json
import os
import tempfile

import pytest

from tidings.plans import core, sinks
from tidings.plans.enrich import Enrichment

MEMBERS = {"id", "title", "text", "author", "category", "status", "subscriberId", "subscriptionCategory",
           "name", "email", "language", "tier", "partition", "deliveryId", "seq"}


@pytest.fixture(scope="module")
def tables(data_dir):
    path = os.path.join(data_dir, "odd")
    return path if os.path.isdir(path) else os.path.join(data_dir, "sf0.001")


def test_round_trip(spark, tables):
    job = Enrichment.from_tables(spark, tables)
    out = os.path.join(tempfile.mkdtemp(prefix="sink-", dir="/tmp"), "records")
    sinks.write_records(sinks.to_records(sinks.routed_deliveries(job)), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("out_partition="))
    assert folders == [f"out_partition={p}" for p in range(4)]
    records = sinks.read_records(spark, out).collect()
    deliveries = job.deliveries.collect()
    assert len(records) == len(deliveries)
    ids = set()
    for r in records:
        value = json.loads(r["value"])
        assert set(value) == MEMBERS
        assert r["key"] == value["subscriberId"]
        assert r["out_partition"] == value["partition"] % 4
        ids.add(value["deliveryId"])
    assert len(ids) == len(records)
    again = {json.loads(r["value"])["deliveryId"] for r in
             sinks.to_records(sinks.routed_deliveries(Enrichment.from_tables(spark, tables))).collect()}
    assert again == ids


def test_job_writes_deliveries_and_quarantine(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-", dir="/tmp"), "job")
    returned = core.enrich_posts(spark, tables, path=out).collect()
    written = [json.loads(r["value"]) for r in sinks.read_records(spark, f"{out}/deliveries").collect()]
    keys = ("seq", "subscriberId", "subscriptionCategory", "title", "tier")
    assert sorted((repr([v[k] for k in keys]) for v in written)) == sorted(
        repr([r[k] for k in ("seq", "subscriber_id", "subscription_category", "title", "tier")]) for r in returned)
    rejects = sorted(map(repr, core.feed_rejects(spark, tables).collect()))
    assert rejects == sorted(map(repr, spark.read.parquet(f"{out}/quarantine").collect()))
    core.subscription_scan(spark, tables, quarantine=f"{out}/subscriptions")
    assert sorted(map(repr, spark.read.parquet(f"{out}/subscriptions").collect())) == [
        r for r in rejects if "feed='subscription'" in r]


def test_dedup_of_replayed_records(spark, tables):
    records = sinks.to_records(sinks.routed_deliveries(Enrichment.from_tables(spark, tables)))
    # A replayed write of one output partition.
    replayed = records.unionByName(records.where(records["out_partition"] == 1))
    assert sorted(tuple(r) for r in sinks.dedup_records(replayed).collect()) == sorted(
        tuple(r) for r in records.collect())


def test_records_are_written_where_they_lie(spark):
    rows = spark.range(0, 600, 1, 6).selectExpr("cast(id as string) key", "'{}' value", "cast(id % 3 as int) out_partition")
    out = os.path.join(tempfile.mkdtemp(prefix="sink-", dir="/tmp"), "records")
    before = spark.conf.get(sinks.OPEN_FILES)
    sinks.write_records(rows, out)
    assert spark.conf.get(sinks.OPEN_FILES) == before
    # Each of the six tasks writes its own file to each folder: nothing was shuffled.
    assert [len([f for f in os.listdir(f"{out}/out_partition={p}") if f.endswith(".json.gz")]) for p in range(3)] == [6, 6, 6]
    assert sorted(tuple(r) for r in sinks.read_records(spark, out).collect()) == sorted(tuple(r) for r in rows.collect())


def test_dedup_brings_records_together_by_version(spark):
    rows = [("a", '{"deliveryId": "x", "seq": 1}', 0), ("b", '{"deliveryId": "y", "seq": 1}', 0)]
    kept = sinks.dedup_records(spark.createDataFrame(rows * 2, sinks.RECORD_SCHEMA))
    assert "hashpartitioning(__place" in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, kept.collect())) == rows


def test_deliveries_are_joined_with_their_posts_once(spark, data_dir):
    """What the job returns is read from what it stored for the records, not joined again."""
    out = core.enrich_posts(spark, f"{data_dir}/sf0.001")
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
