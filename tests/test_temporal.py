"""As-of joins with hot keys: audiences ranked in stretches, long profile histories on pages."""

import datetime
import random

import pytest

from tidings.operators.temporal import attach_profiles, fan_out

START = datetime.datetime(2024, 1, 1)
INTERVALS = ("sub_key string, subscriber_id string, category string, valid_from long, valid_to long, "
             "valid_from_ts timestamp, valid_to_ts timestamp")
CHANGES = ("seq long, ts timestamp, subscriber_id string, deleted boolean, name string, email string, "
           "language string, tier string, partition int")


def at(seq):
    return None if seq is None else START + datetime.timedelta(seconds=7 * seq)


@pytest.mark.parametrize("stretch", [1, 5, 4096])
def test_positions_do_not_depend_on_the_stretch(spark, stretch):
    rng = random.Random(stretch)
    versions = [(s, at(s), rng.choice("aab")) for s in range(0, 300, 7)]
    entries = []
    for n in range(60):
        start = rng.randrange(300)
        end = rng.choice([None, start + 1 + rng.randrange(200)])
        entries.append((rng.choice("aac"), f"s{n}", rng.choice("xy"), start, end, at(start), at(end)))
    # Two entries that one event put on the list share its seq.
    entries += [("a", "twin", c, 50, None, at(50), None) for c in "yx"]
    expected = set()
    for seq, _, category in versions:
        present = sorted((e[3], e[1], e[2]) for e in entries
                         if e[0] == category and e[3] < seq and (e[4] is None or seq <= e[4]))
        expected |= {(seq, sid, cat, place) for place, (_, sid, cat) in enumerate(present, 1)}
    got = fan_out(spark.createDataFrame(versions, "seq long, ts timestamp, category string"),
                  spark.createDataFrame(entries, INTERVALS), rank_stretch=stretch)
    rows = [tuple(r) for r in got.select("seq", "subscriber_id", "subscription_category", "position").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


@pytest.mark.parametrize("block", [1, 3, 128])
def test_deliveries_are_not_shuffled_by_the_fan_out(spark, block):
    versions = [(s, at(s), "a") for s in range(10, 20)]
    entries = [("a", f"s{n}", "x", n, 15 if n % 2 else None, at(n), at(15) if n % 2 else None) for n in range(4)]
    out = fan_out(spark.createDataFrame(versions, "seq long, ts timestamp, category string"),
                  spark.createDataFrame(entries, INTERVALS), version_block=block)
    places = {(seq, f"s{n}"): place for seq in range(10, 20)
              for place, n in enumerate((n for n in range(4) if seq <= 15 or n % 2 == 0), 1)}
    assert {(r["seq"], r["subscriber_id"]): r["position"] for r in out.collect()} == places
    plan = out._jdf.queryExecution().executedPlan().toString()
    ranked = plan[plan.index("row_number()"):]
    assert "Exchange" not in ranked[:ranked.index("Generate")]


@pytest.mark.parametrize("page", [1, 4, 64])
def test_profiles_as_of_each_row(spark, page):
    rng = random.Random(page)
    seqs = rng.sample(range(400), 250)
    changes = [(s, at(s), "busy" if n % 3 else f"s{n % 9}", rng.random() < 0.2, f"n{s}", None, None, None, n)
               for n, s in enumerate(seqs[:150])]
    rows = [(s, rng.choice(["busy", "s0", "s3", "stranger"]), n) for n, s in enumerate(seqs[150:])] * 2
    expected = []
    for seq, who, extra in rows:
        before = [c for c in changes if c[2] == who and c[0] < seq]
        expected.append((seq, who, extra, max(before)[0] if before else None, max(before)[3] if before else None))
    got = attach_profiles(spark.createDataFrame(rows, "seq long, subscriber_id string, extra int"),
                          spark.createDataFrame(changes, CHANGES), page_changes=page)
    found = got.select("seq", "subscriber_id", "extra", "profile_state.seq", "profile_state.deleted").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_rows_are_shuffled_once_for_profiles(spark):
    rows = spark.range(1000).selectExpr("id AS seq", "string(id % 7) AS subscriber_id", "uuid() AS payload")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = attach_profiles(rows, spark.createDataFrame([], CHANGES))._jdf.queryExecution().optimizedPlan().toString()
        physical = attach_profiles(rows, spark.createDataFrame([], CHANGES))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("uuid(") == 1
    side = physical[physical.index("Range (") - 600:physical.index("Range (")]
    assert side.count("Exchange hashpartitioning(subscriber_id") == 1


def test_versions_take_further_columns_along(spark):
    versions = [(s, at(s), "a", f"post-{s % 3}", None if s % 2 else s) for s in range(10, 20)]
    out = fan_out(spark.createDataFrame(versions, "seq long, ts timestamp, category string, id string, mark long"),
                  spark.createDataFrame([("a", "s", "x", 1, 15, at(1), at(15))], INTERVALS))
    found = {tuple(r) for r in out.select("seq", "ts", "id", "mark").collect()}
    assert found == {(s, ts, post, mark) for s, ts, _, post, mark in versions if s <= 15}
