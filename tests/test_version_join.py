"""Fanned-out rows meet their versions without being broadcast."""

from tidings.operators.temporal import with_versions


def test_rows_are_merged_with_their_versions(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (3, "a")], "seq long, subscriber_id string")
    versions = spark.createDataFrame([(1, "p"), (2, "q")], "seq long, id string")
    joined = with_versions(rows, versions)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert sorted(map(tuple, joined.collect())) == [(1, "a", "p"), (1, "b", "p")]
