"""Estimates of reach are built from few sketches."""

from tidings.plans import approx


def test_rows_of_a_group_come_together_before_the_sketches(spark):
    rows = spark.range(0, 900, 1, 9).selectExpr("cast(id % 3 as string) day", "cast(id as string) subscriber_id")
    reach = approx._reach(rows, "day", approx.DAILY_RSD)
    plan = reach._jdf.queryExecution().executedPlan().toString()
    assert "pmod(xxhash64(subscriber_id" in plan and plan.count("Exchange hashpartitioning(day") == 2
    assert all(abs(r["reach_estimate"] - 300) <= 6 for r in reach.collect())
