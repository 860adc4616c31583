"""Plan shape: no cartesian products, no nested-loop joins, no Python in batch jobs."""

import os
import re

import pytest

from tidings.plans import approx, core, quality, reports
from tidings.plans.core import audience_lists
from tidings.plans.enrich import Enrichment

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_job_plan_without_stages(spark, tables):
    job = Enrichment.from_tables(spark, tables)
    job.staged = False
    for df in (job.deliveries, job.rejects, audience_lists(job)):
        plan = _physical(df)
        for bad in FORBIDDEN:
            assert bad not in plan


@pytest.mark.parametrize("query", [
    core.enrich_posts, core.join_subscriptions, reports.deliveries_rollup, reports.edit_sessions,
    reports.category_cooccurrence, quality.hot_key_report, quality.dropped_audience,
    approx.approx_top_categories, approx.delivery_audit_sample,
])
def test_query_plans(spark, tables, query):
    plan = _physical(query(spark, tables))
    for bad in FORBIDDEN:
        assert bad not in plan


def test_decoding_reads_only_needed_columns(spark, tables):
    job = Enrichment.from_tables(spark, tables)
    job.staged = False
    plan = _physical(job.versions)
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,value:binary>" in plan


def test_repeats_are_counted_where_deliveries_lie(spark, tables):
    plan = re.sub(r"#\d+L?", "", _physical(reports.repeat_deliveries(spark, tables)))
    assert "hashpartitioning(id, subscriber_id," in plan and "hashpartitioning(id, subscriber_id, seq" not in plan
