"""The whole job on the odd tables (nulls, copies, repeated keys) against the model."""

import os

import pytest

import model
from tidings.plans.core import audience_lists
from tidings.plans.enrich import DELIVERY_COLUMNS, Enrichment


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "sf0.001")
    return path


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    return model.run(*(model.rows_of(spark, f"{odd_dir}/{t}.parquet")
                       for t in ("post_feed", "subscription_feed", "subscriber_feed")))


@pytest.fixture(scope="module")
def job(spark, odd_dir):
    return Enrichment.from_tables(spark, odd_dir)


def _same(got, exp):
    got = [tuple(r) for r in got]
    assert len(got) == len(set(got)), "repeated rows"
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_changes(job, expected):
    _same(job.changes.select("seq", "kind", "id", "title", "text", "author", "category", "status").collect(),
          expected["changes"])


def test_versions(job, expected):
    _same(job.versions.select("seq", "id", "version", "title", "text", "author", "category", "status").collect(),
          expected["versions"])


def test_lists_and_audiences(job, expected):
    _same(audience_lists(job).collect(), expected["join_subscriptions"])


def test_deliveries(job, expected):
    _same(job.deliveries.select(*DELIVERY_COLUMNS).collect(), expected["deliveries"])


def test_rejects(job, expected):
    _same(job.rejects.select("feed", "seq", "reason").collect(), expected["rejects"])


def test_current_state(job, expected):
    posts = {r["id"]: (r["versions"], r["title"], r["status"]) for r in job.current_posts.collect()}
    assert posts == {k: (expected["counts"][k], v["title"], v["status"]) for k, v in expected["posts"].items()}
    profiles = {r["subscriber_id"]: r["partition"] for r in job.profiles.collect()}
    assert profiles == {k: v["partition"] for k, v in expected["profiles"].items()}
