"""Stored tables give the same result whatever the order of the batches, and touch only what a batch concerns."""

import tempfile

import pytest

from tidings.operators import posts, subscribers
from tidings.plans import tables
from tidings.plans.enrich import Enrichment


@pytest.fixture(scope="module")
def job(spark, data_dir):
    return Enrichment.from_tables(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("kind", ["profiles", "posts"])
def test_batches_in_any_order(spark, job, kind):
    changes, upsert = {"profiles": (job.profile_changes, tables.upsert_profiles), "posts": (job.changes, tables.upsert_posts)}[kind]
    want = (subscribers.subscriber_table(changes).select(*subscribers.TABLE_COLUMNS) if kind == "profiles"
            else posts.merge_posts(changes))
    cut = changes.approxQuantile("seq", [0.5], 0.0)[0]
    folder = tempfile.mkdtemp(prefix=f"{kind}-", dir="/tmp")
    for part in (f"seq > {cut}", f"seq <= {cut}", f"seq > {cut}"):  # the newer half first, and once more
        got = upsert(spark, folder, changes.where(part))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []
