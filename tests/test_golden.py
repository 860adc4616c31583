"""A hand-made 21-event story exercising every rule of the enrichment job."""

import pytest

from builders import patch, raw_rows
from tidings.plans.enrich import Enrichment


def prof(sid, partition):
    return {"subscriberId": sid, "name": sid.upper(), "email": f"{sid}@example.org", "partition": partition,
            "language": "en", "tier": "free"}


def sub(sid, cat, status="SUBSCRIBED"):
    return {"subscriberId": sid, "category": cat, "status": status}


@pytest.fixture(scope="module")
def job(spark):
    posts = raw_rows(spark, [
        (3, None, {"id": "p0", "title": "Early", "category": "tech", "status": "Published"}),
        (9, None, {"id": "p1", "title": "A", "category": "tech", "status": "Draft"}),
        (10, None, patch({"$set": {"id": "p1", "status": "Published"}})),
        (12, None, patch({"$set": {"id": "p1", "title": "B"}})),
        (15, None, patch({"$set": {"id": "p1", "title": "C"}})),
        (18, None, patch({"$set": {"id": "p1", "category": "art"}})),
        (19, None, patch({"$set": {"id": "p1", "status": "published"}})),
        (21, None, patch({"$set": {"id": "p0"}})),
    ])
    subs = raw_rows(spark, [
        (4, "tech", sub("s1", "tech")), (5, "tech", sub("s1", "tech")), (6, "tech", sub("s2", "tech", None)),
        (7, "tech", sub("s3", "tech")), (8, "art", sub("s2", "art", "UNSUBSCRIBED")),
        (11, "tech", sub("s1", "tech", "UNSUBSCRIBED")), (16, "art", sub("s1", "art")), (20, "tech", sub("s1", "tech")),
    ])
    profiles = raw_rows(spark, [
        (1, "s1", prof("s1", 0)), (2, "s2", prof("s2", 5)), (13, "s3", prof("s3", 2)), (14, "s2", None),
        (17, "s1", prof("s1", 7)),
    ])
    return Enrichment(posts, subs, profiles, n=4, staged=False)


def test_seven_deliveries(job):
    got = sorted((r["seq"], r["id"], r["title"], r["category"], r["subscriber_id"], r["partition"], r["position"])
                 for r in job.deliveries.collect())
    assert got == sorted([
        (10, "p1", "A", "tech", "s1", 0, 1),
        (10, "p1", "A", "tech", "s2", 1, 2),
        (12, "p1", "B", "tech", "s2", 1, 1),
        (15, "p1", "C", "tech", "s3", 2, 2),
        (18, "p1", "C", "art", "s1", 3, 1),
        (21, "p0", "Early", "tech", "s3", 2, 2),
        (21, "p0", "Early", "tech", "s1", 3, 3),
    ])


def test_final_lists(job):
    from tidings.operators.subscriptions import active_subscriptions
    got = sorted(tuple(r) for r in active_subscriptions(job.intervals).collect())
    assert got == [("art", 1, "s1", "art", 16), ("tech", 1, "s2", "tech", 6), ("tech", 2, "s3", "tech", 7),
                   ("tech", 3, "s1", "tech", 20)]
