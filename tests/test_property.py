"""Random event logs: the Spark job equals the sequential model on each of them."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from builders import patch, raw_rows
from tidings.plans.enrich import DELIVERY_COLUMNS, Enrichment

POSTS = ["p1", "p2", "p3"]
CATS = ["tech", "art", "Tech"]
SUBS = ["s1", "s2", "s3", "s4"]
STATUSES = ["Published", "Draft", "published", None]
SUB_STATUSES = ["SUBSCRIBED", "UNSUBSCRIBED", None, "PENDING", "unsubscribed"]

post_event = st.one_of(
    st.builds(lambda p, c, s, t: ("post", None, {"id": p, "title": t, "category": c, "status": s}),
              st.sampled_from(POSTS), st.sampled_from(CATS + [None]), st.sampled_from(STATUSES),
              st.sampled_from(["A", "B", None])),
    st.builds(lambda p, field, v: ("post", None, patch({"$set": {"id": p, field: v}})),
              st.sampled_from(POSTS), st.sampled_from(["title", "status", "category"]),
              st.sampled_from(["Published", "X", "tech", "art"])),
)
sub_event = st.builds(lambda k, s, c, status: ("sub", k, {"subscriberId": s, "category": c, "status": status}),
                      st.sampled_from(CATS), st.sampled_from(SUBS), st.sampled_from(CATS), st.sampled_from(SUB_STATUSES))
profile_event = st.one_of(
    st.builds(lambda s, p: ("prof", s, {"subscriberId": s, "name": s.upper(), "partition": p}),
              st.sampled_from(SUBS), st.sampled_from([0, 1, 5, -3, "7", None])),
    st.builds(lambda s: ("prof", s, None), st.sampled_from(SUBS)),
)
logs = st.lists(st.one_of(post_event, sub_event, profile_event), min_size=1, max_size=40)


def _split(events):
    feeds = {"post": [], "sub": [], "prof": []}
    for seq, (feed, key, value) in enumerate(events, start=1):
        feeds[feed].append((seq, key, value))
    return feeds


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(logs)
def test_random_logs_match_model(spark, events):
    feeds = _split(events)
    dfs = {k: raw_rows(spark, v) for k, v in feeds.items()}
    got = Enrichment(dfs["post"], dfs["sub"], dfs["prof"], staged=False).deliveries.select(*DELIVERY_COLUMNS)

    def rows(items):
        return [{"seq": s, "key": None if k is None else k.encode(),
                 "value": None if v is None else json.dumps(v).encode()} for s, k, v in items]

    expected = model.run(rows(feeds["post"]), rows(feeds["sub"]), rows(feeds["prof"]))["deliveries"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
