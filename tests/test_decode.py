"""Decoding of post change events: one case per shape and failure."""

import pytest

from builders import after, key_event, patch, raw_rows
from tidings.operators import cdc

H = "5a0000000000000000000001"

CASES = [
    ({"id": "p1", "title": "A"}, ("flat", "p1", "A", None)),
    ({"id": "p1", "payload": {"_id": "p2"}}, ("flat", "p1", None, None)),
    (key_event("p1"), ("key", "p1", None, None)),
    ({"payload": {"_id": 42}}, ("key", "42", None, None)),
    (key_event({"_id": {"$oid": H}}), ("key", H, None, None)),
    (key_event({"$oid": H}), ("key", H, None, None)),
    (key_event({"$numberLong": "77"}), ("key", "77", None, None)),
    (key_event({"x": 1}), ("reject", "missing_id")),
    ({"payload": {"_id": "p1", "after": "{}"}}, ("key", "p1", None, None)),
    (after({"id": "p1", "_id": "p2", "extra": 1}), ("after", "p1", None, None)),
    (after({"_id": {"$oid": H}, "title": 7}), ("after", H, "7", None)),
    (after({"_id": {"$oid": H}, "title": {"a": [1, 2]}, "status": True}), ("after", H, '{"a":[1,2]}', "true")),
    (after({"title": "A"}), ("reject", "missing_id")),
    ({"payload": {"after": '{"id": "p1"}', "patch": '{"$set": {"id": "p9"}}'}}, ("after", "p1", None, None)),
    (patch({"$set": {"id": "p1", "status": "Published"}}), ("patch", "p1", None, "Published")),
    (patch({"$set": {"_id": "p1", "title": None}, "$unset": {"text": 1}}), ("patch", "p1", None, None)),
    (patch({"$set": {"id": "p1", "title": 7}}), ("reject", "non_string_patch")),
    (patch({"$set": {"title": "B"}}), ("reject", "missing_id")),
    (patch({"_id": "p1", "title": "B"}), ("reject", "missing_id")),
    ({}, ("reject", "incomplete")),
    ({"payload": {}}, ("reject", "incomplete")),
    ({"payload": {"op": "d", "filter": '{"_id": {"$oid": "x"}}'}}, ("reject", "incomplete")),
    ("{bad", ("reject", "malformed")),
    ('{"id": "p1"', ("reject", "malformed")),
    ("[1, 2]", ("reject", "malformed")),
    ('{"id": "p1"} trailing', ("reject", "malformed")),
    ('{"id": "p1"}, {"id": "p2"}', ("reject", "malformed")),
    ('{"id": "p1"}]x', ("reject", "malformed")),
    ('{"id": "p1"}, {"__end": true}] [', ("reject", "malformed")),
    ("", ("reject", "malformed")),
    ({"payload": {"after": '{"id": "p1"} x'}}, ("reject", "malformed")),
    ({"id": "p1", "payload": "text"}, ("flat", "p1", None, None)),
    ({"payload": "text"}, ("reject", "incomplete")),
    ("{'id': 'p1'}", ("reject", "malformed")),
    ({"payload": {"after": "{bad"}}, ("reject", "malformed")),
    ({"payload": {"patch": "[1]"}}, ("reject", "malformed")),
    (b"\xff\xfe{", ("reject", "malformed")),
    (None, ("reject", "null_value")),
    ({"id": "p1", "status": "Published ", "category": "  Tech"}, ("flat", "p1", None, "Published ")),
]


@pytest.fixture(scope="module")
def decoded(spark):
    raw = raw_rows(spark, [(i + 1, None, v) for i, (v, _) in enumerate(CASES)])
    return {r["seq"]: r for r in cdc.decode_posts(raw).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(decoded, i):
    value, expected = CASES[i]
    row = decoded[i + 1]
    if expected[0] == "reject":
        assert (row["reason"], row["kind"], row["id"]) == (expected[1], None, None), value
    else:
        kind, pid, title, status = expected
        assert row["reason"] is None, value
        assert (row["kind"], row["id"], row["title"], row["status"]) == (kind, pid, title, status), value


def test_every_row_once(spark, decoded):
    assert len(decoded) == len(CASES)
    accepted = [r for r in decoded.values() if r["reason"] is None]
    assert all(r["id"] is not None for r in accepted)


def test_patch_id_from_key_is_opt_in(spark):
    h = "65e2b7c0a1f3d9e84c0b0f11"
    key = {"payload": {"_id": '{"_id": {"$oid": "%s"}}' % h}}
    raw = raw_rows(spark, [(1, key, patch({"$set": {"title": "B"}})),
                           (2, {"id": "p9"}, patch({"$set": {"status": "Draft"}})),
                           (3, None, patch({"$set": {"title": "C"}}))])
    default = {r["seq"]: (r["id"], r["reason"]) for r in cdc.decode_posts(raw).collect()}
    assert default == {1: (None, "missing_id"), 2: (None, "missing_id"), 3: (None, "missing_id")}
    opted = {r["seq"]: (r["id"], r["reason"]) for r in cdc.decode_posts(raw, patch_id_from_key=True).collect()}
    assert opted == {1: (h, None), 2: ("p9", None), 3: (None, "missing_id")}


def test_text_after_a_closing_bracket_in_the_other_feeds(spark):
    from tidings.operators import subscribers, subscriptions

    raw = raw_rows(spark, [(1, "k", '{"subscriberId": "u", "category": "c"}]x'), (2, "k", '{"subscriberId": "u", "category": "c"}')])
    for decode in (subscribers.decode_subscribers, subscriptions.decode_subscriptions):
        assert {r["seq"]: r["reason"] for r in decode(raw).collect()} == {1: "malformed", 2: None}
