"""Reports against brute-force counts over the sequential model's output."""

import collections
import datetime as dt
import math
import os

import pytest

import model
from builders import after, raw_rows
from tidings.plans import approx, quality, reports
from tidings.plans.enrich import Enrichment


@pytest.fixture(scope="module")
def tables(data_dir):
    path = os.path.join(data_dir, "odd")
    return path if os.path.isdir(path) else os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def feeds(spark, tables):
    return {t: model.rows_of(spark, f"{tables}/{t}.parquet")
            for t in ("post_feed", "subscription_feed", "subscriber_feed")}


@pytest.fixture(scope="module")
def m(feeds):
    return model.run(feeds["post_feed"], feeds["subscription_feed"], feeds["subscriber_feed"])


@pytest.fixture(scope="module")
def post_ts(feeds):
    return {r["seq"]: r["ts"] for r in feeds["post_feed"]}


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Delivery rows of the model: (seq, id, title, text, author, category, status,
# subscriber_id, subscription_category, position, name, email, language, tier, partition)


def test_deliveries_per_partition(spark, tables, m):
    acc = collections.defaultdict(lambda: [0, set(), set()])
    for d in m["deliveries"]:
        a = acc[d[14]]
        a[0] += 1
        a[1].add(d[7])
        a[2].add(d[1])
    want = sorted((p, a[0], len(a[1]), len(a[2])) for p, a in acc.items())
    assert _as_set(reports.deliveries_per_partition(spark, tables)) == want


def test_repeat_deliveries(spark, tables, m):
    acc = collections.defaultdict(list)
    for d in m["deliveries"]:
        acc[(d[1], d[7])].append(d[0])
    want = sorted((k[0], k[1], len(v), len(set(v)), min(v), max(v)) for k, v in acc.items() if len(v) >= 2)
    assert _as_set(reports.repeat_deliveries(spark, tables)) == sorted(want, key=repr)


def test_top_posts_by_reach(spark, tables, m):
    acc = collections.defaultdict(lambda: [set(), 0])
    for d in m["deliveries"]:
        acc[d[1]][0].add(d[7])
        acc[d[1]][1] += 1
    ranked = sorted(((i, len(a[0]), a[1]) for i, a in acc.items()), key=lambda x: (-x[1], -x[2], x[0]))[:10]
    want = [(k + 1,) + r for k, r in enumerate(ranked)]
    got = sorted(tuple(r) for r in reports.top_posts_by_reach(spark, tables).collect())
    assert got == want


def test_rollup_levels(spark, tables, m):
    rows = [tuple(r) for r in reports.deliveries_rollup(spark, tables).collect()]
    total = [r for r in rows if r[0] == 3]
    assert total == [(3, None, None, None, len(m["deliveries"]), len({d[7] for d in m["deliveries"]}))]
    per_part = collections.Counter(d[14] for d in m["deliveries"])
    assert {r[1]: r[4] for r in rows if r[0] == 2} == dict(per_part)
    leaf = collections.Counter((d[14], d[13], d[12]) for d in m["deliveries"])
    assert {(r[1], r[2], r[3]): r[4] for r in rows if r[0] == 0} == dict(leaf)


def test_hourly_versions(spark, tables, m, post_ts):
    acc = collections.defaultdict(lambda: [0, 0, set()])
    for v in m["versions"]:
        hour = _utc(post_ts[v[0]]).replace(minute=0, second=0, microsecond=0)
        acc[hour][0] += 1
        acc[hour][1] += v[7] == "Published"
        acc[hour][2].add(v[1])
    want = sorted((h, a[0], a[1], len(a[2])) for h, a in acc.items())
    got = sorted((_utc(r[0]),) + tuple(r[1:]) for r in reports.hourly_versions(spark, tables).collect())
    assert got == want


def test_edit_sessions(spark, tables, m, post_ts):
    by_id = collections.defaultdict(list)
    for v in m["versions"]:
        by_id[v[1]].append((v[0], _utc(post_ts[v[0]]), v[7] == "Published"))
    want = []
    for pid, rows in by_id.items():
        rows.sort()
        cur = None
        for seq, ts, pub in rows:
            if cur is None or (ts - cur[2]).total_seconds() > 1800:
                if cur:
                    want.append((pid, cur[1], cur[2], cur[3], cur[4]))
                cur = [pid, ts, ts, 0, False]
            cur[2] = ts
            cur[3] += 1
            cur[4] = cur[4] or pub
        want.append((pid, cur[1], cur[2], cur[3], cur[4]))
    got = [(r[0], _utc(r[1]), _utc(r[2]), r[3], r[4]) for r in reports.edit_sessions(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dropped_audience(spark, tables, m):
    assert _as_set(quality.dropped_audience(spark, tables)) == sorted(m["dropped"], key=repr)


def test_unpublished_after_delivery(spark, tables, m):
    acc = collections.defaultdict(list)
    for d in m["deliveries"]:
        acc[d[1]].append(d[0])
    want = sorted((i, m["posts"][i]["status"], len(s), max(s)) for i, s in acc.items()
                  if m["posts"][i]["status"] != "Published")
    assert _as_set(reports.unpublished_after_delivery(spark, tables)) == sorted(want, key=repr)


def test_approximate_reach_within_bounds(spark, tables, m):
    exact = collections.defaultdict(set)
    for d in m["deliveries"]:
        exact[d[5]].add(d[7])
    got = {r[0]: r[1] for r in approx.approx_reach_per_category(spark, tables).collect()}
    assert set(got) == set(exact)
    for cat, subs in exact.items():
        assert abs(got[cat] - len(subs)) <= 0.05 * len(subs)


def test_top_categories_bounds(spark, tables, m):
    counts = collections.Counter(d[5] for d in m["deliveries"])
    total = sum(counts.values())
    got = {r[0]: r[1] for r in approx.approx_top_categories(spark, tables).collect()}
    for cat, c in counts.items():
        if c >= 0.01 * total:
            assert cat in got
        if c < 0.005 * total:
            assert cat not in got
        if cat in got:
            assert c <= got[cat] <= c + 0.005 * total


def test_audience_percentiles(spark, tables, m):
    values = sorted(r[3] for r in m["join_subscriptions"])
    row = approx.approx_audience_percentiles(spark, tables).first()
    n = len(values)
    assert row["versions"] == n and row["max_audience"] == values[-1]
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert v in values
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert below <= math.ceil(q * n) + 0.01 * n and upto >= math.ceil(q * n) - 0.01 * n


def test_audit_sample_is_reproducible_subset(spark, tables):
    a = _as_set(approx.delivery_audit_sample(spark, tables, f=0.2, seed=3))
    b = _as_set(approx.delivery_audit_sample(spark, tables, f=0.2, seed=3))
    full = set(tuple(r) for r in Enrichment.from_tables(spark, tables).deliveries.drop("ts").collect())
    assert a == b and set(a) <= full and len(set(a)) == len(a)
    mean = 0.2 * len(full)
    assert abs(len(a) - mean) <= 4 * math.sqrt(len(full) * 0.2 * 0.8) + 1


def test_post_id_aliases_groups_chains(spark, tmp_path):
    # Made-up documents whose id and _id disagree, forming the chains a-b-c and d-e.
    rows = [(1, None, after({"id": "a", "_id": {"$oid": "b"}})), (2, None, after({"id": "c", "_id": "b"})),
            (3, None, after({"id": "e", "_id": {"$oid": "d"}})), (4, None, after({"id": "f", "_id": "f"})),
            (5, None, after({"id": "g"}))]
    posts = raw_rows(spark, rows)
    for name, df in (("post_feed", posts), ("subscription_feed", raw_rows(spark, [])),
                     ("subscriber_feed", raw_rows(spark, []))):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted(tuple(r) for r in quality.post_id_aliases(spark, str(tmp_path)).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2)]


def _accepted_subscriptions(feeds):
    out = []
    for r in model.dedup(feeds["subscription_feed"]):
        d = model.decode_subscription(r["key"], r["value"])
        if d[0] == "ok":
            out.append((r["seq"],) + d[1:])
    return out


def test_status_profile(spark, tables, m, feeds):
    want = collections.Counter(("post", c[7]) for c in m["changes"] if c[7] is not None)
    want.update(("subscription", e[4]) for e in _accepted_subscriptions(feeds))
    got = {(r[0], r[1]): r[2] for r in quality.status_profile(spark, tables).collect()}
    assert got == dict(want)


def test_category_variants(spark, tables, m, feeds):
    raw = collections.defaultdict(lambda: [0, 0])
    for v in m["versions"]:
        if v[6] is not None:
            raw[v[6]][0] += 1
    for e in _accepted_subscriptions(feeds):
        raw[e[1]][1] += 1
    groups = collections.defaultdict(set)
    for value in raw:
        groups[value.strip().lower()].add(value)
    want = sorted((value.strip().lower(), value, raw[value][0], raw[value][1])
                  for norm, values in groups.items() if len(values) >= 2 for value in values)
    assert sorted(tuple(r) for r in quality.category_variants(spark, tables).collect()) == want


def test_late_event_report(spark, tables, feeds):
    want = set()
    for name, rows in feeds.items():
        for r in model.dedup(rows):
            text = model.utf8(r["value"])
            try:
                v = model.parse_object(text)
            except model.Malformed:
                continue
            if name == "post_feed":
                ms = (v.get("payload") or {}).get("ts_ms") if isinstance(v.get("payload"), dict) else None
                if not isinstance(ms, int) or isinstance(ms, bool):
                    continue
                src = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            else:
                s = v.get("updatedAt")
                if not isinstance(s, str):
                    continue
                try:
                    src = dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
                    src = src.replace(tzinfo=None)
                except ValueError:
                    continue
            lag = (_utc(r["ts"]) - src).total_seconds()
            if lag > 3600:
                want.add((name, r["seq"]))
    got = {(r[0], r[1]) for r in quality.late_event_report(spark, tables).collect()}
    assert got == want


def test_publish_latency(spark, tables, m, post_ts):
    first, first_pub = {}, {}
    for v in sorted(m["versions"]):
        first.setdefault(v[1], v[0])
        if v[7] == "Published":
            first_pub.setdefault(v[1], v[0])
    want = sorted((i, first[i], s, round((_utc(post_ts[s]) - _utc(post_ts[first[i]])).total_seconds(), 3))
                  for i, s in first_pub.items())
    got = sorted((r[0], r[1], r[2], round(r[3], 3)) for r in reports.publish_latency(spark, tables).collect())
    assert got == want


def test_hot_key_report(spark, tables, m, feeds):
    counts = {"post": collections.Counter(c[2] for c in m["changes"]),
              "subscription": collections.Counter(e[1] for e in _accepted_subscriptions(feeds)),
              "subscriber": collections.Counter(bytes(r["key"]).decode("utf-8", "replace")
                                                for r in model.dedup(feeds["subscriber_feed"]) if r["key"] is not None)}
    want = set()
    for feed, c in counts.items():
        total = sum(c.values())
        want |= {(feed, k, n) for k, n in c.items() if n / total >= 0.01}
    got = {(r[0], r[1], r[2]) for r in quality.hot_key_report(spark, tables).collect()}
    assert got == want


def _intervals(feeds):
    """Membership intervals from a plain replay: (sub_key, sid, cat, from_seq, from_ts, to_seq, to_ts)."""
    ts = {r["seq"]: r["ts"] for r in feeds["subscription_feed"]}
    open_, done = {}, []
    for seq, key, sid, cat, status in _accepted_subscriptions(feeds):
        entry = (key, sid, cat)
        if status == "UNSUBSCRIBED":
            if entry in open_:
                start = open_.pop(entry)
                done.append(entry + (start, ts[start], seq, ts[seq]))
        elif entry not in open_:
            open_[entry] = seq
    done += [entry + (start, ts[start], None, None) for entry, start in open_.items()]
    return done, ts


def test_subscription_churn_daily(spark, tables, feeds):
    intervals, ts = _intervals(feeds)
    def day(t):
        return _utc(t).date()

    joins = collections.Counter(day(i[4]) for i in intervals)
    leaves = collections.Counter(day(i[6]) for i in intervals if i[5] is not None)
    days = [day(ts[e[0]]) for e in _accepted_subscriptions(feeds)]
    want, live, d = [], 0, min(days)
    while d <= max(days):
        live += joins[d] - leaves[d]
        want.append((d, joins[d], leaves[d], live))
        d += dt.timedelta(days=1)
    assert sorted(tuple(r) for r in reports.subscription_churn_daily(spark, tables).collect()) == want


def test_pending_audience(spark, tables, m):
    lists = m["lists"]
    profiles = m["profiles"]
    want = []
    for pid, post in m["posts"].items():
        if post["status"] == "Published" or post["category"] is None:
            continue
        members = [e for e in lists.get(post["category"], []) if e[0] in profiles]
        want.append((pid, post["category"], post["status"], len(members),
                     sum(1 for e in members if profiles[e[0]]["partition"] is not None)))
    assert sorted(tuple(r) for r in reports.pending_audience(spark, tables).collect()) == sorted(want, key=repr)


def test_schema_drift_report(spark, tables, feeds):
    known = {"id", "_id", "title", "text", "author", "category", "status"}
    want = collections.Counter()
    for r in model.dedup(feeds["post_feed"]):
        d = model.decode_post(r["value"])
        if d[0] == "reject" or d[0] == "key":
            continue
        top = model.parse_object(model.utf8(r["value"]))
        if d[0] == "flat":
            doc = top
        elif d[0] == "after":
            doc = model.parse_object(model.json_text(top["payload"]["after"]))
        else:
            doc = model.parse_object(model.json_text(top["payload"]["patch"]))["$set"]
        for name in set(doc) - known:
            want[(d[0], name)] += 1
    got = {(r[0], r[1]): r[2] for r in quality.schema_drift_report(spark, tables).collect()}
    assert got == dict(want)


def test_deleted_posts(spark, tables, m, feeds):
    deletes = {}
    for r in model.dedup(feeds["post_feed"]):
        try:
            v = model.parse_object(model.utf8(r["value"]))
        except model.Malformed:
            continue
        p = v.get("payload")
        if not isinstance(p, dict) or p.get("op") != "d" or not isinstance(p.get("filter"), str):
            continue
        try:
            f = model.parse_object(p["filter"])
        except model.Malformed:
            continue
        oid = f.get("_id", {}).get("$oid") if isinstance(f.get("_id"), dict) else None
        if oid is not None:
            deletes[oid] = max(deletes.get(oid, 0), r["seq"])
    want = []
    for pid, s in deletes.items():
        later = sum(1 for v in m["versions"] if v[1] == pid and v[0] > s)
        after = sum(1 for d in m["deliveries"] if d[1] == pid and d[0] > s)
        status = m["posts"][pid]["status"] if pid in m["posts"] else None
        want.append((pid, s, later, after, status))
    assert sorted(tuple(r) for r in quality.deleted_posts(spark, tables).collect()) == sorted(want, key=repr)


def test_author_activity(spark, tables, m):
    acc = collections.defaultdict(lambda: [set(), 0, 0, 0])
    for v in m["versions"]:
        a = acc[v[5]]
        a[0].add(v[1])
        a[1] += 1
        a[2] += v[7] == "Published"
    for d in m["deliveries"]:
        acc[d[4]][3] += 1
    want = sorted(((k, len(a[0]), a[1], a[2], a[3]) for k, a in acc.items() if a[1] > 0), key=repr)
    assert sorted((tuple(r) for r in reports.author_activity(spark, tables).collect()), key=repr) == want


def test_deliveries_per_category_daily(spark, tables, m, post_ts):
    acc = collections.defaultdict(lambda: [set(), 0, set()])
    for d in m["deliveries"]:
        a = acc[(_utc(post_ts[d[0]]).date(), d[5])]
        a[0].add(d[0])
        a[1] += 1
        a[2].add(d[7])
    want = sorted(((k[0], k[1], len(a[0]), a[1], len(a[2])) for k, a in acc.items()), key=repr)
    got = sorted((tuple(r) for r in reports.deliveries_per_category_daily(spark, tables).collect()), key=repr)
    assert got == want


def test_partition_balance(spark, tables, m):
    profiles = m["profiles"]
    part = {s: (p["partition"] % 4 if p["partition"] is not None else None) for s, p in profiles.items()}
    acc = collections.defaultdict(lambda: [0, 0])
    for s, p in part.items():
        acc[p][0] += 1
    for entries in m["lists"].values():
        for sid, _, _ in entries:
            if sid in part:
                acc[part[sid]][1] += 1
    want = sorted(((k, a[0], a[1]) for k, a in acc.items()), key=repr)
    assert sorted((tuple(r) for r in reports.partition_balance(spark, tables).collect()), key=repr) == want


def test_as_of_views_equal_replay_up_to_t(spark, tables, feeds):
    from tidings.plans import core

    seqs = sorted(r["seq"] for rows in feeds.values() for r in rows)
    t = seqs[len(seqs) // 2]
    cut = {k: [r for r in v if r["seq"] <= t] for k, v in feeds.items()}
    past = model.run(cut["post_feed"], cut["subscription_feed"], cut["subscriber_feed"])
    lists = sorted((k, pos, sid, cat, since) for k, entries in past["lists"].items()
                   for pos, (sid, cat, since) in enumerate(entries, start=1))
    assert sorted(tuple(r) for r in core.subscriptions_as_of(spark, tables, t=t).collect()) == lists
    posts = {r["id"]: (r["versions"], r["title"], r["category"], r["status"])
             for r in core.post_snapshot_as_of(spark, tables, t=t).collect()}
    assert posts == {k: (past["counts"][k], v["title"], v["category"], v["status"]) for k, v in past["posts"].items()}
    profiles = {r["subscriber_id"]: (r["seq"], r["partition"])
                for r in core.subscriber_snapshot_as_of(spark, tables, t=t).collect()}
    assert profiles == {k: (v["seq"], v["partition"]) for k, v in past["profiles"].items()}


def test_daily_reach_within_two_percent(spark, tables, m, post_ts):
    exact = collections.defaultdict(set)
    for d in m["deliveries"]:
        exact[_utc(post_ts[d[0]]).date()].add(d[7])
    got = {r[0]: r[1] for r in approx.approx_daily_reach(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, subs in exact.items():
        assert abs(got[day] - len(subs)) <= 0.02 * len(subs)


def test_deliveries_per_subscriber(spark, tables, m):
    acc = collections.defaultdict(list)
    for d in m["deliveries"]:
        acc[d[7]].append((d[0], d[1]))
    want = sorted((s, len(v), len({p for _, p in v}), min(q for q, _ in v), max(q for q, _ in v))
                  for s, v in acc.items())
    assert sorted(tuple(r) for r in reports.deliveries_per_subscriber(spark, tables).collect()) == want
