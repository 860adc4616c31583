"""A small sequential model of the enrichment rules, for tests.

It reads the three feeds into Python, replays every event in seq order and
applies the rules one record at a time, the way a single-threaded stream
processor would. It is deliberately naive; the Spark jobs must agree with it.
"""

from __future__ import annotations

import json

PUBLISHED = "Published"
POST_FIELDS = ("title", "text", "author", "category", "status")


class Malformed(Exception):
    pass


def _reject_constant(name):
    raise Malformed(name)


def parse_object(text):
    """Strict JSON of an object (trailing data after it is ignored), else Malformed."""
    if text is None:
        raise Malformed("null")
    s = text.lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(s)
    except (ValueError, Malformed) as exc:
        raise Malformed(str(exc)) from exc
    if not isinstance(obj, dict):
        raise Malformed("not an object")
    return obj


def json_text(v):
    """How a JSON value reads as text: strings as themselves, others as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 1e16:
            return repr(v)
        return repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def unwrap(v, wrappers=("$oid",)):
    if v is None:
        return None
    if isinstance(v, dict):
        for w in wrappers:
            if v.get(w) is not None:
                return json_text(v[w])
    return json_text(v)


def decode_post(value):
    """(kind, id, fields) or ('reject', reason)."""
    if value is None:
        return ("reject", "null_value")
    text = utf8(value)
    if text is None:
        return ("reject", "malformed")
    try:
        top = parse_object(text)
    except Malformed:
        return ("reject", "malformed")
    payload = top.get("payload") if isinstance(top.get("payload"), dict) else {}
    if top.get("id") is not None:
        return ("flat", json_text(top["id"]), {f: json_text(top.get(f)) for f in POST_FIELDS})
    if payload.get("_id") is not None:
        x = json_text(payload["_id"])
        try:
            inner = parse_object(x)
        except Malformed:
            return ("key", x, {})
        if inner.get("_id") is not None:
            return ("key", unwrap(inner["_id"], ("$oid", "$numberLong")), {})
        for w in ("$oid", "$numberLong"):
            if inner.get(w) is not None:
                return ("key", json_text(inner[w]), {})
        return ("reject", "missing_id")
    if payload.get("after") is not None:
        try:
            doc = parse_object(json_text(payload["after"]))
        except Malformed:
            return ("reject", "malformed")
        pid = unwrap(doc.get("id")) if doc.get("id") is not None else unwrap(doc.get("_id"))
        if pid is None:
            return ("reject", "missing_id")
        return ("after", pid, {f: json_text(doc.get(f)) for f in POST_FIELDS})
    if payload.get("patch") is not None:
        try:
            patch = parse_object(json_text(payload["patch"]))
        except Malformed:
            return ("reject", "malformed")
        st = patch.get("$set")
        if isinstance(st, dict):
            for m in ("id", "_id") + POST_FIELDS:
                if m in st and st[m] is not None and not isinstance(st[m], str):
                    return ("reject", "non_string_patch")
            pid = st.get("id") if st.get("id") is not None else st.get("_id")
        else:
            pid = None
        if pid is None:
            return ("reject", "missing_id")
        return ("patch", pid, {f: st.get(f) for f in POST_FIELDS})
    return ("reject", "incomplete")


def decode_subscription(key, value):
    if key is None:
        return ("reject", "null_key")
    if value is None:
        return ("reject", "null_value")
    text = utf8(value)
    try:
        v = parse_object(text)
    except Malformed:
        return ("reject", "malformed")
    sid, cat = json_text(v.get("subscriberId")), json_text(v.get("category"))
    if sid is None or cat is None:
        return ("reject", "missing_field")
    return ("ok", bytes(key).decode("utf-8", "replace"), sid, cat, json_text(v.get("status")))


def _partition(p):
    if isinstance(p, bool) or p is None:
        return None
    if isinstance(p, int):
        return p if -2**31 <= p < 2**31 else None
    if isinstance(p, str):
        s = p.strip()
        if s and (s.lstrip("+-").isdigit()) and s.count("+") + s.count("-") <= 1 and s[0] in "+-0123456789":
            n = int(s)
            return n if -2**31 <= n < 2**31 else None
    return None


def decode_subscriber(key, value):
    if key is None:
        return ("reject", "null_key")
    sid = bytes(key).decode("utf-8", "replace")
    if value is None:
        return ("delete", sid)
    try:
        v = parse_object(utf8(value))
    except Malformed:
        return ("reject", "malformed")
    prof = {f: json_text(v.get(f)) for f in ("name", "email", "language", "tier")}
    prof["partition"] = _partition(v.get("partition"))
    return ("ok", sid, prof)


def dedup(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def run(post_rows, sub_rows, prof_rows, n=4):
    """Replay the three feeds; returns a dict of result lists."""
    events = [(r["seq"], 0, r) for r in dedup(post_rows)]
    events += [(r["seq"], 1, r) for r in dedup(sub_rows)]
    events += [(r["seq"], 2, r) for r in dedup(prof_rows)]
    events.sort(key=lambda e: (e[0], e[1]))
    posts, counts = {}, {}
    lists = {}
    profiles = {}
    out = {"changes": [], "post_rejects": [], "versions": [], "deliveries": [], "fan_out": [],
           "join_subscriptions": [], "rejects": [], "dropped": []}
    ever_profile = {}
    for seq, src, r in events:
        if src == 2:
            d = decode_subscriber(r["key"], r["value"])
            if d[0] == "ok":
                ever_profile.setdefault(d[1], []).append(seq)
    for seq, src, r in events:
        if src == 1:
            d = decode_subscription(r["key"], r["value"])
            if d[0] == "reject":
                out["rejects"].append(("subscription", seq, d[1]))
                continue
            _, sub_key, sid, cat, status = d
            lst = lists.setdefault(sub_key, [])
            idx = next((i for i, e in enumerate(lst) if e[0] == sid and e[1] == cat), None)
            if status == "UNSUBSCRIBED":
                if idx is not None:
                    lst.pop(idx)
            elif idx is None:
                lst.append((sid, cat, seq))
        elif src == 2:
            d = decode_subscriber(r["key"], r["value"])
            if d[0] == "reject":
                out["rejects"].append(("subscriber", seq, d[1]))
            elif d[0] == "delete":
                profiles[d[1]] = None
            else:
                profiles[d[1]] = dict(d[2], seq=seq)
        else:
            d = decode_post(r["value"])
            if d[0] == "reject":
                out["post_rejects"].append((seq, d[1]))
                out["rejects"].append(("post", seq, d[1]))
                continue
            kind, pid, fields = d
            out["changes"].append((seq, kind, pid) + tuple(fields.get(f) for f in POST_FIELDS))
            post = posts.setdefault(pid, {f: None for f in POST_FIELDS})
            for f in POST_FIELDS:
                if fields.get(f) is not None:
                    post[f] = fields[f]
            counts[pid] = counts.get(pid, 0) + 1
            version = (seq, pid, counts[pid]) + tuple(post[f] for f in POST_FIELDS)
            out["versions"].append(version)
            if post["status"] != PUBLISHED:
                continue
            cat = post["category"]
            if cat is None:
                out["rejects"].append(("post", seq, "null_category"))
                continue
            if cat not in lists:
                continue
            lst = lists[cat]
            out["join_subscriptions"].append((seq, pid, cat, len(lst), " ".join(e[0] for e in lst)))
            for pos, (sid, scat, _) in enumerate(lst, start=1):
                out["fan_out"].append((seq, pid, sid, scat, pos))
                prof = profiles.get(sid)
                if prof is None:
                    if sid in profiles:
                        reason = "deleted"
                    elif any(s > seq for s in ever_profile.get(sid, [])):
                        reason = "not_yet"
                    else:
                        reason = "never"
                    out["dropped"].append((seq, pid, sid, scat, reason))
                    continue
                if prof["partition"] is None:
                    out["rejects"].append(("delivery", seq, "null_partition"))
                    continue
                part = prof["partition"] % n
                out["deliveries"].append((seq, pid) + tuple(post[f] for f in POST_FIELDS) + (
                    sid, scat, pos, prof["name"], prof["email"], prof["language"], prof["tier"], part))
    out["posts"] = posts
    out["lists"] = lists
    out["profiles"] = {k: v for k, v in profiles.items() if v is not None}
    out["counts"] = counts
    return out


def rows_of(spark, path):
    """Raw feed rows as dicts (test data is small)."""
    return [r.asDict() for r in spark.read.parquet(path).collect()]
