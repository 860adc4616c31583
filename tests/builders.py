"""Build small raw feeds in the tables' layout for tests."""

from __future__ import annotations

import datetime as dt
import json

from tidings.sources.feeds import RAW_SCHEMA

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def raw_rows(spark, rows):
    """rows: (seq, key, value) with key/value as str, bytes, dict or None; ts follows seq."""
    out = []
    for seq, key, value in rows:
        out.append((seq, EPOCH + dt.timedelta(seconds=seq * 7), _bytes(key), _bytes(value)))
    return spark.createDataFrame(out, RAW_SCHEMA)


def _bytes(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v).encode("utf-8")
    return str(v).encode("utf-8")


def after(doc):
    return {"payload": {"after": json.dumps(doc)}}


def patch(obj):
    return {"payload": {"patch": json.dumps(obj)}}


def key_event(x):
    return {"payload": {"_id": x if not isinstance(x, dict) else json.dumps(x)}}
