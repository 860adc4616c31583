"""The segmented scan against a plain per-key loop, with tiny segments."""

import random

from pyspark.sql import functions as F

from tidings.operators.scan import carry_backward, carry_forward


def _rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = rnd.choice(["hot"] * 6 + ["a", "b", "c"])  # one key holds most rows
        val = rnd.choice([None, None, "x%d" % seq])
        rows.append((key, seq, seq // 4, val, rnd.randint(0, 3)))
    return rows


def test_forward_and_backward_match_a_loop(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k string, seq long, bucket long, v string, w int")
    out = carry_forward(df, ["k"], ["seq"], "bucket", fills={"last_in": F.col("v")}, sums={"run": F.col("w")})
    out = carry_forward(out, ["k"], ["seq"], "bucket", fills={"last_ex": F.col("v")}, sums={"run_ex": F.col("w")},
                        inclusive=False)
    out = carry_backward(out, ["k"], "seq", "bucket", fills={"next_ex": F.col("v")})
    got = {r["seq"]: (r["last_in"], r["run"], r["last_ex"], r["run_ex"], r["next_ex"]) for r in out.collect()}
    expected = {}
    by_key = {}
    for k, seq, _, v, w in rows:
        by_key.setdefault(k, []).append((seq, v, w))
    for k, items in by_key.items():
        items.sort()
        last, run = None, 0
        for i, (seq, v, w) in enumerate(items):
            prev_last, prev_run = last, run
            if v is not None:
                last = v
            run += w
            nxt = next((x[1] for x in items[i + 1:] if x[1] is not None), None)
            expected[seq] = (last, run, prev_last, prev_run, nxt)
    assert got == expected
