"""Ordered per-key folds that stay parallel when one key is hot.

Many steps need, for every row, a value carried forward along its key in ``seq``
order: the last non-null title of a post, whether a subscription entry was
present before this event, the subscriber profile current at a delivery. A plain
``Window.partitionBy(key)`` puts a whole key in one task, and one post or one
category may hold a large share of a feed.

``carry_forward`` is a segmented scan. Rows are cut into (key, bucket) segments,
where ``bucket`` is any column that never decreases along the order (a time
bucket of the arrival time). Each segment is scanned with a window of its own;
the last values and totals of each segment (aggregated partially, one small row
per segment) are then scanned per key and joined back as the carry-in. No task
holds more than one segment, and the rows are shuffled once, by (key, bucket).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, seconds: int) -> Column:
    """Arrival-time bucket used to cut keys into segments; grows with ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("long")


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                  fills: Mapping[str, Column] | None = None,
                  sums: Mapping[str, Column] | None = None,
                  inclusive: bool = True, dedupe: bool = False) -> DataFrame:
    """Add running columns along ``order`` within each key.

    ``fills``: name -> expression. The new column holds the expression's last
    non-null value over the key's rows up to this row (``inclusive``) or strictly
    before it.
    ``sums``: name -> numeric expression. The new column holds its running sum
    (inclusive or exclusive, as above; 0 when nothing precedes).

    ``order`` must be unique within a key (up to identical copies when ``dedupe``
    is set, which drops them inside the scan's own shuffle) and ``bucket`` must not
    decrease along it. Keys must be non-null. ``df`` is read twice, once for the
    rows and once for the segment summaries, so pass a stored table or a cheap plan.
    """
    fills = dict(fills or {})
    sums = dict(sums or {})
    keys = list(keys)
    order = list(order)
    seg = keys + [bucket]
    order_cols = [F.col(c) for c in order]
    order_key = F.struct(*order_cols)

    fill_tmp = {name: f"__fill_{i}" for i, name in enumerate(fills)}
    sum_tmp = {name: f"__sum_{i}" for i, name in enumerate(sums)}
    base = df
    for name, expr in fills.items():
        base = base.withColumn(fill_tmp[name], expr)
    for name, expr in sums.items():
        base = base.withColumn(sum_tmp[name], F.coalesce(expr.cast("long"), F.lit(0)))

    # Segment summaries straight from the input: the last value of each fill by a
    # partial max_by, and the totals of each sum over distinct rows (narrow columns).
    seg_parts = []
    if fill_tmp:
        seg_parts.append(base.groupBy(*seg).agg(*[
            F.max_by(F.col(tmp), F.when(F.col(tmp).isNotNull(), order_key)).alias(f"{tmp}_seg")
            for tmp in fill_tmp.values()]))
    if sum_tmp:
        narrow = base.select(*seg, *order, *sum_tmp.values())
        if dedupe:
            narrow = narrow.dropDuplicates(seg + order)
        seg_parts.append(narrow.groupBy(*seg).agg(*[F.sum(tmp).alias(f"{tmp}_seg") for tmp in sum_tmp.values()]))
    seg_rows = seg_parts[0]
    for part in seg_parts[1:]:
        seg_rows = seg_rows.join(part, seg)
    w_key = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_rows.select(
        *seg,
        *[F.last(f"{tmp}_seg", ignorenulls=True).over(w_key).alias(f"{tmp}_carry") for tmp in fill_tmp.values()],
        *[F.sum(f"{tmp}_seg").over(w_key).alias(f"{tmp}_carry") for tmp in sum_tmp.values()],
    )

    # The rows: one shuffle by segment, copies dropped inside it, one ordered scan
    # per segment, then the carry-in joined on the same partitioning.
    rows = base.repartition(*seg)
    if dedupe:
        rows = rows.dropDuplicates(seg + order)
    w_seg = Window.partitionBy(*seg).orderBy(*order_cols)
    upto = w_seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w_seg.rowsBetween(Window.unboundedPreceding, -1)
    local = rows
    for tmp in fill_tmp.values():
        frame = upto if inclusive else before
        local = local.withColumn(f"{tmp}_own", F.last(tmp, ignorenulls=True).over(frame))
    for tmp in sum_tmp.values():
        local = local.withColumn(f"{tmp}_own", F.sum(tmp).over(upto))

    out = local.join(carry, on=seg, how="left")
    for name, tmp in fill_tmp.items():
        out = out.withColumn(name, F.coalesce(F.col(f"{tmp}_own"), F.col(f"{tmp}_carry")))
    for name, tmp in sum_tmp.items():
        running = F.col(f"{tmp}_own") if inclusive else F.col(f"{tmp}_own") - F.col(tmp)
        out = out.withColumn(name, running + F.coalesce(F.col(f"{tmp}_carry"), F.lit(0)))
    drop = []
    for tmp in list(fill_tmp.values()) + list(sum_tmp.values()):
        drop += [tmp, f"{tmp}_own", f"{tmp}_carry"]
    return out.drop(*[c for c in drop if c in out.columns])


def carry_backward(df: DataFrame, keys: Sequence[str], order: str, bucket: str,
                   fills: Mapping[str, Column], inclusive: bool = False) -> DataFrame:
    """Like ``carry_forward`` for fills, but looking ahead: the next non-null value."""
    rev = (df.withColumn("__rev_order", -F.col(order))
             .withColumn("__rev_bucket", -F.col(bucket)))
    out = carry_forward(rev, keys, ["__rev_order"], "__rev_bucket", fills=fills, inclusive=inclusive)
    return out.drop("__rev_order", "__rev_bucket")
