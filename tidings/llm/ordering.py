"""A total order over a distributed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import materialize

_ROWS_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def number_rows(df: DataFrame, *order: Column, name: str = "row_number") -> DataFrame:
    """Add each row's 0-based position in the given order as column ``name``.

    Rows are range-partitioned and sorted, so each task holds one range; the
    ranges' sizes (one row per partition) give every range its first position.
    Rows that tie in ``order`` get different positions, in no defined order.
    An empty table stays empty. The numbered table is written to the work folder.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_in_part", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_in_part", _ROWS_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(part.alias("_part")).count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.col("_in_part").bitwiseAND(F.lit((1 << _ROWS_BITS) - 1))
    return (ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")  # one row per partition
            .withColumn(name, F.col("_start") + place).drop("_part", "_start", "_in_part"))
