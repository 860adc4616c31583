"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import materialize

PARTS = 64  # one key's rows are spread over so many


def with_lowest(df: DataFrame, key: str, value: str, spread: str, name: str = "low") -> DataFrame:
    """Add the smallest ``value`` among the rows of each ``key``, which may hold any share of the rows.

    A key's rows are spread by a hash of the column ``spread`` and only the parts'
    minima meet, so no task gathers a key.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(PARTS)))
    lowest = (parted.groupBy(key, "_part").agg(F.min(value).alias(name))
              .withColumn(name, F.min(name).over(Window.partitionBy(key))))
    return parted.join(lowest, [key, "_part"]).drop("_part")


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it can reach: (node, component).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones and itself, are tied to the smallest of them. The
    rounds grow with the logarithm of a component's width. Self-links are
    ignored; no edges give no rows.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tied = (with_lowest(both, "a", "b", spread="b").where("b > a")
                .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        ends = F.explode(F.array("a", "b")).alias("a")
        links = materialize(with_lowest(tied, "a", "b", spread="b").select(ends, F.col("low").alias("b"))
                            .where("a > b").distinct(), "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
