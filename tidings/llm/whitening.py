"""Whitening of embeddings: projections on the covariance's leading components, each with variance 1.

Vectors are rounded to whole numbers, so sums over the table are exact and do not
depend on the order in which tasks deliver them. The table is read once for the
sums, once for the products and once to measure the result; what reaches the
driver is a matrix of the vector's width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.spectrum import leading_eigenvectors

SCALE, OFFSET = 64, 1_000_000  # an entry c is counted as floor(64 c) + 1,000,000
COMPONENTS = 32
ROWS = 4096                    # vectors multiplied at once


def _usable(vector: Column) -> Column:
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(finite(c), F.lit(False)))


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """A matrix of the entries as whole numbers, one row for each vector."""
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE).astype(np.int64) + OFFSET


def _exact_product(x: np.ndarray) -> np.ndarray:
    """xᵀx in whole numbers: by floating point where that is exact, which is much faster."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < 1 << 53:
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64)
    if largest * largest * len(x) < 1 << 63:
        return x.T @ x
    raise OverflowError("the vectors' entries are too far apart for 64-bit sums")


def _added(vectors: DataFrame, width: int, rows_of, kind: str) -> np.ndarray:
    """Sum the matrices that ``rows_of`` makes of batches of vectors, one table row for each matrix row."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total = total + rows_of(whole_numbers(batch["vector"].iloc[at:at + ROWS]))
        if not np.isscalar(total):
            yield pd.DataFrame({"row": range(len(total)), "entries": list(total)})

    parts = vectors.select("vector").mapInPandas(partial, f"row int, entries array<{kind}>")
    sums = parts.groupBy("row").agg(F.array(*(F.sum(F.col("entries")[i]) for i in range(width))).alias("entries"))
    return np.array([r["entries"] for r in sums.orderBy("row").collect()])  # a row for each dimension


def whiten(df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null, empty, or hold null or non-finite entries are dropped;
    the others must have the same width. With n vectors x of whole numbers and sums
    S, ``deviation`` is the exact sum of (n x - S)² over the dimensions;
    ``whitened`` has the projections of x - S / n on the components of the largest
    variances, each divided by its standard deviation; ``explained`` the
    components' shares of all variance. ``identity_error`` is the largest
    difference between the covariance of the ``whitened`` values, measured over the
    table, and the identity. There are fewer components where the vectors span
    fewer dimensions, none for equal vectors. Repeated rows count as often as
    they occur. An empty table stays empty. Other columns play no part.
    """
    kind = df.schema[vec_id].dataType
    vectors = df.select(F.col(vec_id).cast("string").alias("vec_id"), F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    widths = vectors.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    n, width = widths[0], widths[1] or 0
    if width != (widths[2] or 0):
        raise ValueError(f"vectors have between {width} and {widths[2]} entries")
    schema = "vec_id string, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if not n:
        return df.sparkSession.createDataFrame([], schema).withColumn("vec_id", F.col("vec_id").cast(kind))
    sums = _added(vectors, width, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    centre = (2 * sums + n) // (2 * n)  # the rounded mean: differences from it are small whole numbers
    rest = sums - n * centre
    products = _added(vectors, width, lambda x: _exact_product(x - centre), "long").astype(object)
    covariance = ((n * products - np.outer(rest.astype(object), rest.astype(object))) / (n * n)).astype(np.float64)
    values, axes = leading_eigenvectors(covariance, components)
    weights, mean = axes / np.sqrt(values), rest / n
    explained = (values / np.trace(covariance)).tolist()

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - mean) @ weights

    error = 0.0
    if len(values):
        moments = _added(vectors, len(values), lambda x: (lambda y: np.vstack([y.T @ y, y.sum(axis=0)]))(project(x)), "double") / n
        error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = whole_numbers(batch["vector"])
            apart = n * (x - centre) - rest
            if float(np.abs(apart).max()) ** 2 * width >= 1 << 63:
                raise OverflowError("a vector's deviation exceeds 64 bits")
            yield pd.DataFrame({"vec_id": batch["vec_id"], "n": n, "deviation": (apart * apart).sum(axis=1),
                                "whitened": list(project(x)), "explained": [explained] * len(x), "identity_error": error})

    return vectors.mapInPandas(rows, schema).withColumn("vec_id", F.col("vec_id").cast(kind))
