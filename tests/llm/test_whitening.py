"""Whitened vectors against a dense eigendecomposition, on invented vectors."""

import math

import numpy as np
import pytest

from tidings.llm import spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened int"


def test_whitening_equals_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0]).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6]
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(good)] + [(1000 + i, v, 0, 0) for i, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    x = np.floor(good.astype(float) * 64) + 1_000_000
    apart = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    want = apart @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(r["vec_id"] for r in got) == list(range(300))
    for r in got:
        assert np.allclose(np.abs(r["whitened"]), np.abs(want[r["vec_id"]]), atol=1e-8)
        whole = [300 * int(a) - int(s) for a, s in zip(x[r["vec_id"]], x.sum(axis=0))]
        assert (r["n"], r["deviation"]) == (300, sum(d * d for d in whole))
        assert np.allclose(r["explained"], values[::-1][:4] / values.sum()) and r["identity_error"] < 1e-9


def test_few_or_equal_vectors(spark):
    one = whitening.whiten(spark.createDataFrame([(None, [1.0, 2.0], 0, 0)] * 2, SCHEMA)).collect()
    assert [(r["vec_id"], r["n"], r["deviation"], r["whitened"]) for r in one] == [(None, 2, 0, [])] * 2
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0], 0, 0), (2, [1.0, 2.0], 0, 0)], SCHEMA))


@pytest.mark.parametrize("kind", ["plain", "equal values", "close values", "low rank", "indefinite"])
def test_slices_of_the_spectrum(kind):
    a = np.random.default_rng(5).standard_normal((24, 24))
    matrix = {"plain": a @ a.T, "equal values": np.diag([2.0] * 10 + [1.0] * 14), "indefinite": a + a.T,
              "close values": np.diag(1 + 1e-9 * np.arange(24)), "low rank": a[:, :5] @ a[:, :5].T}[kind]
    exact = np.linalg.eigvalsh(matrix)[::-1]
    assert [spectrum.eigenvalues_below(matrix, x) for x in (-1.5, 0.5, 1.5)] == [(exact < x).sum() for x in (-1.5, 0.5, 1.5)]
    values, vectors = spectrum.leading_eigenvectors(matrix, 12)
    want = exact[exact > 1e-10][:12]
    assert np.allclose(values, want) and np.allclose(vectors.T @ vectors, np.eye(len(want)))
    assert np.allclose(matrix @ vectors, vectors * values)
