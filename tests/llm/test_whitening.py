"""Whitening against a full eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from bookpulse.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows)], SCHEMA)


def test_equals_full_decomposition(spark):
    random = np.random.default_rng(3)
    data = (random.standard_normal((700, 90)) @ np.diag(np.linspace(3, 0.2, 90))).astype(np.float32)
    rows = data.tolist() + [data[0].tolist()] * 300
    odd = [None, [], [1.0, None] * 45, [float("nan")] * 90, [float("inf")] * 90, [1.0] * 7]
    got = whiten(vectors(spark, rows + odd)).toPandas()
    x = np.floor(64 * np.array(rows, dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(0)) @ axes[:, :32] / np.sqrt(values[:32])
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (1000, 32)
    assert np.abs(np.abs(table) - np.abs(expected)).max() < 1e-8
    first = got[got.vec_id == 5]
    assert np.allclose(first.explained, values[:32] / values.sum(), rtol=1e-10)
    assert set(got.n) == {1000} and got.identity_error.max() < 1e-10
    deviation = sum((1000 * int(a) - int(s)) ** 2 for a, s in zip(x[5], x.sum(0)))
    assert set(first.deviation) == {deviation}


@pytest.mark.parametrize("spectrum", ["close", "equal", "low rank"])
def test_eigenpairs_of_hard_spectra(spectrum):
    random = np.random.default_rng(1)
    axes = np.linalg.qr(random.standard_normal((300, 300)))[0]
    values = {"close": np.linspace(1, 1.01, 300), "equal": np.repeat([5.0, 1.0], 150),
              "low rank": np.r_[np.ones(5), np.zeros(295)]}[spectrum]
    matrix = (axes * values) @ axes.T
    found, vectors_ = leading_eigenpairs(lambda v: matrix @ v, 300, 12)
    assert np.allclose(found, np.sort(values)[::-1][:12], atol=1e-11)
    assert np.abs(matrix @ vectors_ - vectors_ * found).max() < 1e-11


def test_tables_without_components(spark):
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, [None, [float("nan")]])).count() == 0
    assert whiten(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(vectors(spark, [[1.0, 2.0], [1.0, 5.0]])).count() == 2
