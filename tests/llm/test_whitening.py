"""Whitening against numpy's eigenvectors, and rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from stressorlens.llm.whitening import leading_eigenpairs, minres, whiten

VECTORS = "vec_id long, embedding array<float>, component string, n string"


@pytest.mark.parametrize("spectrum", [np.linspace(1, 0.9, 120), np.r_[5, 5, 5, np.ones(60)], np.r_[2.0, 1.0, np.zeros(9)],
                                      np.r_[1.0, 0.999999, 0.999998, 0.999997, 0.999996, np.linspace(0.5, 0, 200)], [3.0]])
def test_eigenpairs_to_rounding_level(spectrum):
    spectrum = np.asarray(spectrum, float)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, len(spectrum), 4)
    wanted = spectrum[:4][spectrum[:4] > 0]
    assert np.allclose(values, wanted, rtol=1e-12, atol=0)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * spectrum[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_minres_solves_each_column():
    rng = np.random.default_rng(1)
    matrix = np.diag(np.r_[np.linspace(1, 2, 6), -1.5])
    right = rng.normal(size=(7, 3))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 7), right, atol=1e-9)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) * [9, 5, 3, 1, 1, 1] + 2).astype(np.float32)
    rows = [(i, x.tolist(), "c", "n") for i, x in enumerate(data)]
    odd = [(900, None, "", ""), (901, [], "", ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "", ""),
           (903, [float("nan")] * 6, "", ""), (904, [float("inf")] * 6, "", ""), (905, [1.0], "", ""), (906, [3e38] * 6, "", "")]
    again = [rows[0], (None, rows[1][1], None, None)]
    found = whiten(spark.createDataFrame(rows + odd + again, VECTORS).repartition(5)).toPandas()
    x = np.floor(data.astype(float) * 256)
    unique = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(unique.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - unique.mean(axis=0)) @ vectors / np.sqrt(values)
    assert len(found) == 302 * 4 and set(found.n) == {len(unique)} and found.identity_error.max() < 1e-12
    for component, own in found[found.vec_id < 300].groupby("component"):
        own = own.drop_duplicates("vec_id").sort_values("vec_id")
        ratio = own.whitened.to_numpy() / expected[:, component - 1]
        assert np.allclose(ratio, ratio[0], atol=1e-6) and abs(ratio[0]) == pytest.approx(1)
        assert own.explained.iloc[0] == pytest.approx(values[component - 1] / np.cov(unique.T, bias=True).trace())
        exact = ((len(unique) * x.astype(int) - unique.astype(int).sum(axis=0)) ** 2).sum(axis=1)
        assert (own.deviation.to_numpy() == exact).all()


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], "", "") for i in range(3)], VECTORS)).collect() == []
    line = whiten(spark.createDataFrame([(i, [float(i), 1.0], "", "") for i in range(3)], VECTORS)).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
