"""Whitening against numpy's eigenvectors, on matrices and rows made up for the tests."""

import numpy as np
import pytest

from wagerlake.llm import whitening

RANDOM = np.random.default_rng(7)
ORTHOGONAL = np.linalg.qr(RANDOM.standard_normal((12, 12)))[0]


@pytest.mark.parametrize("squares", [
    np.arange(12, 0, -1.0), np.logspace(0, -24, 12), np.array([5.0] * 3 + [1.0] * 9), np.array([4.0, 4.0 - 1e-9, 3.0] + [0.0] * 9),
    np.ones(12), np.array([1.0] + [0.0] * 11)], ids=["even", "graded", "repeated", "close", "all equal", "one direction"])
def test_solver(squares):
    r = np.linalg.qr(np.linalg.qr(RANDOM.standard_normal((12, 12)))[0] @ np.diag(np.sqrt(squares)) @ ORTHOGONAL, mode="r")
    diagonal, above, _ = whitening.bidiagonal(r)
    values = whitening.squared_singular_values(diagonal, above)
    assert np.allclose(values, squares, rtol=1e-12, atol=1e-14)
    w = whitening.solve(r, 1, np.zeros(12), 4)
    assert len(w.values) == min(4, int((squares > 1e-14).sum()))
    assert np.allclose(w.directions.T @ w.directions, np.eye(len(w.values)), atol=1e-12)
    assert np.allclose(r.T @ (r @ w.directions), w.directions * w.values, atol=1e-12)
    assert np.isclose(w.total, squares.sum())


def test_small_values_of_a_bidiagonal_matrix_are_accurate():
    diagonal, above = np.array([1.0, 1e-5, 1e-10]), np.array([1e-3, 1e-8])
    product = np.prod(diagonal ** 2)  # the determinant, which depends on the smallest value as much as on the largest
    assert np.isclose(np.prod(whitening.squared_singular_values(diagonal, above)), product, rtol=1e-13)


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4)


def test_whitened_vectors(spark):
    good = (RANDOM.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0]).astype(np.float32)
    odd = [None, [1, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] * 6, [1, 2], good[0], good[0]]
    found = whitening.whiten(table(spark, [*good, *odd])).toPandas()
    x = np.floor(good.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(found) == 302 * 4 and set(found["n"]) == {len(fit)}
    for k in range(1, 5):
        got = found[found["component"] == k].sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ vectors[:, -k] / values[-k] ** 0.5
        want *= np.sign(want[0] * got["whitened"].iloc[0])
        assert np.allclose(got["whitened"], [*want, want[0], want[0]], atol=1e-9)
        assert np.allclose(got["explained"], values[-k] / values.sum())
    exact = [sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(row, fit.sum(axis=0))) for row in x]
    assert found[found["component"] == 1].sort_values("vec_id")["deviation"].tolist() == [*exact, exact[0], exact[0]]
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 3], ids=["empty", "null", "one", "all equal"])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0
