"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from tessera.llm import whitening


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(0.1, 9, 40), np.r_[np.full(20, 3.0), np.zeros(9)], 10.0 ** -np.arange(12), [5.0], [0.0, 0.0],
    np.r_[np.full(9, 2.0), 2 + 1e-11, np.ones(9)]])
def test_leading_components_are_eigenvectors(values):
    matrix = symmetric(values)
    found, vectors = whitening.leading_components(matrix, 16)
    wanted = sorted((v for v in values if v > 0), reverse=True)[:16]
    assert np.allclose(found, wanted, rtol=1e-4, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)


def test_inertia_counts_eigenvalues():
    values = np.linspace(-3, 3, 31)
    for shift in (-4, -1.05, 0.05, 2.95, 4):
        assert whitening.eigenvalues_below(symmetric(values), shift) == (values < shift).sum()
    assert whitening.eigenvalues_below(np.array([[0.0, 2.0], [2.0, 0.0]]), 0) == 1


def test_whitened_vectors_are_uncorrelated(spark):
    rows = np.random.default_rng(1).normal(size=(300, 5)) @ np.diag([5, 4, 3, 2, 1]) + 100
    odd = [None, [], [1.0, 2.0], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5]
    table = spark.createDataFrame([*enumerate([*rows.tolist(), *rows[:80].tolist()]), *enumerate(odd, 900)],
                                  "vec_id long, embedding array<double>").repartition(4)
    model, error = whitening.fit_whitening(table, most=3)
    assert model.count == 300 and error < 1e-9
    found = whitening.whitened_vectors(table, model).collect()
    assert sorted(r.vec_id for r in found) == list(range(380))
    white = np.array([r.whitened for r in sorted(found, key=lambda r: r.vec_id)])[:300]
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-9)
    variances, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    wanted = (rows - rows.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.allclose(np.abs(white), np.abs(wanted))


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]] * 3, [None]])
def test_vectors_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    model, error = whitening.fit_whitening(table)
    assert len(model.variances) == error == 0
    assert all(r.whitened == [] for r in whitening.whitened_vectors(table, model).collect())
