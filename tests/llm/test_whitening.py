"""Whitening against an exact decomposition, and the refinement of eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from tickflow.llm.eigenvectors import symmetric_eigenvectors
from tickflow.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, vector array<long>, component string"


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), np.repeat([2.0, 5.0, 5.0 + 1e-9], 8), np.full(5, 3.0), np.array([7.0]), np.zeros(3)])
def test_eigenvectors_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = symmetric_eigenvectors(matrix)
    size = max(values.max(), 1.0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size
    assert (np.diff(found) <= 0).all() and np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size)


def test_whitening_counts_distinct_vectors_once(spark):
    vectors = np.random.default_rng(1).integers(-60, 60, (300, 5)) * [1, 2, 3, 4, 5] + 10**6
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "x")] * 200
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, None, 3, 4, 5], "x"), (903, [1, 2], "x")]
    found = whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas()
    distinct = np.unique(vectors, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 500 * 5 and (found["n"] == n).all() and found["identity_error"].max() < 1e-10
    for component in range(1, 6):
        one = found[(found["component"] == component) & found["vec_id"].notna()].sort_values("vec_id")
        expected = (vectors - mean) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ one["whitened"])
        assert np.allclose(one["whitened"], sign * expected, atol=1e-8)
        assert np.allclose(one["explained"], values[-component] / values.sum())
        assert one["deviation"].tolist() == ((n * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_vectors_and_no_rows(spark):
    found = whitened_vectors(spark.createDataFrame([(1, [4, 4], "x"), (2, [4, 4], "x")], SCHEMA)).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in found] == [
        (v, c, 1, 0, None, None) for v in (1, 2) for c in (1, 2)]
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
