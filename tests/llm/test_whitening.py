"""Whitening and its eigen solver against numpy's dense solver, on small and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import eigen, whitening

VECTORS = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_pairs_equal_the_dense_solver(size):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, size))
    basis, _ = np.linalg.qr(a)
    repeated = (basis * np.repeat([5.0, 2.0], [size - size // 2, size // 2])) @ basis.T
    for matrix in (a @ a.T, np.eye(size) * 3, (repeated + repeated.T) / 2, np.zeros((size, size))):
        values, vectors = eigen.leading_pairs(matrix, size)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], abs=1e-10)
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(7)
    entries = rng.standard_normal((300, 6)) * [9, 6, 4, 3, 2, 1]
    got = whitening.whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(entries)], VECTORS), components=4).toPandas()
    x = np.floor(64 * entries).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = got.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(300, 4)
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-8
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9 and first.explained.iloc[0] == pytest.approx(values[-1] / values.sum())


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [4.0, 1.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("-inf"), 1.0]), (6, []), (7, [1.0, 2.0, 3.0]), (8, [2.0, 7.0])]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS vector", "2 AS n")).collect()
    assert sorted({r.vec_id or 0 for r in got}) == [0, 1, 8] and len(got) == 8 and {r.n for r in got} == {4}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0, 4.0])], [(1, [3.0, 4.0]), (2, [3.0, 4.0])]])
def test_vectors_without_variance_give_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
