"""Whitened vectors against numpy's dense eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from carelens.llm import jobs, whitening

SCHEMA = "vec_id long, x array<long>"


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((12, 12))
    a += a.T
    right = rng.standard_normal((12, 3))
    np.testing.assert_allclose(whitening.minres(lambda b: a @ b, right, 12), np.linalg.solve(a, right), atol=1e-8)


@pytest.mark.parametrize("size, count", [(1, 4), (9, 9), (64, 16), (300, 16)])
def test_eigenvectors_are_those_of_the_dense_matrix(size, count):
    rng = np.random.default_rng(size)
    basis, _ = np.linalg.qr(rng.standard_normal((size, size)))
    spectrum = np.linspace(3, 0.1, size)
    dense = basis * spectrum @ basis.T
    values, vectors = whitening.leading_eigenvectors(lambda b: dense @ b, size, count)
    np.testing.assert_allclose(values, spectrum[:count], atol=1e-12)
    np.testing.assert_allclose(np.abs((basis[:, : len(values)] * vectors).sum(axis=0)), 1, atol=1e-12)


def test_equal_eigenvalues_are_all_found():
    dense = np.diag([5.0, 5, 5, 2, 1, 1, 0, 0])
    values, vectors = whitening.leading_eigenvectors(lambda b: dense @ b, 8, 5)
    np.testing.assert_allclose(values, [5, 5, 5, 2, 1], atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)


@pytest.fixture(scope="module")
def vectors():
    spread = np.random.default_rng(5).standard_normal((200, 7)) * [30, 20, 12, 8, 5, 3, 0]
    return (np.floor(spread) + 1_000_000).astype(int).tolist()


def test_columns_follow_their_definitions(spark, vectors):
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, vectors[0]), (900, vectors[0])]
    found = jobs.whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), components=16).toPandas()
    fitted = np.unique(np.array(vectors), axis=0)
    n, apart = len(fitted), np.array(vectors) - fitted.mean(axis=0)
    values, dense = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, dense = values[::-1], dense[:, ::-1]
    assert len(found) == 6 * len(rows)  # the constant seventh entry gives no component
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    first = found[found["vec_id"] < 900].sort_values(["vec_id", "component"])
    expected = apart @ dense[:, :6] / np.sqrt(values[:6])
    np.testing.assert_allclose(np.abs(first["whitened"].to_numpy().reshape(-1, 6)), np.abs(expected), atol=1e-9)
    np.testing.assert_allclose(first["explained"].to_numpy()[:6], values[:6] / values.sum(), rtol=1e-10)
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, fitted.sum(axis=0))) for v in vectors]
    assert first["deviation"].tolist()[::6] == exact


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [4, 5]), (2, [4, 5])]):
        assert jobs.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (8, [0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id int, e array<double>")
    assert [r.vec_id for r in whitening.usable_vectors(frame, "e").orderBy("vec_id").collect()] == [1, 8]
    assert whitening.usable_vectors(frame.where("vec_id = 2"), "e").count() == 0
