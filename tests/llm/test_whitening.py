"""Whitened embeddings against a dense eigenvalue solver, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

VECTORS = "vec_id long, embedding array<float>, x int, n string, point int"


def table(spark, vectors):
    return spark.createDataFrame([(number, vector, 0, "x", 1) for number, vector in enumerate(vectors)], VECTORS)


def check(spark, vectors, most=4):
    rows = whiten(table(spark, vectors), most_components=most).orderBy("vec_id", "component").collect()
    used = [number for number, vector in enumerate(vectors)
            if vector is not None and all(entry is not None and math.isfinite(entry) for entry in vector)]
    x = np.floor(256 * np.array([np.float32(vectors[number]) for number in used], float))
    points = np.unique(x, axis=0)
    n, centred = len(points), points - points.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    count = min(most, int((values > 1e-9 * values[0]).sum()))
    assert [(row.vec_id, row.component) for row in rows] == [(id, at + 1) for id in used for at in range(count)]
    assert {row.n for row in rows} == {n}
    assert [row.deviation for row in rows[::count]] == [
        sum((n * int(entry) - int(total)) ** 2 for entry, total in zip(row, points.sum(axis=0))) for row in x]
    assert np.allclose([row.explained for row in rows[:count]], values[:count] / values.sum(), rtol=1e-9)
    assert all(row.identity_error < 1e-9 for row in rows)
    found = np.array([row.whitened for row in rows]).reshape(-1, count)
    expected = (x - points.mean(axis=0)) @ components[:, :count] / np.sqrt(values[:count])
    assert np.allclose(found, expected * np.sign((found * expected).sum(axis=0)), atol=1e-7)


def test_whitened_vectors_match_dense_solver(spark):
    draw = np.random.default_rng(5)
    spread = draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * np.geomspace(2, 0.2, 12) + 40
    vectors = spread.tolist() + [spread[0].tolist()] * 200
    vectors += [None, [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf]]
    check(spark, vectors)


def test_fewer_dimensions_than_components(spark):
    check(spark, [[float(at), 2.0 * at, 1.0] for at in range(9)])


def test_odd_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [[0.5, 0.5]] * 3)).count() == 0  # no variance, so nothing to scale by
    assert whiten(table(spark, [[], None])).count() == 0
    uneven = whiten(table(spark, [[1.0], [1.0, 0.0], [3.0, 2.0], [2.0, 7.0]])).collect()
    assert len(uneven) == 8 and {row.n for row in uneven} == {3}
    huge = whiten(table(spark, [[3e38, 1.0], [-3e38, 2.0], [1.0, 5.0]])).where("component = 1").collect()
    assert {row.deviation for row in huge} == {2 ** 63 - 1, (3 * 256 - 256) ** 2 + (3 * 1280 - 2048) ** 2}


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_factor_and_rotation(size):
    entries = np.random.default_rng(size).normal(size=(size, size + 3))
    scatter = entries @ entries.T
    factor = pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter)
    columns = orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, scatter)
    products = columns.T @ columns
    assert np.allclose(np.sort(products.diagonal()), np.linalg.eigvalsh(scatter))
    assert np.abs(products - np.diag(products.diagonal())).max() < 1e-9 * products.max()
