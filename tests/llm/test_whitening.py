"""Whitening against a floating-point eigendecomposition, and its exact parts by hand."""

from __future__ import annotations

import numpy as np
import pytest

from waypulse.llm.whitening import characteristic_mod, exact_products, largest_roots, null_vectors, whiten


def test_characteristic_polynomial_by_hand():
    assert characteristic_mod(np.array([[2, 1], [1, 2]], dtype=object), 101).tolist() == [3, 97, 1]
    block = np.array([[0, 0, 1], [0, 5, 0], [1, 0, 0]], dtype=object)
    assert characteristic_mod(block, 101).tolist() == [5, 100, 96, 1]


def test_repeated_and_close_roots():
    # (x - 7)^2 (x - 8) x
    assert largest_roots([0, -392, 161, -22, 1], 23, 4) == [(8, 1), (7, 2)]
    close = np.diag(np.array([10**15 + 1, 10**15, 3], dtype=object))
    assert abs(null_vectors(close, 0, 10**15, 1)[:, 0]) == pytest.approx([0, 1, 0], abs=1e-15)


def test_large_entries_are_multiplied_exactly():
    rows = np.array([[2**40 + 1, 3], [-(2**40), 5]], dtype=np.int64)
    assert exact_products(rows).tolist() == [[(2**40 + 1) ** 2 + 2**80, 3 * (2**40 + 1) - 5 * 2**40], [3 - 2**41, 34]]


def test_whitened_rows_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [5, 0, 0, -900, 0, 0]
    odd = [(None, None), (900, [1.0] * 5 + [float("nan")]), (901, [1.0] * 5 + [float("inf")]), (902, [1.0] * 5 + [None]),
           (903, []), (904, [1.0, 2.0]), (905, [1e300] * 6)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    table = spark.createDataFrame([(*r, 1) for r in rows + rows[:3] + odd], "vec_id long, embedding array<double>, component int")
    found = whiten(table.repartition(3), components=4).toPandas()

    grid = np.floor(64 * np.vstack([data, data[:3]])).astype(np.int64) + 1_000_000
    n = len(grid)
    centred = n * grid - grid.sum(axis=0)
    values, vectors = np.linalg.eigh((centred / n).T @ (centred / n) / n)
    expected = (centred / n) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    assert len(found) == 4 * n and set(found.n) == {n}
    for i in range(len(data)):
        mine = found[found.vec_id == i].drop_duplicates("component").sort_values("component")
        assert abs(mine.whitened.to_numpy(dtype=float)) == pytest.approx(abs(expected[i]), abs=1e-9)
        assert {int(d) for d in mine.deviation} == {int((centred[i] ** 2).sum())}
    assert mine.explained.to_numpy(dtype=float) == pytest.approx(values[:1:-1] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(table).count() == whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert sorted(r.whitened for r in whiten(line).collect()) == pytest.approx([-1, 1])
