"""Whitening: the solver against numpy's, and whole tables against a covariance in plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm.bidiagonal import bidiagonalise, leading_directions, squared_singular_values
from tessera.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<double>, node string, n string"


@pytest.mark.parametrize("values", [
    [9, 7, 4, 3, 2, 1, 1, 0.5], [5, 5, 5, 5, 1, 1, 1, 1], [3, 3 - 1e-12, 3 - 2e-12, 1, 1, 0, 0, 0],
    [1, 0, 0, 0, 0, 0, 0, 0], [1, 1e-3, 1e-6, 1e-9, 1e-12, 0, 0, 0], [0] * 8])
@pytest.mark.parametrize("turned", [True, False])
def test_leading_directions(values, turned):
    rng = np.random.default_rng(1)
    left, right = (np.linalg.qr(rng.standard_normal((8, 8)))[0] if turned else np.eye(8) for _ in range(2))
    matrix = left * np.array(values, float) @ right
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(squared_singular_values(*bidiagonalise(matrix)[:2]), want, rtol=1e-12, atol=1e-14)
    squares, directions, total = leading_directions(matrix, 4)
    assert math.isclose(total, want.sum(), rel_tol=1e-12)
    assert len(squares) == min(4, np.count_nonzero(want > 1e-22 * want.sum()))
    assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(matrix.T @ matrix @ directions, directions * squares, atol=1e-12)


def reference(rows):
    x = {k: tuple(math.floor(256 * c) for c in v) for k, v in rows}
    fit = np.array(sorted(set(x.values())), float)
    n, sums = len(fit), [sum(int(v) for v in c) for c in fit.T]
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    project = vectors[:, order] / np.sqrt(np.maximum(values[order], 1e-12))
    return {k: (n, sum((n * a - s) ** 2 for a, s in zip(v, sums)), (np.array(v) - np.array(sums) / n) @ project,
                values[order] / values.sum()) for k, v in x.items()}


def test_table_matches_a_covariance(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(6) * [3, 2, 1.5, 1, 0.5, 0.2]).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    odd = [(-1, None), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (-3, [math.nan] * 6), (-4, [math.inf] * 6), (-5, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(7)
    got = whitened(table).collect()
    want = reference(rows)
    assert len(got) == 4 * len(rows)
    signs = {}
    for r in got:
        n, deviation, z, explained = want[r.vec_id]
        i = r.component - 1
        signs.setdefault(i, 1 if r.whitened * z[i] > 0 else -1)
        assert (r.n, r.deviation) == (n, deviation)
        assert math.isclose(r.whitened, signs[i] * z[i], abs_tol=1e-9)
        assert math.isclose(r.explained, explained[i], rel_tol=1e-9) and r.identity_error < 1e-9


def test_vectors_without_spread(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)
    assert whitened(same).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], "", "") for i in range(5)], SCHEMA)
    assert [r.component for r in whitened(line).collect()] == [1] * 5
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lengths_are_fitted_apart_and_deviations_stay_exact(spark):
    rows = [(i, [i * 1e9, -i * 3e9], "", "") for i in range(40)] + [(100 + i, [float(i % 3), i / 4, 1.0 * i * i], "", "") for i in range(20)]
    got = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {**reference([r[:2] for r in rows if len(r[1]) == 2]), **reference([r[:2] for r in rows if len(r[1]) == 3])}
    assert {r.vec_id for r in got} == set(want) and all(r.deviation == want[r.vec_id][1] for r in got)
