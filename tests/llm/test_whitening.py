"""Whitened vectors and the bidiagonal solver against dense factorisations."""

from __future__ import annotations

import numpy as np
import pytest

from jobcast.llm import bidiagonal, whitening

SCHEMA = "vec_id long, embedding array<double>, component string, x int"


def matrices():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    deficient = rng.standard_normal((30, 30))
    deficient[:, 4], deficient[:, 6] = 0, deficient[:, 7]
    return {
        "random": rng.standard_normal((40, 40)),
        "identity": np.eye(20),
        "equal values": turn @ np.diag([5.0] * 10 + [1.0] * 20) @ turn,
        "steep": turn @ np.diag(10.0 ** -np.arange(30)) @ turn,
        "deficient": deficient,
        "zero": np.zeros((5, 5)),
        "single": np.full((1, 1), 3.0),
    }


@pytest.mark.parametrize("name", matrices())
def test_directions_match_a_dense_factorisation(name):
    matrix = matrices()[name]
    expected = np.linalg.svd(matrix, compute_uv=False)
    diagonal, above, _ = bidiagonal.bidiagonalise(matrix)
    assert np.allclose(bidiagonal.singular_values(diagonal, above), expected, rtol=0, atol=1e-14 * max(expected[0], 1))
    values, directions = bidiagonal.leading_directions(matrix, 16)
    assert len(values) == min(16, np.count_nonzero(expected > 1e-11 * expected[0]))
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(np.linalg.norm(matrix @ directions, axis=0), values, rtol=1e-4)


def test_whitened_vectors_match_a_dense_factorisation(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((400, 12)) * 10.0 ** -np.linspace(0, 1.5, 12) + 50, 3)
    rows = [(i, v.tolist(), None, i) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows += [*rows[:50], (None, vectors[3].tolist(), "a", 1), *[(900 + i, v, None, i) for i, v in enumerate(odd)]]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(40), components=5).collect()

    x = np.floor(64 * vectors).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    _, s, v = np.linalg.svd(fit - sums / n, full_matrices=False)
    assert len(got) == 451 * 5 and {r.n for r in got} == {n} and got[0].identity_error < 1e-10
    by_row = {(r.vec_id, r.component): r for r in got if r.vec_id is not None}
    for i in range(400):
        assert by_row[i, 1].deviation == sum(int(d) ** 2 for d in n * x[i] - sums)
        for c in range(5):
            expected = (x[i] - sums / n) @ v[c] / s[c] * np.sqrt(n)
            assert abs(by_row[i, c + 1].whitened) == pytest.approx(abs(expected), abs=1e-8)
            assert by_row[i, c + 1].explained == pytest.approx(s[c] ** 2 / (s**2).sum())


def test_vectors_without_directions(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "a", 1), (2, [1.0, 2.0], "a", 1)], SCHEMA)
    assert whitening.whiten_vectors(same).collect() == []
    assert whitening.whiten_vectors(same.limit(0)).columns == whitening.whiten_vectors(same).columns


def test_deviations_past_64_bits_are_null(spark):
    wide = spark.createDataFrame([(1, [0.0, 0.0], "a", 1), (2, [1e9, 1.0], "a", 1), (3, [3.0, 1.0], "a", 1)], SCHEMA)
    got = {r.vec_id: r.deviation for r in whitening.whiten_vectors(wide, components=1).collect()}
    assert got[2] is None and len(got) == 3
