"""Whitening against eigenvectors of a covariance in exact arithmetic, on small tables with odd rows."""

from fractions import Fraction

import numpy as np

from paygl.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [None if v is None else float(v) for v in x], "own") for i, x in enumerate(rows)],
                                 "vec_id long, embedding array<double>, explained string")


def exact(rows):
    """Grid values, exact deviations, and the covariance rounded once."""
    x = [[int(np.floor(64 * v)) + 1_000_000 for v in row] for row in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    away = [[n * v - s for v, s in zip(row, sums)] for row in x]
    dims = range(len(sums))
    covariance = np.array([[float(Fraction(sum(a[i] * a[j] for a in away), n ** 3)) for j in dims] for i in dims])
    return np.array(away) / n, [sum(v * v for v in a) for a in away], covariance


def check(got, rows, components):
    away, deviations, covariance = exact(rows)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    whitened = np.array([r.whitened for r in got])
    assert whitened.shape == (len(rows), len(order))
    assert [int(r.deviation) for r in got] == deviations
    expected = away @ vectors[:, order] / np.sqrt(values[order])
    expected *= np.sign((expected * whitened).sum(axis=0))
    assert np.abs(whitened - expected).max() < 1e-8
    assert np.allclose(got[0].explained, values[order] / np.trace(covariance), rtol=1e-9)
    assert {r.n for r in got} == {len(rows)}
    assert got[0].identity_error < 1e-9


def test_components_are_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.2]) @ np.linalg.qr(rng.standard_normal((6, 6)))[0]
    rows = [*rows.tolist(), *([rows[0].tolist()] * 100)]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    got = sorted(whitening.whitened(table(spark, rows + odd), components=4).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(400))
    check(got, rows, 4)


def test_dimensions_that_repeat_or_stay_equal_add_no_component(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(-50, 50, (200, 3))
    rows = np.column_stack([x[:, 0], np.full(200, 7), x[:, 1], x[:, 0], x[:, 0] + x[:, 1], x[:, 2]]).tolist()
    check(sorted(whitening.whitened(table(spark, rows)).collect(), key=lambda r: r.vec_id), rows, 3)


def test_weak_components_beside_strong_ones_keep_their_digits(spark):
    rng = np.random.default_rng(7)
    rows = np.column_stack([rng.integers(-10 ** 6, 10 ** 6, 500), rng.integers(0, 2, 500) / 64]).tolist()
    check(sorted(whitening.whitened(table(spark, rows)).collect(), key=lambda r: r.vec_id), rows, 2)


def test_lengths_are_fitted_apart_and_equal_vectors_have_no_components(spark):
    rows = [[1.0, 2.0], [2.0, 1.0], [5.0, 5.0], [3.0], [3.0], []]
    got = {r.vec_id: r for r in whitening.whitened(table(spark, rows)).collect()}
    assert [(got[i].n, len(got[i].whitened)) for i in range(6)] == [(3, 2), (3, 2), (3, 2), (2, 0), (2, 0), (1, 0)]
    assert whitening.whitened(table(spark, rows).limit(0)).count() == 0


def test_deviations_beyond_a_long_integer_are_exact(spark):
    rows = [[2.0 ** 40, 0.0], [-(2.0 ** 40), 1.0], [0.0, 5.0]]
    got = sorted(whitening.whitened(table(spark, rows)).collect(), key=lambda r: r.vec_id)
    assert [int(r.deviation) for r in got] == exact(rows)[1]
