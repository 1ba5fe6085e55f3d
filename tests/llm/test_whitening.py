"""Whitened vectors against covariances worked out with fractions, and rows that are incomplete or all equal."""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from dryspell.llm import whitening

VECTORS = "vec_id long, embedding array<float>, whitened string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + np.array([0, 5, -900, 0, 70, 1])
    return [(i, [float(np.float32(c)) for c in v], "x") for i, v in enumerate(mixed)]


def test_covariances_are_exact(spark, rows):
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [1.0] * 5 + [float("nan")], "x"),
           (904, [float("-inf")] + [1.0] * 5, "x"), (905, [1.0, 2.0], "x"), (None, rows[0][1], None)]
    white, model = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(5), most=4)
    full = [v for _, v, _ in rows] + [rows[0][1]]
    x = [[floor(64 * Fraction(c)) + 1_000_000 for c in v] for v in full]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    assert (model.n, model.sums) == (n, sums)
    centred = [[c - Fraction(s, n) for c, s in zip(v, sums, strict=True)] for v in x]
    exact = [[float(sum(v[i] * v[j] for v in centred) / n) for j in range(6)] for i in range(6)]
    assert np.allclose(model.covariance, exact, rtol=1e-14, atol=0)
    assert model.identity_error < 1e-10

    got = {r.vec_id: r for r in white.collect()}
    assert set(got) == {i for i, _, _ in rows} | {None}
    values = np.array([got[i].whitened for i, _, _ in rows] + [got[None].whitened])
    assert np.abs(np.cov(values.T, bias=True) - np.eye(4)).max() < 1e-9
    share = np.linalg.eigvalsh(exact)[::-1] / np.trace(exact)
    assert np.allclose(model.explained, share[:4])
    for i in (0, 7, 299):
        assert int(got[i].deviation) == sum((n * c - s) ** 2 for c, s in zip(x[i], sums, strict=True))


def test_large_entries_do_not_overflow(spark):
    big = [(1, [3e7, 0.5]), (2, [-3e7, 0.25]), (3, [1e30, 0.0])]
    white, model = whitening.whiten(spark.createDataFrame(big, "vec_id long, embedding array<double>"))
    first = [floor(64 * 3e7), floor(-64 * 3e7), 1 << 40]
    assert model.sums[0] == sum(first) + 3_000_000
    assert int(white.where("vec_id = 3").first().deviation) == sum((3 * c[2] - sum(c)) ** 2 for c in (first, [32, 16, 0]))


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], VECTORS)
    white, model = whitening.whiten(same)
    assert [(r.deviation, r.whitened) for r in white.collect()] == [(0, [None, None])] * 3
    assert model.identity_error == 0 and np.isnan(model.explained).all()
    white, model = whitening.whiten(same.limit(0))
    assert (white.collect(), model.n, model.identity_error) == ([], 0, 0.0)
