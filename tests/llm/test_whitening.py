"""Whitening against numpy's eigenvalues and a plain covariance of the same distinct vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrichlake.llm import whitening

SCHEMA = "id bigint, v array<float>, whitened string"


def made_up(n: int, d: int = 6) -> list:
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) / 4 + 1
    rows = [(i, [float(c) for c in v], "other") for i, v in enumerate(mixed)]
    odd = [None, [], [None] * d, [float("nan")] + [0.0] * (d - 1), [float("inf")] * d, [1.0] * (d + 1)]
    return rows + rows[:20] * 3 + [(None, rows[0][1], None)] + [(900 + i, v, None) for i, v in enumerate(odd)]


def test_equals_plain_eigenvectors(spark):
    rows = spark.createDataFrame(made_up(200), SCHEMA)
    steps = whitening.in_steps(rows, "v")
    model, points = whitening.fit(steps, "v")
    x = np.unique(np.floor(np.array([v for _, v, _ in made_up(200)[:200]], np.float32).astype(float) * 256), axis=0)
    assert model.count == len(x) and model.sums == x.sum(0).astype(int).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1], rtol=1e-10)
    assert np.allclose(np.abs((model.components * vectors.T[::-1]).sum(1)), 1, atol=1e-12)
    assert whitening.identity_error(points, model) < 1e-9
    got = whitening.whiten(steps, "v", model, 2).collect()
    assert len(got) == 261 and all(len(r.whitened) == 2 for r in got)
    want = (np.array([r.v for r in got]) - x.mean(0)) @ model.components[:2].T / np.sqrt(model.variances[:2])
    assert np.allclose([r.whitened for r in got], want)


def test_directions_without_variance_are_left_out(spark):
    rows = spark.createDataFrame([(i, [i / 8, i / 4, 1.0], None) for i in range(9)], SCHEMA)
    model, points = whitening.fit(whitening.in_steps(rows, "v"), "v")
    assert len(model.components) == 1 and np.allclose(model.components[0], np.array([1, 2, 0]) / 5**0.5)


@pytest.mark.parametrize("n", [0, 1])
def test_none_or_one_vector(spark, n):
    rows = spark.createDataFrame([(1, [0.5, 2.0], None)] * 3, SCHEMA).where(F.lit(n == 1))
    steps = whitening.in_steps(rows, "v")
    model, points = whitening.fit(steps, "v")
    assert model.count == n and len(model.components) == 0 and whitening.identity_error(points, model) == 0
    assert [r.whitened for r in whitening.whiten(steps, "v", model).collect()] == [[]] * (3 * n)


def test_large_entries_stay_exact():
    x = np.array([[2**40 + 1, 3], [2**27 + 1, -5], [7, 2**30]])
    want = [[sum(int(r[i]) * int(r[j]) for r in x) for j in range(2)] for i in range(2)]
    assert whitening.products(x).tolist() == want
