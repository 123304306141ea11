"""The penalised spline against a dense fit of the same curve, on rows made up for the test."""

import numpy as np
import pytest

from lumenstat.operators.splines import penalised_trend


def test_equals_dense_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(13, 99, 800).astype(float)
    y = np.sin(x / 12) + rng.normal(size=800) / 3
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())) + [(None, 1.0), (5.0, None)], "x double, y double")
    got = np.array(penalised_trend(df, "x", "y"))

    u = (x - x.min()) / (x.max() - x.min())
    t = np.unique(np.quantile(np.unique(u), np.arange(10) / 9))
    # Natural splines in truncated powers; the penalty by Gauss-Legendre, exact for piecewise quadratics.
    cube = lambda v, k: (np.maximum(v[:, None] - t[k], 0) ** 3 - np.maximum(v - t[-1], 0)[:, None] ** 3) / (t[-1] - t[k])
    line = lambda v, k: (np.maximum(v[:, None] - t[k], 0) - np.maximum(v - t[-1], 0)[:, None]) * 6 / (t[-1] - t[k])
    first, last = np.arange(len(t) - 2), np.full(len(t) - 2, len(t) - 2)
    design = lambda v: np.column_stack([np.ones(len(v)), v, cube(v, first) - cube(v, last)])
    node, weight = np.polynomial.legendre.leggauss(3)
    at = (t[:-1, None] + np.diff(t)[:, None] * (node + 1) / 2).ravel()
    bend = np.column_stack([np.zeros((len(at), 2)), line(at, first) - line(at, last)])
    S = bend.T @ (np.outer(np.diff(t) / 2, weight).ravel()[:, None] * bend)
    B, best = design(u), None
    for j in range(-16, 5):
        inverse = np.linalg.inv(B.T @ B + 800 * 10 ** (j / 2) * S)
        edf, b = np.trace(inverse @ B.T @ B), inverse @ B.T @ y
        rss = ((y - B @ b) ** 2).sum()
        if best is None or 800 * rss / (800 - edf) ** 2 < best[0]:
            best = (800 * rss / (800 - edf) ** 2, b, edf, inverse * rss / (800 - edf))
    G = design(np.linspace(0, 1, 80))
    error = 1.96 * np.sqrt(np.einsum("ij,jk,ik->i", G, best[3], G))
    expected = np.column_stack([np.arange(1, 81), np.linspace(x.min(), x.max(), 80), G @ best[1], G @ best[1] - error, G @ best[1] + error, np.full(80, best[2])])
    assert got == pytest.approx(expected, rel=1e-5, abs=1e-6)
    assert penalised_trend(df.where("x < 16"), "x", "y") == []
