"""The unpenalised trend against a dense regression on the same splines, on rows made up for the test."""

import numpy as np
import pytest

from lumenstat.plans.games import smooth_trend


def test_equals_dense_regression(spark):
    rng = np.random.default_rng(9)
    x = rng.integers(20, 95, 500).astype(float)
    y = x / 30 + np.cos(x / 9) + rng.normal(size=500)
    got = np.array([r[1:] for r in smooth_trend(spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double"), "x", "y", 40)])

    scale = lambda v: (v - x.min()) / (x.max() - x.min())
    knots = scale(np.unique(np.quantile(x, [0.25, 0.5, 0.75])))
    design = lambda v: np.column_stack([v ** p for p in range(4)] + [np.maximum(v - k, 0) ** 3 for k in knots])
    B, grid = design(scale(x)), np.linspace(x.min(), x.max(), 40)
    b = np.linalg.lstsq(B, y, rcond=None)[0]
    sigma2 = ((y - B @ b) ** 2).sum() / (500 - B.shape[1])
    G = design(scale(grid))
    half = 1.965 * np.sqrt(sigma2 * np.einsum("ij,jk,ik->i", G, np.linalg.inv(B.T @ B), G))
    assert got[:, 1:3] == pytest.approx(np.column_stack([grid, G @ b]), rel=1e-6)
    assert (got[:, 4] - got[:, 3]) / 2 == pytest.approx(half, rel=1e-3)
