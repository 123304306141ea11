"""Least squares against NumPy, including aliased columns, and the Student t helpers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.operators.linear import _independent_columns, _openblas, ols, serial_blas
from lumenstat.operators.stats import t_quantile, t_two_sided_p


def _design(rows, levels_a, levels_b):
    cols = [np.ones(len(rows))]
    names = ["(Intercept)"]
    xs = np.array([r[1] for r in rows])
    cols.append(xs)
    names.append("x")
    for lv in levels_a[1:]:
        cols.append(np.array([1.0 if r[2] == lv else 0.0 for r in rows]))
        names.append(f"a{lv}")
    for lv in levels_b[1:]:
        cols.append(np.array([1.0 if r[3] == lv else 0.0 for r in rows]))
        names.append(f"b{lv}")
    return np.column_stack(cols), names


def test_matches_numpy_with_categories(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        a = rng.choice(["p", "q", "r"])
        b = rng.choice(["u", "v"])
        x = float(rng.normal())
        y = 1.0 + 2.0 * x + {"p": 0.0, "q": 1.5, "r": -1.0}[a] + (0.7 if b == "v" else 0.0) + float(rng.normal())
        rows.append((y, x, a, b))
    df = spark.createDataFrame(rows, "y double, x double, a string, b string")
    fit = ols(df, "y", ["x", "a", "b"])
    X, names = _design(rows, ["p", "q", "r"], ["u", "v"])
    y = np.array([r[0] for r in rows])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert [t.name for t in fit.terms] == names
    assert fit.estimate == pytest.approx(list(beta), rel=1e-8, abs=1e-10)
    assert fit.rss == pytest.approx(float(rss[0]), rel=1e-8)
    sigma2 = float(rss[0]) / (len(rows) - len(names))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    assert fit.std_error == pytest.approx(list(se), rel=1e-6)
    resid = y - X @ beta
    assert np.abs(X.T @ resid).max() < 1e-8


def test_aliased_column_is_null(spark):
    rows = [(float(i % 7) + 0.1 * i, float(i), 2.0 * i, float(i * i % 5)) for i in range(50)]
    df = spark.createDataFrame(rows, "y double, x1 double, x2 double, x3 double")
    fit = ols(df, "y", ["x1", "x2", "x3"])
    est = dict(zip([t.name for t in fit.terms], fit.estimate))
    assert est["x2"] is None and est["x1"] is not None and est["x3"] is not None
    assert fit.rank == 3 and fit.df_resid == 47


def test_nested_levels_alias_later_indicators(spark):
    rows = []
    for i in range(120):
        region = ["r1", "r2", "r3", "r4"][i % 4]
        country = {"r1": "c1", "r2": "c1", "r3": "c2", "r4": "c2"}[region]
        rows.append((float(i % 9) + (1.0 if country == "c2" else 0.0), country, region))
    df = spark.createDataFrame(rows, "y double, country string, region string")
    fit = ols(df, "y", ["country", "region"])
    est = dict(zip([t.name for t in fit.terms], fit.estimate))
    assert est["countryc2"] is not None and est["regionr2"] is not None
    assert est["regionr3"] is not None and est["regionr4"] is None


def test_student_t_helpers():
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851986274, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986274, rel=1e-10)
    assert t_quantile(0.975, 1e7) == pytest.approx(1.959963984540054, rel=1e-6)
    assert math.isclose(t_two_sided_p(1.0, 1), 0.5, rel_tol=1e-12)


def _kept_by_rank(X):
    kept = []
    for j in range(X.shape[1]):
        if np.linalg.matrix_rank(X[:, kept + [j]]) > len(kept):
            kept.append(j)
    return kept


def test_independent_columns_match_rank_growth():
    rng = np.random.default_rng(11)
    base = rng.normal(size=(200, 6))
    # columns 2 and 6 repeat earlier ones, column 7 is a sum of two, column 4 is constant
    X = np.column_stack([base[:, 0], base[:, 1], base[:, 0], base[:, 2], np.full(200, 3.0), base[:, 3],
                         base[:, 1] * 2.0, base[:, 2] + base[:, 3], base[:, 4], base[:, 5]])
    Xc = X - X.mean(axis=0)
    C = Xc.T @ Xc
    assert _independent_columns(C) == _kept_by_rank(Xc) == [0, 1, 3, 5, 8, 9]


def test_serial_blas_restores_thread_count():
    lib = _openblas()
    before = lib.get() if lib else None
    with serial_blas():
        if lib:
            assert lib.get() == 1
        np.linalg.inv(np.eye(130) * 2.0)
    if lib:
        assert lib.get() == before


def _least_squares(columns, y):
    """Estimates and standard errors of the columns that aren't aliased by earlier ones; None for the others."""
    q, kept = np.zeros((len(y), 0)), []
    for j, x in enumerate(columns):
        left = x - q @ (q.T @ x)
        left -= q @ (q.T @ left)
        if np.linalg.norm(left) > 1e-7 * np.linalg.norm(x):
            q, kept = np.column_stack([q, left / np.linalg.norm(left)]), kept + [j]
    X = np.column_stack([columns[j] for j in kept])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    sigma2 = ((y - X @ beta) ** 2).sum() / (len(y) - len(kept))
    found = dict(zip(kept, zip(beta, np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2))))
    return [found.get(j, (None, None)) for j in range(len(columns))]


@pytest.mark.parametrize("order", [("x", "country", "region", "z", "kind"), ("region", "x", "country", "kind"), ("kind", "z", "region", "country")])
def test_nested_predictors_in_any_order(spark, order):
    rng = np.random.default_rng(4)
    region = rng.integers(0, 40, 1500)
    values = {"region": [f"r{r:02}" for r in region], "country": [f"c{r % 6}" for r in region], "kind": [f"k{k}" for k in rng.integers(0, 3, 1500)],
              "x": rng.normal(size=1500), "z": (region % 6) * 2.0 + 1}
    y = rng.normal(size=1500) + region + values["x"]
    rows = list(zip(y.tolist(), values["region"], values["country"], values["kind"], values["x"].tolist(), values["z"].tolist()))
    fit = ols(spark.createDataFrame(rows, "y double, region string, country string, kind string, x double, z double"), "y", order)
    columns = [np.ones(1500)]
    for c in order:
        v = np.array(values[c])
        columns += [v] if v.dtype == float else [(v == level).astype(float) for level in sorted(set(v))[1:]]
    expected = _least_squares(columns, y)
    for got, want in zip(zip(fit.estimate, fit.std_error), expected, strict=True):
        assert got == ((None, None) if want[0] is None else pytest.approx(want, rel=1e-6, abs=1e-8))


def test_thousands_of_levels(spark):
    rng = np.random.default_rng(6)
    level = np.concatenate([np.arange(5000), rng.integers(0, 5000, 15000)])
    x = rng.normal(size=len(level)) + level / 1000
    y = 2 * x + np.sin(level) + rng.normal(size=len(level)) / 10
    df = spark.createDataFrame(list(zip(y.tolist(), x.tolist(), [f"l{v:04}" for v in level])), "y double, x double, level string")
    fit = ols(df, "y", ["x", "level"])
    n = np.bincount(level)
    mean = lambda v: np.bincount(level, v) / n
    slope = ((x - mean(x)[level]) @ y) / ((x - mean(x)[level]) @ x)
    height = mean(y) - slope * mean(x)
    assert fit.estimate == pytest.approx([height[0], slope, *(height[1:] - height[0])], rel=1e-7, abs=1e-9)
    unseen = spark.createDataFrame([(1.0, "l0003"), (1.0, "new"), (None, "l0003"), (1.0, None)], "x double, level string")
    got = [r.prediction for r in fit.predict(unseen).orderBy(F.col("level").desc(), F.col("x").desc()).collect()]
    assert got == [None, pytest.approx(slope + height[3]), None, None]
