"""Fit statistics of the coffee regressions against a dense NumPy least-squares fit."""

import os

import numpy as np
import pytest

from lumenstat.plans import coffee


def _dense_fit(rows, target, predictors, text_cols):
    rows = [r for r in rows if all(r[c] is not None for c in (target, *predictors))]
    cols = [np.ones(len(rows))]
    for c in predictors:
        if c in text_cols:
            levels = sorted({r[c] for r in rows})
            cols += [np.array([1.0 if r[c] == lv else 0.0 for r in rows]) for lv in levels[1:]]
        else:
            cols.append(np.array([float(r[c]) for r in rows]))
    X = np.column_stack(cols)
    y = np.array([float(r[target]) for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    rank = int(np.linalg.matrix_rank(X))
    df = len(y) - rank
    rss = float(resid @ resid)
    tss = float(((y - y.mean()) ** 2).sum())
    r2 = 1 - rss / tss
    return {"n": len(y), "p": rank, "df": df, "res_min": resid.min(), "res_q1": np.percentile(resid, 25),
            "res_median": np.percentile(resid, 50), "res_q3": np.percentile(resid, 75), "res_max": resid.max(),
            "sigma": (rss / df) ** 0.5, "r2": r2, "adj_r2": 1 - (1 - r2) * (len(y) - 1) / df,
            "f_stat": (r2 / (rank - 1)) / ((1 - r2) / df)}


def test_fit_stats_match_dense_least_squares(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    got = {r["model"]: r.asDict() for r in coffee.coffee_ols_fit_stats(spark, src).collect()}
    assert set(got) == {"sensory", "origin", "flavor"}
    rows = coffee.CoffeeStudy(spark, src).modelling.collect()
    text_cols = {"country_of_origin", "region"}
    for name, preds in coffee.OLS_MODELS:
        want = _dense_fit(rows, coffee.TARGET, preds, text_cols)
        for k, v in want.items():
            assert got[name][k] == pytest.approx(v, rel=1e-6, abs=1e-8), (name, k)
