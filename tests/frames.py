"""Compare two result tables as multisets of rows, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(cols)].itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 5):.5f}"))
        elif isinstance(v, dt.datetime) and v.time() == dt.time():
            out.append((1, v.date().isoformat()))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int,)):
            out.append((1, f"{float(v):.5f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        da = a.date() if isinstance(a, dt.datetime) and a.time() == dt.time() else a
        db = b.date() if isinstance(b, dt.datetime) and b.time() == dt.time() else b
        return da == db
    return a == b


def diff_frames(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6, cols=None) -> list[str]:
    """Differences between two tables as multisets of rows; empty when they agree."""
    cols = list(cols or got.columns)
    problems = []
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"expected lacks columns {missing}"]
    g = sorted(rows_of(got, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    if len(g) != len(e):
        problems.append(f"row counts differ: got {len(g)}, expected {len(e)}")
    for i, (a, b) in enumerate(zip(g, e)):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: got {a} expected {b}")
            if len(problems) > 5:
                break
    return problems
