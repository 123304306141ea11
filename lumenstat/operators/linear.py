"""Ordinary least squares with numeric and text predictors, aliased terms reported as null.

The design matrix is never built. Spark adds up moments of the numeric columns, and one aggregate over
grouping sets has the size and means of every level of a text predictor, and of every pair of levels that
occur together. The largest text predictor may have any number of levels: its indicators are eliminated first,
which leaves a system of the other columns within its levels. Columns are kept from left to right (intercept
first, then predictors in order, levels in code-point order without the lowest), the others are aliased.

Predictions join a table of coefficients for each text predictor.
"""

from __future__ import annotations

import ctypes
import glob
import math
import os
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.operators.profile import six_number_summary
from lumenstat.operators.stats import t_quantile, t_two_sided_p
from lumenstat.sources.persist import stored

_ALIAS_TOL = 1e-10
INTERCEPT = "(Intercept)"
#: Coefficient tables of up to so many levels are sent to every task.
_FEW_LEVELS = 100_000


@dataclass
class Term:
    name: str
    column: str | None          # None for the intercept
    level: str | None = None    # set for an indicator


@dataclass
class OlsFit:
    target: str
    terms: list[Term]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    n: int
    rank: int
    df_resid: int
    rss: float
    tss: float
    numeric: dict[str, float] = field(default_factory=dict)
    levels: dict[str, tuple[list[str], np.ndarray]] = field(default_factory=dict)
    means: np.ndarray | None = None
    cov_unscaled: np.ndarray | None = None
    kept_index: list[int] = field(default_factory=list)

    @property
    def sigma(self) -> float | None:
        return math.sqrt(self.rss / self.df_resid) if self.df_resid > 0 else None

    @property
    def r2(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    @property
    def adj_r2(self) -> float | None:
        if self.r2 is None or self.df_resid <= 0:
            return None
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    @property
    def f_stat(self) -> float | None:
        r2 = self.r2
        if r2 is None or self.rank <= 1 or self.df_resid <= 0 or r2 >= 1.0:
            return None
        return (r2 / (self.rank - 1)) / ((1.0 - r2) / self.df_resid)

    def coefficient_rows(self) -> list[tuple]:
        return [(t.name, e, s, tv, pv) for t, e, s, tv, pv in
                zip(self.terms, self.estimate, self.std_error, self.t_value, self.p_value)]

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the fitted mean; null when a text predictor holds a level unseen in the fitted rows,
        or any predictor is null. Aliased terms contribute nothing."""
        total = F.lit(self.estimate[0])
        for c, b in self.numeric.items():
            total = total + F.lit(b) * F.col(c).cast("double")
        for i, (c, (levels, effects)) in enumerate(self.levels.items()):
            level, effect = f"_level{i}", f"_effect{i}"
            table = df.sparkSession.createDataFrame(pa.table({level: pa.array(levels, pa.string()), effect: effects}))
            df = df.join(F.broadcast(table) if len(levels) <= _FEW_LEVELS else table, F.col(c) == F.col(level), "left")
            total = total + F.col(effect)
        extra = [f"_{k}{i}" for i in range(len(self.levels)) for k in ("level", "effect")]
        return df.withColumn(out, total).drop(*extra)


@contextmanager
def serial_blas():
    """Run NumPy's linear algebra on one BLAS thread inside the block.

    The systems solved on the driver are small (one row per design column). A threaded
    BLAS gains nothing on them, and its spinning worker threads compete with the
    session's own threads; a 130 x 130 inverse was seen to stall for minutes that way.
    Does nothing when NumPy's bundled OpenBLAS cannot be found.
    """
    lib = _openblas()
    if lib is None:
        yield
        return
    before = lib.get()
    lib.set(1)
    try:
        yield
    finally:
        lib.set(before)


@dataclass
class _BlasThreads:
    get: Callable[[], int]
    set: Callable[[int], None]


_BLAS: list = []


def _openblas() -> _BlasThreads | None:
    if not _BLAS:
        found = None
        libs = glob.glob(os.path.join(os.path.dirname(np.__file__), os.pardir, "numpy.libs", "*openblas*"))
        for path in libs:
            try:
                lib = ctypes.CDLL(path)
            except OSError:
                continue
            for suffix in ("64_", ""):
                getter = getattr(lib, f"scipy_openblas_get_num_threads{suffix}", None) or \
                    getattr(lib, f"openblas_get_num_threads{suffix}", None)
                setter = getattr(lib, f"scipy_openblas_set_num_threads{suffix}", None) or \
                    getattr(lib, f"openblas_set_num_threads{suffix}", None)
                if getter is not None and setter is not None:
                    found = _BlasThreads(getter, setter)
                    break
            if found:
                break
        _BLAS.append(found)
    return _BLAS[0]


def _independent_columns(C: np.ndarray, scale: np.ndarray | None = None) -> list[int]:
    """Columns of the cross-product matrix ``C`` kept left to right.

    A column is kept when its residual variance given the columns already kept, as a
    share of its own variance or of ``scale``, exceeds the aliasing tolerance. The inverse of the kept
    block is extended by one row and column at a time (bordering), so each step costs a
    matrix-vector product instead of a fresh solve: O(P^3) overall.
    """
    kept: list[int] = []
    inv = np.zeros((0, 0))
    for j in range(C.shape[0]):
        cjj = C[j, j]
        if cjj <= 0 or not np.isfinite(cjj):
            continue
        v = C[kept, j]
        w = inv @ v if kept else v
        resid = cjj - float(v @ w) if kept else cjj
        if resid > _ALIAS_TOL * (cjj if scale is None else scale[j]):
            k = len(kept)
            grown = np.empty((k + 1, k + 1))
            grown[:k, :k] = inv + np.outer(w, w) / resid
            grown[:k, k] = grown[k, :k] = -w / resid
            grown[k, k] = 1.0 / resid
            inv = grown
            kept.append(j)
    return kept


def _level_means(data: DataFrame, cats: Sequence[str], ys: Sequence[str]):
    """Per text predictor a table of its levels, ``level, n, means``; per pair, of levels that occur together."""
    single = [[c] for c in cats]
    pairs = [[a, b] for i, a in enumerate(cats) for b in cats[i + 1:]]
    if not cats:
        return {}, {}
    found = data.groupingSets(single + pairs, *cats).agg(
        *[F.grouping(c).alias(f"_no{i}") for i, c in enumerate(cats)], F.count("*").alias("_n"), *[F.avg(y).alias(f"_m{i}") for i, y in enumerate(ys)])
    found = found.toDF(*[f"_l{i}" for i in range(len(cats))], *found.columns[len(cats):]).toArrow().to_pandas()

    def of(*chosen: str):
        match = np.ones(len(found), bool)
        for i, c in enumerate(cats):
            match &= found[f"_no{i}"].to_numpy() == (c not in chosen)
        return found[match]

    levels = {c: of(c).sort_values(f"_l{i}").reset_index(drop=True).rename(columns={f"_l{i}": "level"}) for i, c in enumerate(cats)}
    together = {}
    for a, b in pairs:
        rows = of(a, b)
        places = [levels[c]["level"].searchsorted(rows[f"_l{cats.index(c)}"]) for c in (a, b)]
        together[a, b] = (places[0], places[1], rows["_n"].to_numpy(float))
        together[b, a] = (places[1], places[0], rows["_n"].to_numpy(float))
    return levels, together


def _reference_levels(known: np.ndarray) -> list[int]:
    """Levels whose indicators follow from the columns before them, the lowest first.

    ``known`` has, for each level, what those columns amount to within it. A level is aliased if no later
    one has the same rank of columns yet.
    """
    chosen, basis = [], np.zeros((0, known.shape[1]))
    for row in [0, *range(len(known) - 1, 0, -1)]:
        left = known[row] - basis.T @ (basis @ known[row])
        left = left - basis.T @ (basis @ left)
        size = np.linalg.norm(left)
        if size > 1e-7 * max(np.linalg.norm(known[row]), 1e-300):
            chosen.append(row)
            basis = np.vstack([basis, left / size])
            if len(chosen) == known.shape[1]:
                break
    return chosen


def ols(df: DataFrame, target: str, predictors: Sequence[str], categorical: Sequence[str] = (),
        complete: bool = True) -> OlsFit:
    """Least squares of ``target`` on an intercept and ``predictors`` in order.

    Predictors named in ``categorical`` (or of string type) are dummy-coded. The driver holds a square
    matrix of all columns but those of the text predictor with most levels, and of that one a row a level.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cats = [c for c in predictors if c in set(categorical) or c in string_cols]
    nums = [c for c in predictors if c not in cats]
    data = df.select(F.col(target).cast("double").alias(target), *[F.col(c).cast("double").alias(c) for c in nums],
                     *[F.col(c).cast("string").alias(c) for c in cats])
    if complete:
        data = data.dropna("any")

    ys = [target, *nums]
    pairs = [(i, j) for i in range(len(ys)) for j in range(i, len(ys))]
    g = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(ys)],
                 *[F.covar_pop(ys[i], ys[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    n = int(g["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    mean_y, tss = float(g["m0"]), float(g["c0_0"] or 0.0) * n
    levels, together = _level_means(data, cats, ys)

    # The predictor to eliminate; without text predictors, all rows are of one level.
    largest = max(cats, key=lambda c: len(levels[c]), default=None)
    size = levels[largest]["_n"].to_numpy(float) if largest else np.array([float(n)])
    level_y = levels[largest]["_m0"].to_numpy(float) if largest else np.array([mean_y])

    # The other columns: their places, means, means within each level, and centred cross products.
    places, width = {}, 0
    for c in (c for c in predictors if c != largest):
        places[c] = slice(width, width + (len(levels[c]) - 1 if c in levels else 1))
        width = places[c].stop
    mean, within, C, cy = np.zeros(width), np.zeros((len(size), width)), np.zeros((width, width)), np.zeros(width)
    for a, at in places.items():
        if a in levels:
            mean[at] = levels[a]["_n"].to_numpy(float)[1:] / n
            cy[at] = n * mean[at] * (levels[a]["_m0"].to_numpy(float)[1:] - mean_y)
            whole = np.zeros((len(size), len(levels[a])))
            row, column, count = together[largest, a]
            whole[row, column] = count / size[row]
            within[:, at] = whole[:, 1:]
        else:
            i = ys.index(a)
            mean[at], cy[at] = g[f"m{i}"], n * (g[f"c0_{i}"] or 0.0)
            within[:, at] = (levels[largest][f"_m{i}"].to_numpy(float) if largest else mean[at])[:, None]
        for b, to in places.items():
            if a in levels and b in levels:
                counts = np.zeros((len(levels[a]), len(levels[b])))
                if a == b:
                    np.fill_diagonal(counts, levels[a]["_n"].to_numpy(float))
                else:
                    row, column, count = together[a, b]
                    counts[row, column] = count
                C[at, to] = counts[1:, 1:] - np.outer(levels[a]["_n"][1:], levels[b]["_n"][1:]) / n
            elif a in levels:
                i = ys.index(b)
                C[at, to] = (levels[a]["_n"] * (levels[a][f"_m{i}"] - g[f"m{i}"])).to_numpy(float)[1:, None]
                C[to, at] = C[at, to].T
            elif b not in levels:
                i, j = sorted((ys.index(a), ys.index(b)))
                C[at, to] = n * (g[f"c{i}_{j}"] or 0.0)

    with serial_blas():
        spread = within - mean
        W = C - spread.T @ (size[:, None] * spread)
        wy = cy - spread.T @ (size * (level_y - mean_y))
        kept = _independent_columns(W, np.diag(C))
        before = places[predictors[list(predictors).index(largest) - 1]].stop if largest and predictors[0] != largest else 0
        implied = [j for j in _independent_columns(C[:before, :before]) if j not in set(kept)]  # kept, but alias levels
        inverse = np.linalg.inv(W[np.ix_(kept, kept)]) if kept else np.zeros((0, 0))
        slope = inverse @ wy[kept]
        follow = inverse @ W[np.ix_(kept, implied)]
        known = np.column_stack([np.ones(len(size)), within[:, implied] - within[:, kept] @ follow])
        fixed = _reference_levels(known)
        back = np.linalg.pinv(known[fixed])
        height = level_y - within[:, kept] @ slope
        base = back @ height[fixed]
        # Each estimate is a combination of the slopes within levels and of the fixed levels' means.
        at_fixed, noise = within[np.ix_(fixed, kept)], 1.0 / size[fixed]
        share = known @ back
        rest = within[:, kept] - share @ at_fixed
        turned = np.eye(len(kept)) + follow @ back[1:] @ at_fixed
        spread_of = lambda means, slopes: (means ** 2 @ noise) + np.einsum("ij,jk,ik->i", slopes, inverse, slopes)
        effect = height - known @ base
        effect[fixed] = 0.0
        effect_var = 1.0 / size + spread_of(share, rest)
        base_var = spread_of(back, back @ at_fixed)
        column, variance = np.full(width, np.nan), np.full(width, np.nan)
        column[kept], variance[kept] = slope - follow @ base[1:], spread_of(follow @ back[1:], turned)
        column[implied], variance[implied] = base[1:], base_var[1:]

    terms, estimate, unscaled = [Term(INTERCEPT, None)], [float(base[0])], [float(base_var[0])]
    fit = OlsFit(target=target, terms=terms, estimate=estimate, std_error=[], t_value=[], p_value=[], n=n,
                 rank=len(kept) + len(size), df_resid=n - len(kept) - len(size), rss=0.0, tss=tss,
                 means=mean[kept], cov_unscaled=inverse, kept_index=kept)
    aliased = np.zeros(len(size), bool)
    aliased[fixed] = True
    for c in predictors:
        values, variances = (column[places[c]], variance[places[c]]) if c != largest else (
            np.where(aliased, np.nan, effect)[1:], effect_var[1:])
        names = levels[c]["level"].tolist() if c in levels else None
        terms += [Term(f"{c}{v}", c, v) for v in names[1:]] if names else [Term(c, c)]
        estimate += [None if np.isnan(v) else float(v) for v in values]
        unscaled += variances.tolist()
        if names:
            fit.levels[c] = (names, np.append(0.0, np.nan_to_num(values)))
        else:
            fit.numeric[c] = float(np.nan_to_num(values[0]))

    # A second scan has the exact residual sum of squares.
    resid = F.col(target) - F.col("prediction")
    fit.rss = float(fit.predict(data).agg(F.sum(resid * resid)).first()[0] or 0.0)
    _fill_inference(fit, unscaled)
    return fit


def _fill_inference(fit: OlsFit, unscaled: Sequence[float]) -> None:
    """Standard errors, t and p values from the variance of each estimate at a residual variance of one."""
    df = fit.df_resid
    sigma2 = fit.rss / df if df > 0 else float("nan")
    for e, v in zip(fit.estimate, unscaled):
        s = math.sqrt(sigma2 * max(v, 0.0)) if e is not None and sigma2 * v == sigma2 * v else None
        t = e / s if s else None
        fit.std_error.append(s)
        fit.t_value.append(t)
        fit.p_value.append(t_two_sided_p(t, df) if t is not None and df > 0 else None)


def coefficient_table(spark, fit: OlsFit, extra: Sequence[tuple] = ()) -> DataFrame:
    """``(term, estimate, std_error, t_value, p_value)``; aliased terms carry nulls."""
    rows = fit.coefficient_rows() + list(extra)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def residual_summary(df: DataFrame, fit: OlsFit, predictors: Sequence[str]) -> DataFrame:
    """min, type-7 quartiles and max of the residuals over the fitted rows."""
    data = fit.predict(df.select(fit.target, *predictors).dropna("any"))
    residuals = stored(data.select((F.col(fit.target).cast("double") - F.col("prediction")).alias("_r")), "residuals")
    return six_number_summary(residuals, "_r").select(*[F.col(c).alias(f"res_{c}") for c in ("min", "q1", "median", "q3", "max")])


def fitted_band(fit: OlsFit, basis_rows: np.ndarray, level: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Fitted mean and the half-width of its confidence band at rows of the numeric basis."""
    kept = fit.kept_index
    b = np.asarray(basis_rows, dtype=float)
    beta = np.array([fit.estimate[1 + j] for j in kept], dtype=float)
    centred = b[:, kept] - fit.means
    mean_y = fit.estimate[0] + float(np.dot(beta, fit.means))
    yhat = mean_y + centred @ beta
    sigma2 = fit.rss / fit.df_resid
    with serial_blas():
        var = sigma2 * (1.0 / fit.n + np.einsum("ij,jk,ik->i", centred, fit.cov_unscaled, centred))
    q = t_quantile(0.5 + level / 2, fit.df_resid)
    return yhat, q * np.sqrt(np.maximum(var, 0.0))
