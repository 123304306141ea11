"""A penalised natural cubic spline that chooses its own smoothness by generalised cross-validation.

Between two knots the curve is a cubic polynomial, so power sums for each interval hold all that a fit
needs, whatever the number of rows. One aggregate yields them; every penalty is then tried on a small matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Basis:
    """Splines given by their values at ``knots``.

    ``cubics[j]`` turns these values into the four coefficients of the polynomial right of knot ``j``;
    ``roughness`` gives the integral of the squared second derivative.
    """

    knots: np.ndarray
    cubics: np.ndarray
    roughness: np.ndarray

    @classmethod
    def at(cls, knots: np.ndarray) -> Basis:
        h, k = np.diff(knots), len(knots)
        second = np.zeros((k, k - 2))
        inner = np.arange(k - 2)
        second[inner, inner], second[inner + 1, inner], second[inner + 2, inner] = 1 / h[:-1], -1 / h[:-1] - 1 / h[1:], 1 / h[1:]
        gram = np.diag((h[:-1] + h[1:]) / 3) + np.diag(h[1:-1] / 6, 1) + np.diag(h[1:-1] / 6, -1)
        bend = np.zeros((k, k))  # second derivatives at the knots; none at both ends
        bend[1:-1] = np.linalg.solve(gram, second.T)
        value, step = np.eye(k), h[:, None]
        left, right = bend[:-1], bend[1:]
        cubics = np.stack([value[:-1], (value[1:] - value[:-1]) / step - step * (2 * left + right) / 6, left / 2, (right - left) / (6 * step)], axis=1)
        return cls(knots, cubics, second @ bend[1:-1])

    def rows(self, u: np.ndarray) -> np.ndarray:
        """What each knot's value adds to the curve at ``u``."""
        j = np.clip(np.searchsorted(self.knots, u, side="right") - 1, 0, len(self.knots) - 2)
        return np.einsum("ip,ipk->ik", (u - self.knots[j])[:, None] ** np.arange(4), self.cubics[j])


def penalised_trend(df: DataFrame, x: str, y: str, points: int = 80, knots: int = 10) -> list[tuple]:
    """``point, x, fit, lower, upper, edf`` on an even grid, with a band of 1.96 standard errors.

    Knots lie at even quantiles of the distinct values of ``x``, scaled to 0..1. Rows with a null take no
    part; fewer than four distinct values give no curve.
    """
    data = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    values = data.select("x").distinct()
    ends = values.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n")).first()
    if ends["n"] < 4:
        return []
    low, span = ends["low"], ends["high"] - ends["low"]
    scaled = (F.col("x") - low) / span
    quantiles = exact_quantiles(values.select(scaled.alias("u")), "u", [i / (knots - 1) for i in range(knots)]).first()["q"]
    basis = Basis.at(np.unique(quantiles))
    places = F.array(*map(F.lit, basis.knots.tolist()))
    interval = F.size(F.filter(F.slice(places, 2, len(basis.knots) - 2), lambda k: k <= F.col("u")))
    s = F.col("u") - F.get(places, F.col("j"))
    sums = data.select(scaled.alias("u"), "y").withColumn("j", interval).withColumn("s", s).groupBy("j").agg(
        F.array(*[F.sum(F.pow("s", F.lit(i))) for i in range(7)]).alias("s"), F.array(*[F.sum(F.col("y") * F.pow("s", F.lit(i))) for i in range(4)]).alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("yy")).collect()  # one row for each interval
    gram, moment, size = np.zeros_like(basis.roughness), np.zeros(len(basis.knots)), 0.0
    power = np.add.outer(np.arange(4), np.arange(4))
    for r in sums:
        cubic = basis.cubics[r["j"]]
        gram += cubic.T @ np.array(r["s"])[power] @ cubic
        moment += cubic.T @ np.array(r["sy"])
        size += r["s"][0]
    squares = sum(r["yy"] for r in sums)

    def fit(penalty: float) -> tuple:
        inverse = np.linalg.inv(gram + penalty * basis.roughness)
        heights, edf = inverse @ moment, float(np.trace(inverse @ gram))
        rss = max(squares - 2 * heights @ moment + heights @ gram @ heights, 0.0)
        return size * rss / (size - edf) ** 2 if size > edf else np.inf, heights, edf, rss, inverse

    _, heights, edf, rss, inverse = min((fit(size * 10 ** (j / 2)) for j in range(-16, 5)), key=lambda f: f[0])
    grid = np.linspace(0, 1, points)
    rows = basis.rows(grid)
    error = np.sqrt(np.einsum("ij,jk,ik->i", rows, inverse, rows) * rss / (size - edf)) if size > edf else np.full(points, np.nan)
    curve = rows @ heights
    return [(i + 1, *map(float, v), edf) for i, v in enumerate(zip(low + grid * span, curve, curve - 1.96 * error, curve + 1.96 * error))]
