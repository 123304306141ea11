"""The statistics behind the studies' charts, returned as tables.

Histogram edges follow the usual plotting convention for a given bin count: with ``lo``
and ``hi`` the extremes, ``w = (hi - lo) / (bins - 1)``, ``origin = w/2 + floor((lo - w/2) / w) * w``
and right-closed bins ``greatest(ceil((x - origin) / w - 1e-8) - 1, 0)``. Extremes are a
one-row aggregate joined back (a broadcast of one row), so nothing is collected to build
the plan, and the bin list is generated from that row, so empty bins appear with n = 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.quantiles import exact_quantiles, same_group


def _bin_of(x: Column, origin: Column, w: Column) -> Column:
    return F.greatest(F.ceil(F.try_divide(x - origin, w) - F.lit(1e-8)) - 1, F.lit(0)).cast("int")


def histogram(df: DataFrame, value: str, bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """``(by.., bin, lower, upper, n)`` with every bin from 0 to the bin of the maximum."""
    by = list(by)
    x = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = x.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    w = F.try_divide(F.col("_hi") - F.col("_lo"), F.lit(float(bins - 1)))
    origin = w / 2 + F.floor(F.try_divide(F.col("_lo") - w / 2, w)) * w
    stats = (stats.withColumn("_w", F.when(F.col("_hi") > F.col("_lo"), w))
             .withColumn("_origin", F.when(F.col("_hi") > F.col("_lo"), origin).otherwise(F.col("_lo"))))
    last = F.when(F.col("_w").isNull(), F.lit(0)).otherwise(_bin_of(F.col("_hi"), F.col("_origin"), F.col("_w")))
    grid = stats.select(*by, "_w", "_origin", "_hi", F.explode(F.sequence(F.lit(0), last)).alias("bin"))
    edges = stats.select(*by, "_w", "_origin")
    # One row per group: tiny whatever the data size.
    joined = x.join(F.broadcast(edges), by, "inner") if by else x.crossJoin(F.broadcast(edges))
    counts = (joined.withColumn("bin", F.when(F.col("_w").isNull(), F.lit(0))
                                .otherwise(_bin_of(F.col("_x"), F.col("_origin"), F.col("_w"))))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n")))
    lower = F.when(F.col("_w").isNull(), F.col("_origin")).otherwise(F.col("_origin") + F.col("bin") * F.col("_w"))
    upper = F.when(F.col("_w").isNull(), F.col("_hi")).otherwise(lower + F.col("_w"))
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def annotated_histogram(df: DataFrame, value: str, bins: int = 10, digits: int = 3) -> DataFrame:
    """Histogram with the mean and type-7 median, rounded, repeated on every row."""
    marks = df.agg(F.round(F.avg(value), digits).alias("mean"), F.round(F.median(value), digits).alias("median"))
    return histogram(df, value, bins).crossJoin(F.broadcast(marks))


def stack_columns(df: DataFrame, cols: Sequence[str], value: str, name_col: str = "by",
                  value_col: str = "value") -> DataFrame:
    """One row per (input row, column in ``cols``): ``(name_col, value_col, value)``."""
    parts = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in cols]
    return df.select(F.col(value).alias("_y"), F.inline(F.array(*parts))).withColumnRenamed("_y", value)


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, type-7 q1, median, q3, whiskers at the extreme values within 1.5 IQR of
    the box, and the count of values beyond them. Null group keys form their own group."""
    by = list(by)
    v = F.col(value)
    rows = df.where(v.isNotNull())
    boxes = exact_quantiles(rows, value, [0.25, 0.5, 0.75], by).select(
        *[F.col(b).alias(f"_k_{b}") for b in by], *[F.col("q")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = v.between(F.col("q1") - reach, F.col("q3") + reach)
    return (rows.join(boxes, same_group(rows, boxes, by)).groupBy(*by, "q1", "median", "q3")
            .agg(F.count("*").alias("n"), F.min(F.when(inside, v)).alias("lower"), F.max(F.when(inside, v)).alias("upper"),
                 F.count_if(~inside).alias("n_outliers"))
            .select(*by, "n", "q1", "median", "q3", "lower", "upper", "n_outliers"))


def ranked_counts(df: DataFrame, col: str) -> DataFrame:
    """Counts per value with a gap-free display rank: most first, then value, null last."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.col(col).asc_nulls_last())
    return counts.withColumn("display_rank", F.row_number().over(w).cast("int"))


def period_totals(df: DataFrame, period: str, value: str) -> DataFrame:
    return df.groupBy(period).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))


def scatter_with_fit(df: DataFrame, y: str, xs: Sequence[str], show: dict[str, Column] | None = None) -> DataFrame:
    """One fitted line per x over all complete pairs, and how many pairs the chart shows."""
    show = show or {}
    out = None
    for x in xs:
        pair = F.col(x).isNotNull() & F.col(y).isNotNull()
        shown = pair & show[x] if x in show else pair
        part = df.agg(F.lit(x).alias("x_col"), F.regr_slope(y, x).alias("slope"),
                      F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
                      F.regr_count(y, x).alias("n"), F.count_if(shown).alias("n_shown"))
        out = part if out is None else out.unionByName(part)
    return out
