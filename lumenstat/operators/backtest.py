"""Test an effects model on each period with a fit on all earlier ones.

The fits of all periods are made together: every effect table holds one effect for each period, so the
rows are read as often as for a single fit. Periods are few, such as years; keys may be many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def backtest(df: DataFrame, target: str, keys: Sequence[str], period: str) -> DataFrame:
    """One row per value of ``period`` but the first: ``period, n_past, n, n_known, rmse_mean, rmse_effects``.

    The model is the mean of the past plus the mean residual of each key in turn. A row with a key that the
    past lacks, or a null one, is predicted by the mean; ``n_known`` counts the others. Rows need a
    target and a period; without a second period the result is empty.
    """
    totals = df.groupBy(period).agg(F.count("*").alias("n"), F.sum(F.col(target).cast("double")).alias("sum")).orderBy(period).collect()
    past, n, total = [], 0, 0.0
    for before, now in zip(totals, totals[1:]):
        n, total = n + before["n"], total + before["sum"]
        past.append((now[period], n, total / n))
    spark = df.sparkSession
    periods = spark.createDataFrame(past, df.select(period).schema.add("n_past", "long").add("_mean", "double"))
    if not past:
        return periods.selectExpr(f"`{period}`", "n_past", "0L n", "0L n_known", "0D rmse_mean", "0D rmse_effects")

    rows, known = df.select(target, period, *keys), []
    for i, key in enumerate(keys):
        effects = []
        for p, (start, _, mean) in enumerate(past):
            explained = " + ".join([f"double('{mean!r}')", *[f"{e}[{p}]" for e in known]])
            effects.append(f"avg(case when `{period}` < {start} then `{target}` - ({explained}) end)")
        table = rows.groupBy(key).agg(F.expr(f"array({', '.join(effects)})").alias(f"_effect{i}")).where(F.col(key).isNotNull())
        rows, known = rows.join(table, key, "left"), [*known, f"_effect{i}"]

    place = F.array_position(F.array(*[F.lit(start) for start, _, _ in past]), F.col(period)).cast("int") - 1
    effect = sum((F.get(e, place) for e in known), F.lit(0.0))
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col(target) - guess, 2)))
    return (rows.withColumn("_effect", effect).join(F.broadcast(periods), period)
            .groupBy(period, "n_past").agg(
                F.count("*").alias("n"), F.count("_effect").alias("n_known"), rmse(F.col("_mean")).alias("rmse_mean"),
                rmse(F.col("_mean") + F.coalesce("_effect", F.lit(0.0))).alias("rmse_effects")))
