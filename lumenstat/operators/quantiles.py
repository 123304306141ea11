"""Exact quantiles of continuous columns, without holding all values in one task.

An approximate pass brackets each quantile between two values close to it. The second pass counts
the rows below the bracket and the distinct values inside it, so only the few rows near a quantile
are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_group(left: DataFrame, right: DataFrame, by: Sequence[str], prefix: str = "_k_") -> Column:
    """Join condition on ``by`` in which a null matches a null; ``right`` has the names with ``prefix``."""
    return reduce(Column.__and__, [left[b].eqNullSafe(right[prefix + b]) for b in by], F.lit(True))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = 10_000) -> DataFrame:
    """``by.., q``: the type-7 quantiles of the non-null values of each group, in the order of ``probs``.

    ``accuracy`` sets the width of the brackets: about four rows in ``accuracy`` are sorted for each
    quantile. Groups of up to ten times ``accuracy`` rows are sorted whole. Groups without values
    give no row.
    """
    by = list(by)
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where("_v is not null")
    ends = [min(1.0, max(0.0, p + side * 2 / accuracy)) for side in (-1, 1) for p in probs]
    near = rows.groupBy(*by).agg(F.count("*").alias("_n"), F.percentile_approx("_v", ends, accuracy).alias("_ends"))
    whole = F.col("_n") <= 10 * accuracy
    brackets = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"),
                                  F.when(~whole, F.col("_ends")[i]).alias("_low"),
                                  F.when(~whole, F.col("_ends")[i + len(probs)]).alias("_high"))
                         for i, p in enumerate(probs)])
    near = near.select(*[F.col(b).alias(f"_k_{b}") for b in by], "_n", brackets.alias("_brackets"))
    near = near if by else F.broadcast(near)  # a single row
    low, high = F.coalesce("_low", F.lit(float("-inf"))), F.coalesce("_high", F.lit(float("nan")))
    # Rows below the bracket share the value null, which sorts first.
    counts = (rows.join(near, same_group(rows, near, by)).select(*by, "_v", "_n", F.inline("_brackets"))
              .where(F.col("_v") <= high)
              .groupBy(*by, "_n", "_i", "_p", F.when(F.col("_v") >= low, F.col("_v")).alias("_x"))
              .agg(F.count("*").alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*by, "_i").orderBy(F.col("_x").asc_nulls_first()))
    place = (F.col("_n") - 1) * F.col("_p")
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_x")))
    found = (counts.withColumn("_upto", upto).groupBy(*by, "_i")
             .agg(at(F.floor(place)).alias("_a"), at(F.ceil(place)).alias("_b"), F.first(place - F.floor(place)).alias("_part")))
    q = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise((1 - F.col("_part")) * F.col("_a") + F.col("_part") * F.col("_b"))
    return (found.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_i", q.alias("q")))).alias("_q"))
            .where(F.size("_q") > 0).select(*by, F.transform("_q", lambda x: x["q"]).alias("q")))
