"""Scoring: RMSE with counts of scored and unscorable rows, and picking the best model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flag_best(df: DataFrame, metric: str, order: str, within: Sequence[str] = (), out: str = "best") -> DataFrame:
    """``out`` is true on the row with least ``metric`` within each group, first ``order`` on ties.

    Rows with a null metric are never best. The frame is a leaderboard: a handful of rows.
    """
    w = Window.partitionBy(*within).orderBy(F.col(metric).asc_nulls_last(), F.col(order).asc())
    return df.withColumn(out, (F.row_number().over(w) == 1) & F.col(metric).isNotNull())


def best_row(df: DataFrame, metric: str, order: str, within: Sequence[str] = ()) -> DataFrame:
    """One row per group: the least non-null ``metric``, smallest ``order`` on ties."""
    return (flag_best(df.where(F.col(metric).isNotNull()), metric, order, within, "_best")
            .where("_best").drop("_best"))
