"""Relational building blocks: membership, set differences, group sizes and top groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_seen(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose value of every key, tested on its own, occurs in ``other``.

    A null matches a null. One semi join per key against that key's distinct values.
    """
    out = df
    for k in keys:
        seen = other.select(F.col(k).alias("_seen")).distinct()
        out = out.join(seen, out[k].eqNullSafe(seen["_seen"]), "left_semi")
    return out


def rows_not_in(df: DataFrame, other: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` equal on all shared columns, nulls equal.

    Left repeats survive, unlike ``subtract``.
    """
    cols = list(on) if on is not None else [c for c in df.columns if c in set(other.columns)]
    right = other.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(right[f"_r_{c}"]) for c in cols])
    return df.join(right, cond, "left_anti")


def filter_members(df: DataFrame, key: str, members: DataFrame, member_key: str | None = None) -> DataFrame:
    """Rows whose key occurs among ``members`` (null-safe semi join)."""
    m = members.select(F.col(member_key or key).alias("_m")).distinct()
    return df.join(m, df[key].eqNullSafe(m["_m"]), "left_semi")


def with_group_size(df: DataFrame, key: str, out: str) -> DataFrame:
    """Each row's group row count, by aggregate-and-join so a hot key is combined map-side."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return df.join(sizes.withColumnRenamed(key, "_gk"), df[key].eqNullSafe(F.col("_gk")), "left").drop("_gk")


def top_groups(df: DataFrame, key: str, value: str, n: int = 10, digits: int = 6) -> DataFrame:
    """Groups whose rounded total ranks within the first ``n``; ties at the boundary kept.

    The window runs over the aggregate (one row per group), never over fact rows.
    """
    totals = df.groupBy(key).agg(F.round(F.sum(value), digits).alias("total"))
    ranked = totals.withColumn("rank", F.rank().over(Window.orderBy(F.desc("total"))))
    return ranked.where(F.col("rank") <= n)


def multi_valued_keys(df: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys linked to more than one distinct value of ``attr`` (nulls not counted)."""
    return (df.groupBy(key).agg(F.count_distinct(attr).alias("n_values"))
            .where(F.col("n_values") > 1))


def value_span(df: DataFrame, key: str, attr: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count_distinct(attr).alias("n_years"),
                                (F.max(attr) - F.min(attr)).cast("int").alias("span"))
            .where(F.col("n_years") > 1))


def convert_units(df: DataFrame, cols: Sequence[str], unit_col: str, from_unit: str, to_unit: str,
                  factor: float) -> DataFrame:
    """Scale ``cols`` where the unit is ``from_unit`` and relabel the unit, so a rerun is a no-op."""
    is_from = F.col(unit_col) == F.lit(from_unit)
    upd: dict[str, Column] = {c: F.when(is_from, F.col(c) * F.lit(factor)).otherwise(F.col(c)) for c in cols}
    upd[unit_col] = F.when(is_from, F.lit(to_unit)).otherwise(F.col(unit_col))
    return df.withColumns(upd)
