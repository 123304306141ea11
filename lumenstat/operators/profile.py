"""Profiling aggregations: one ``agg`` per table, never one job per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lumenstat.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _long_table(row_df: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide row of ``{field}__{col}`` values into one row per column."""
    parts = [F.struct(F.lit(c).alias("column"), *[F.col(f"{f}__{c}").alias(f) for f in fields]) for c in cols]
    return row_df.select(F.inline(F.array(*parts)))


def distinct_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct counts with null counted as a value (``struct`` keeps null rows)."""
    return df.groupBy(*by).agg(*[F.count_distinct(F.struct(c)).alias(f"n_distinct__{c}") for c in cols])


def cardinality_profile(df: DataFrame, cols: Sequence[str] | None = None, approx_rsd: float | None = None) -> DataFrame:
    """``(column, n_distinct)``: exact with null as a value, or HyperLogLog++ estimates of
    the non-null values when ``approx_rsd`` is given."""
    cols = list(cols or df.columns)
    if approx_rsd is None:
        wide = distinct_counts(df, cols)
    else:
        wide = df.agg(*[F.approx_count_distinct(c, approx_rsd).alias(f"n_distinct__{c}") for c in cols])
    return _long_table(wide, cols, ["n_distinct"])


def present(c: Column, blank_tokens: Sequence[str] | None = None) -> Column:
    if blank_tokens:
        return c.isNotNull() & ~c.cast("string").isin(list(blank_tokens))
    return c.isNotNull()


def completeness_profile(df: DataFrame, blank_tokens: Sequence[str] | None = None) -> DataFrame:
    """``(column, n_rows, n_present, completeness)``; text in ``blank_tokens`` counts as missing."""
    cols = df.columns
    strings = set(string_columns(df))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        toks = blank_tokens if c in strings else None
        aggs.append(F.count_if(present(F.col(c), toks)).alias(f"n_present__{c}"))
    wide = df.agg(*aggs)
    long = _long_table(wide.withColumns({f"n_rows__{c}": F.col("_rows") for c in cols}), cols, ["n_rows", "n_present"])
    return long.withColumn("completeness", F.try_divide(F.col("n_present").cast("double"), F.col("n_rows")))


def complete_columns(profile: DataFrame, threshold: float = 0.9) -> DataFrame:
    return profile.where(F.col("completeness") >= threshold)


def null_audit(df: DataFrame) -> DataFrame:
    """``(column, n_null, n_rows)`` for every column; an empty string is not null."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_null__{c}") for c in cols])
    wide = wide.withColumns({f"n_rows__{c}": F.col("_rows") for c in cols})
    return _long_table(wide, cols, ["n_null", "n_rows"])


def pearson(a: Column, b: Column) -> Column:
    """Sample Pearson correlation, null (never an error) when either side is constant."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int | None = 2,
                       complete: bool = True) -> DataFrame:
    """``(col_a, col_b, r, n)`` for every ordered pair, over rows complete in all ``cols``."""
    cols = list(cols)
    src = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if complete:
        src = src.dropna("any")
    # As text, the pairs reach Spark in one call however many there are.
    pairs = [f"named_struct('_i', {i}, '_j', {j}, '_x', `{cols[i]}`, '_y', `{cols[j]}`)" for i in range(len(cols)) for j in range(i, len(cols))]
    r = pearson(F.col("_x"), F.col("_y"))
    found = src.select(F.expr(f"inline(array({', '.join(pairs)}))")).groupBy("_i", "_j").agg(
        (r if digits is None else F.round(r, digits)).alias("r"), F.count("*").alias("n"))
    names = F.array(*map(F.lit, cols))
    every = df.sparkSession.range(len(cols)).crossJoin(df.sparkSession.range(len(cols)).toDF("other")).select(
        names[F.col("id")].alias("col_a"), names[F.col("other")].alias("col_b"),
        F.least("id", "other").alias("_i"), F.greatest("id", "other").alias("_j"))
    return (every.join(F.broadcast(found), ["_i", "_j"], "left")  # a row for each pair of columns
            .select("col_a", "col_b", "r", F.coalesce("n", F.lit(0)).alias("n")))


def six_number_summary(df: DataFrame, value: str) -> DataFrame:
    """min, type-7 q1, median, mean, q3, max and n of the non-null values."""
    stats = df.agg(F.min(value).alias("min"), F.avg(value).alias("mean"), F.max(value).alias("max"), F.count(value).alias("n"))
    quartiles = F.broadcast(exact_quantiles(df, value, [0.25, 0.5, 0.75]))
    return stats.join(quartiles, F.lit(True), "left").select(
        "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"), "max", "n")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
