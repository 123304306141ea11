"""A Gaussian naive Bayes classifier from grouped moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_moments(df: DataFrame, label: str, features: Sequence[str], floor: float = 0.01) -> DataFrame:
    """For each class ``label, n, prior, m, v``: its share of the rows, and means and variances plus ``floor``."""
    rows = df.where(F.col(label).isNotNull())
    total = rows.agg(F.count("*").alias("total"))
    grouped = rows.groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("n"), F.array(*[F.avg(f) for f in features]).alias("m"),
        F.array(*[F.var_pop(f) + floor for f in features]).alias("v"))
    return grouped.crossJoin(F.broadcast(total)).select("label", "n", (F.col("n") / F.col("total")).alias("prior"), "m", "v")


def classify(df: DataFrame, classes: DataFrame, features: Sequence[str], out: str = "predicted") -> DataFrame:
    """Add the likeliest class of each row, the first in code-point order on ties; null with a null feature.

    The table of classes travels to every row as one array, so it should have thousands of rows at most.
    """
    known = classes.agg(F.collect_list(F.struct("label", "prior", "m", "v")).alias("_classes"))
    distance = "aggregate(zip_with(zip_with(c.m, c.v, (m, v) -> struct(m, v)), _x, (p, x) -> ln(p.v) + (x - p.m) * (x - p.m) / p.v), 0D, (s, x) -> s + x)"
    scores = F.expr(f"transform(_classes, c -> struct({distance} / 2 - ln(c.prior) as cost, c.label as label))")
    best = F.array_min(F.filter(scores, lambda s: s["cost"].isNotNull()))["label"]
    row = df.withColumn("_x", F.array(*[F.col(f).cast("double") for f in features]))
    return row.crossJoin(F.broadcast(known)).withColumn(out, best).drop("_x", "_classes")
