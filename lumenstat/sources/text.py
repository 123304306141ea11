"""Headerless delimited text with a multi-character separator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.text import strip_outer
from lumenstat.sources.persist import published


def split_fixed(line: Column, sep: str, n: int) -> list[Column]:
    """Exactly ``n`` fields of ``line`` split at the first ``n - 1`` separators.

    The last field keeps any further separators; a short line pads with empty strings.
    ``sep`` is literal text, not a pattern.
    """
    import re

    parts = F.split(line, re.escape(sep), n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def read_split_fixed(spark: SparkSession, path: str, names: Sequence[str], sep: str = "::",
                     strip: bool = True) -> DataFrame:
    """Read a text file line by line into ``len(names)`` string fields split at ``sep``."""
    lines = spark.read.text(path)
    line = strip_outer(F.col("value")) if strip else F.col("value")
    fields = split_fixed(line, sep, len(names))
    return lines.select(*[f.alias(n) for f, n in zip(fields, names)])


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "::") -> DataFrame:
    """Headerless text whose fields never contain the separator, straight into a schema."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False)


def read_ratings_file(spark: SparkSession, path: str, rejected: str) -> DataFrame:
    """Ratings from a text file of ``user::film::rating::seconds`` lines: ``user_id, movie_id, rating, epoch_s``.

    Outer white space doesn't matter, and an empty rating is null. Lines of any other form go unchanged to a new
    version of the table at ``rejected`` and never stop the job.
    """
    line = strip_outer(F.col("value"))
    parts = F.split(line, "::", -1)
    whole = lambda i: F.when(F.get(parts, F.lit(i)).rlike(r"^[+-]?[0-9]+\z"), F.get(parts, F.lit(i))).try_cast("long")
    score = F.get(parts, F.lit(2))
    number = F.when(score.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), score).try_cast("double")
    read = spark.read.text(path).select("value", whole(0).alias("user_id"), whole(1).alias("movie_id"), number.alias("rating"), whole(3).alias("epoch_s"),
                                        ((F.size(parts) == 4) & ((score == "") | number.isNotNull())).alias("fits"))
    good = F.col("fits") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("epoch_s").isNotNull()
    published(read.where(~F.coalesce(good, F.lit(False))).select("value"), rejected)
    return read.where(good).select("user_id", "movie_id", "rating", "epoch_s")
