"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The ASCII white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression used inside a lambda of a higher-order function is evaluated again for every
    element; bound this way it is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def running_sum(values: Column, block: int = 1024) -> Column:
    """Running totals of an array of longs.

    Works in blocks, so that appending to a growing array stays cheap for very long arrays.
    """
    zero = F.lit(0).cast("long")
    empty = F.array().cast("array<bigint>")

    def totals(array: Column) -> Column:
        return F.aggregate(
            array, F.struct(zero.alias("sum"), empty.alias("all")),
            lambda a, x: F.struct((a["sum"] + x).alias("sum"),
                                  F.concat(a["all"], F.array(a["sum"] + x)).alias("all")),
            lambda a: a["all"])

    def whole(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / block).cast("int"))
        parts = F.transform(starts, lambda i: totals(F.slice(array, i * block + 1, block)))
        return let(parts, lambda p: let(
            totals(F.transform(p, lambda x: F.element_at(x, -1))),
            lambda ends: F.flatten(F.transform(
                p, lambda x, i: F.transform(x, lambda v: v + F.when(i == 0, zero).otherwise(F.get(ends, i - 1)))))))

    return let(values, lambda v: F.when(F.size(v) > 0, whole(v)).otherwise(empty))


def broadcast_if_few(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast when a table of short rows, already stored, has at most ``max_rows`` rows.

    A larger table keeps no hint and is joined by shuffling both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
