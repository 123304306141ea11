"""Mix sources to target weights, measured in words.

Documents get a random key by hashing. Within a source they are ordered by that key, running word
counts come from sums over key ranges and a short window inside each range, and the mix is cut
where the source's budget is used up. A source whose target exceeds its size is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.llm.common import words
from lumenstat.sources.persist import stored


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target words of each source: ``source, source_size, target`` from rows ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share the sum of all
    sizes. No target exceeds ``max_repeats`` times its source; what is cut off goes to the others
    by weight. In order of size per weight, the share per unit of weight that is left after
    capping the sources before is largest where capping ends, so one running sum finds it.
    """
    everything = Window.partitionBy()
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(weights) + 1).cast("int"))
    by_need = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, carry: Sequence[str] | None = None, key: str = "doc_id", source: str = "source",
                text: str = "text", weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 17, rows_per_range: int = 50_000) -> DataFrame:
    """One row per document: ``row`` (a struct of the ``carry`` columns, all by default), ``size``
    in words, ``source_size``, ``target`` (both of its source) and ``taken``.

    ``taken`` is how many words of the document the mix has, repeats counted: whole epochs of the
    source, then documents in random order until the budget is reached, the last one in part.
    Null and empty texts have size 0 and are never taken; a null source is a source of its own;
    repeated rows each count; an empty table gives no rows. The order depends only on the key, the
    text and ``seed``, so reruns agree.
    """
    placed = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"),
        F.col(source).cast("string").alias("source"), F.size(words(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("order")), "mixing")
    ranges = max(1, -(-placed.count() // rows_per_range))
    placed = placed.withColumn("range", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * ranges).cast("int"))
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    targets = source_targets(sums, weights, max_repeats).withColumnRenamed("source", "of")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("of")))
              .select("of", F.col("range").alias("in_range"), "start", "source_size", "target"))
    within = Window.partitionBy("source", "range").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.sum("size").over(within) - F.col("size")
    budget, epochs = F.floor("target"), F.coalesce(F.floor(F.try_divide(F.floor("target"), "source_size")), F.lit(0))
    rest = budget - epochs * F.col("source_size")
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
            .withColumn("before", before)
            .select("row", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
                    .alias("taken")))
