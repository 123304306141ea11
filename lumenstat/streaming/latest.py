"""Follow a stream of values that are given anew, and keep the current one of every key.

Each batch writes its rows to a folder named for the batch, so a batch that runs again after a failure
replaces its own rows. Rows delivered twice are recognised when the table is made from all batches, so
no memory of past rows is held while the stream runs. Minimum, maximum and the number of different rows
do not depend on order, so neither late rows nor other batches change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.sources.persist import path_exists, published


def follow_latest(stream: DataFrame, keys: Sequence[str], value: str, at: str, folder: str) -> DataFrame:
    """Take in all that ``stream`` has now and return the current table, one row per key.

    The table has ``keys``, ``latest`` and ``first`` (structs of ``at`` and ``value``; of several values at one
    time the greatest is the latest and the least the first) and ``n``, the different pairs of both.
    ``folder`` keeps the table, the rows taken in and the position in the stream; a later call with it goes on
    from there. Rows without a value are ignored, null keys are keys, and a stream without rows gives an empty table.
    """
    taken_in = f"{folder}/rows"

    def add(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{taken_in}/batch={number}")

    rows = stream.where(F.col(value).isNotNull()).select(*keys, value, at)
    running = (rows.writeStream.foreachBatch(add).trigger(availableNow=True)
               .option("checkpointLocation", f"{folder}/position").start())
    running.awaitTermination()
    spark = rows.sparkSession
    known = spark.read.parquet(taken_in) if path_exists(spark, taken_in) else spark.createDataFrame([], rows.schema)
    # Rows of a key meet once; the three groupings that follow need no further exchange.
    different = known.select(*keys, at, value).repartition(*keys).groupBy(*keys, at, value).agg(F.lit(1).alias("one"))
    times = different.groupBy(*keys, at).agg(F.max(value).alias("most"), F.min(value).alias("least"), F.count("*").alias("n"))
    current = times.groupBy(*keys).agg(F.max(at).alias("until"), F.max_by("most", at).alias("most"), F.min(at).alias("since"),
                                       F.min_by("least", at).alias("least"), F.sum("n").alias("n"))
    pair = lambda time, given: F.struct(F.col(time).alias(at), F.col(given).alias(value))
    return published(current.select(*keys, pair("until", "most").alias("latest"), pair("since", "least").alias("first"), "n"),
                     f"{folder}/current")
