"""Mines hard negatives: rows of another label that score somewhat below an anchor's positives.

Each positive asks for the best negatives in a window of scores below its own, and the windows of one
anchor overlap. Their upper limits split all scores into disjoint slots. Every block of rows keeps its
best few rows for each slot, the blocks' lists are merged, and one walk through the slots, from high to
low, answers all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.sources.persist import stored

FOUND = "anchor_id bigint, slot int, id bigint, score bigint"
#: Sums up to this size are exact in floating point.
EXACT = float(1 << 53)


def products(rows: np.ndarray, anchor_rows: np.ndarray) -> np.ndarray:
    """Integer inner products, by the fast floating-point routine where that is exact."""
    reach = np.abs(rows.astype(float)).max(initial=0) * np.abs(anchor_rows.astype(float)).max(initial=0) * rows.shape[1]
    if reach < EXACT:
        return (anchor_rows.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchor_rows @ rows.T


def best_of_slots(ids: np.ndarray, scores: np.ndarray, slots: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each slot, ties to the smaller id; ``ids`` ascend."""
    order = np.lexsort((-scores, slots))
    slots = slots[order]
    starts = np.flatnonzero(np.diff(slots, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def search(k: int, choose: Callable, strip: int = 256) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Compares a block of anchors with a block of rows, a strip of anchors at a time.

    ``choose(anchor, scores, labels)`` returns the places of rows that count, and their slots.
    """
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_values("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            vectors = np.stack(rows["v"].to_list())
            for low in range(0, len(anchors), strip):
                part = anchors.iloc[low:low + strip]
                for anchor, scores in zip(part.itertuples(), products(vectors, np.stack(part["v"].to_list()))):
                    places, slots = choose(anchor, scores, labels)
                    places = places[ids[places] != anchor.id]
                    slots = slots[places]
                    best = best_of_slots(ids[places], scores[places], slots, k)
                    found.append(pd.DataFrame({"anchor_id": anchor.id, "slot": slots[best], "id": ids[places[best]], "score": scores[places[best]]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "slot", "id", "score")}, dtype="int64")
    return run


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "vector",
                        positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                        block_rows: int = 8_192, block_anchors: int = 4_096) -> DataFrame:
    """Hard negatives for each pair of an anchor and one of its positives.

    Scores are inner products of ``vector``, an array of longs, with the anchor's; higher ones come
    first, ties by the smaller ``key``. An anchor's positives are its first other rows of the same label.
    A pair's negatives are the first rows of other labels that score from ``lowest`` to ``highest`` percent
    of the positive; where fewer exist, all are returned. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null key, label or vector take no part, and vectors meet those of the same length only. Of
    rows that share a key, the one with the least label and vector counts. Other columns are not read.
    Anchors and rows meet in blocks, so no task holds more than one block of each.
    """
    unique = (rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("v")).alias("row"), is_anchor.alias("is_anchor"))
              .where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & F.col("row.v").isNotNull())
              .groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")))
    unique = stored(unique.select("id", "row.*", F.size("row.v").alias("width"), "is_anchor"), "rated-vectors")
    anchors = unique.where("is_anchor")
    n_blocks, n_anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((unique, block_rows), (anchors, block_anchors)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    together = ("width", "block", "anchor_block")
    blocks = unique.drop("is_anchor").withColumn("block", dealt(n_blocks)).withColumn("anchor_block", every(n_anchor_blocks)).groupBy(*together)

    def best(asked: DataFrame, k: int, choose: Callable) -> DataFrame:
        asked = asked.withColumn("anchor_block", dealt(n_anchor_blocks)).withColumn("block", every(n_blocks))
        found = asked.toDF(*asked.columns).groupBy(*together).cogroup(blocks).applyInPandas(search(k, choose), FOUND)
        place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
        return found.withColumn("place", place).where(F.col("place") <= k)

    def same_label(anchor, scores, labels):
        return np.flatnonzero(labels == anchor.label), np.zeros(len(labels), np.int64)

    def in_windows(anchor, scores, labels):
        percent, limits = 100 * scores, np.asarray(anchor.limits)  # limits ascend
        inside = (labels != anchor.label) & (percent >= anchor.least) & (percent <= limits[-1])
        return np.flatnonzero(inside), len(limits) - 1 - np.searchsorted(limits, percent)

    score = F.col("score")
    pairs = stored(best(anchors.drop("is_anchor"), positives, same_label).select(
        "anchor_id", F.col("id").alias("positive_id"), score.alias("positive_score"),
        (score * lowest).alias("low"), (score * highest).alias("high")).where("low <= high"), "positives")
    windows = pairs.groupBy("anchor_id").agg(F.array_sort(F.collect_set("high")).alias("limits"), F.min("low").alias("least"))
    asked = anchors.drop("is_anchor").join(windows.withColumnRenamed("anchor_id", "id"), "id")
    slots = best(asked, negatives, in_windows).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-score).alias("below"), "id"))).alias("found"))
    fits = lambda x: (-100 * x["below"]).between(F.col("low"), F.col("high"))
    answered = pairs.join(slots, "anchor_id").select("*", F.posexplode(F.slice(F.filter("found", fits), 1, negatives)).alias("i", "n"))
    return answered.select("anchor_id", "positive_id", (F.col("i") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                           "positive_score", (-F.col("n.below")).alias("negative_score"))
