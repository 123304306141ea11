"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. A block sorts its rows once by every dimension; a query walks these
lists from their best ends, scores each row it meets, and stops as soon as no row further down can
reach its k-th best score. The best rows of all blocks are merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantize(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component; null if the vector has a null or non-finite one."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def threshold_search(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, order: np.ndarray,
                     k: int, first: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` ids with the highest scores, ties to the smaller id, and their scores.

    ``order`` has, for each dimension, the row numbers by ascending component. Each round goes
    twice as deep as the one before.
    """
    n = len(ids)
    up, down = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    if not len(up) + len(down):
        up = np.arange(len(query))
    seen = ids == own
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    low, step = 0, first
    while low < n:
        high = min(low + step, n)
        met = np.zeros(n, bool)
        met[order[low:high, up]] = True
        met[order[n - high:n - low, down]] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        best_ids, best = np.concatenate([best_ids, ids[new]]), np.concatenate([best, rows[new] @ query])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        bound = (query[up] * rows[order[high - 1, up], up]).sum() + (query[down] * rows[order[n - high, down], down]).sum()
        if len(best) == k and bound < best[-1]:
            break
        low, step = high, 2 * step
    return best_ids, best


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector",
                block_rows: int = 32_768, block_queries: int = 8_192) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables have an integer ``key`` and an array of longs ``vector``. Blocks of queries meet
    blocks of vectors, so a task's memory is bounded. A row never answers a query with its own
    key; fewer than ``k`` rows are all returned; null keys and null vectors take no part; vectors
    are compared with those of the same length only; other columns are not read.
    """
    prepared = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).dropna().withColumn("width", F.size("v"))
    vectors, queries = prepared(vectors), prepared(queries)
    n_blocks, n_query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, block_rows), (queries, block_queries)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    vectors = vectors.withColumn("block", dealt(n_blocks)).withColumn("query_block", every(n_query_blocks))
    queries = queries.withColumn("query_block", dealt(n_query_blocks)).withColumn("block", every(n_blocks))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            ids, rows = there["id"].to_numpy(), np.stack(there["v"].to_list()).astype(np.int64)
            order = np.argsort(rows, axis=0, kind="stable").astype(np.int32)
            for query_id, v in zip(asked["id"], asked["v"]):
                best_ids, best = threshold_search(np.asarray(v, np.int64), query_id, ids, rows, order, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    together = ("width", "block", "query_block")
    found = (queries.groupBy(*together).cogroup(vectors.groupBy(*together))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
