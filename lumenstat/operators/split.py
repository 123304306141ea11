"""Repeatable stratified hold-out splits, coverage repair and shared category levels.

A cut holds out ``ceil(p * n)`` rows of every stratum of the target, where strata are the
right-closed intervals between the distinct type-7 quantiles at 0, 0.25, 0.5, 0.75 and 1.
Inside a stratum rows are ordered by ``md5(seed ':' order_text)`` and then by the text
itself, so the rows chosen do not depend on partitioning, file order or cluster size.

No window ever spans a large stratum. Rows are counted by hash prefix first, which finds the one
bucket per stratum in which the cut falls; it is divided further until it is small, whatever the
size of the input. The last row held out then decides all others in one pass over the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lumenstat.sources.persist import stored

QUARTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
_ROWS_SORTED = 1_000_000


@dataclass(frozen=True)
class Cut:
    """Parameters of one stratified cut."""

    target: str
    order_text: Column
    p: float = 0.1
    seed: int = 1
    accuracy: int | None = None


def quantile_breaks(df: DataFrame, target: str, probs=QUARTILE_PROBS,
                    accuracy: int | None = None) -> tuple[list[float], int]:
    """Distinct type-7 quantiles of ``target`` and its non-null count.

    The exact ``percentile`` takes each distinct value once with its count, which is cheap for
    ratings and sales; pass ``accuracy`` for ``percentile_approx`` on continuous columns.
    """
    values = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count("*").alias("_n"))
    row = (values.agg(F.percentile(target, list(probs), F.col("_n")).alias("q"), F.sum("_n").alias("n")) if accuracy is None
           else df.agg(F.percentile_approx(target, list(probs), accuracy).alias("q"), F.count(target).alias("n"))).first()
    if not row["n"]:
        return [], 0
    return sorted(set(float(v) for v in row["q"])), int(row["n"])


def stratum_of(c: Column, breaks: Sequence[float]) -> Column:
    """0-based right-closed stratum index; the lowest stratum is closed on both sides."""
    e = F.lit(0)
    for b in breaks[1:-1]:
        e = e + (c > F.lit(b)).cast("int")
    return e


def _hash_column(seed: int) -> str:
    return f"_hash{seed}"


def with_hashes(df: DataFrame, target: str, order_text: Column, seeds: Sequence[int]) -> DataFrame:
    """The rows that have a target, written once with the first 32 bits of their hash for each seed.

    Hashing the text of a row costs more than reading it, and a cut reads its rows several times.
    """
    start = lambda seed: F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), order_text)), 1, 8), 16, 10).cast("long")
    return stored(df.where(F.col(target).isNotNull()).withColumns(
        {_hash_column(seed): (start(seed) - 2 ** 31).cast("int") for seed in seeds}), "hashed")


def _group_reached(rows: DataFrame, key: Column, need: dict[int, int]) -> list[Row]:
    """The group of each stratum, by ascending ``key``, that holds its ``need``-th row."""
    groups = rows.groupBy("_stratum", key.alias("_key")).agg(F.count("*").alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy("_stratum").orderBy("_key"))
    wanted = reduce(lambda e, s: F.when(F.col("_stratum") == s, F.lit(need[s])).otherwise(e), need, F.lit(None))
    return groups.withColumn("_upto", upto).where((F.col("_upto") >= wanted) & (F.col("_upto") - F.col("_rows") < wanted)).collect()


def last_held(rows: DataFrame, p: float, full: Column) -> list[tuple[int, int, Row, int, int]]:
    """The last row each stratum holds out: ``stratum, hash, full``, how many rows equal to it are
    held out, and how many there are.

    ``rows`` has ``_stratum`` and ``_hash``, which agrees with the order of ``full``. Buckets of equal hash
    prefixes are counted, and the one in which the cut falls is divided again until it has few enough rows to sort.
    """
    sizes = {r["_stratum"]: r["count"] for r in rows.groupBy("_stratum").count().collect()}
    need = {s: held for s, n in sizes.items() if (held := math.ceil(Decimal(repr(p)) * n))}
    inside, bits, largest = rows, 32, max(sizes.values(), default=0)
    while need and largest > _ROWS_SORTED and bits:
        bits -= 16
        prefix = F.shiftright("_hash", bits)
        reached = _group_reached(inside, prefix, need)
        need = {r["_stratum"]: need[r["_stratum"]] - r["_upto"] + r["_rows"] for r in reached}
        inside = rows.where(reduce(or_, [(F.col("_stratum") == r["_stratum"]) & (prefix == r["_key"]) for r in reached]))
        largest = max(r["_rows"] for r in reached)
    return [(r["_stratum"], r["_key"]["_hash"], r["_key"]["_full"], need[r["_stratum"]] - r["_upto"] + r["_rows"], r["_rows"])
            for r in (_group_reached(inside, F.struct("_hash", full.alias("_full")), need) if need else [])]


def mark_holdout(df: DataFrame, cut: Cut, out: str = "held") -> DataFrame:
    """Add boolean ``out``: true for the first ``ceil(p * n)`` rows of each stratum.

    Rows with a null target belong to no stratum and are left out.
    """
    own_hash = _hash_column(cut.seed)
    if own_hash not in df.columns:
        df = with_hashes(df, cut.target, cut.order_text, (cut.seed,))
    breaks, _ = quantile_breaks(df, cut.target, accuracy=cut.accuracy)
    rows = df.withColumn("_stratum", stratum_of(F.col(cut.target), breaks)).withColumnRenamed(own_hash, "_hash")
    full = F.struct(F.md5(F.concat(F.lit(f"{cut.seed}:"), cut.order_text)).alias("h"), cut.order_text.alias("text"))
    held, tied = F.lit(False), F.lit(False)
    cut_repeats = {}
    for stratum, start, (h, text), taken, equal in last_held(rows, cut.p, full):
        here, last = F.col("_stratum") == stratum, F.struct(F.lit(h).alias("h"), F.lit(text).alias("text"))
        # Few rows share their hash's start with the last one; only those are compared in full.
        near = here & (F.col("_hash") == start)
        held = F.when(near, full <= last).when(here, F.col("_hash") < start).otherwise(held)
        if taken < equal:
            tied, cut_repeats[stratum] = F.when(near, full == last).otherwise(tied), taken
    marked = rows.withColumn(out, held)
    if cut_repeats:  # the cut falls between rows that repeat each other
        number = F.row_number().over(Window.partitionBy("_stratum").orderBy("_hash"))
        taken = reduce(lambda e, s: F.when(F.col("_stratum") == s, F.lit(cut_repeats[s])).otherwise(e), cut_repeats, F.lit(0))
        marked = marked.where(~tied).unionByName(marked.where(tied).withColumn(out, number <= taken))
    return marked.drop("_stratum", "_hash")


def flag_members(df: DataFrame, key: str, members: DataFrame, out: str,
                 member_key: str | None = None) -> DataFrame:
    """``out`` is true when ``df[key]`` occurs among ``members``; a null matches a null."""
    m = (members.select(F.col(member_key or key).alias("_mkey")).distinct()
         .withColumn(out, F.lit(True)))
    joined = df.join(m, df[key].eqNullSafe(m["_mkey"]), "left").drop("_mkey")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def repair_coverage(df: DataFrame, held: str, keys: Sequence[str]) -> DataFrame:
    """Move held-out rows back when any key value is absent from the rows kept.

    One pass, measured against the kept rows as they were before the move. Key values without a kept
    row are few, so they are looked up, not those of all kept rows.
    """
    lost = [stored(df.groupBy(F.col(key).alias(f"_lost{i}")).agg(F.min(held).alias("_all")).where("_all")
                   .select(f"_lost{i}", F.lit(True).alias(f"_back{i}")), "lost-keys") for i, key in enumerate(keys)]
    for i, (key, table) in enumerate(zip(keys, lost)):
        df = df.join(table, F.col(key).eqNullSafe(F.col(f"_lost{i}")), "left")
    back = reduce(or_, [F.col(f"_back{i}").isNotNull() for i in range(len(lost))], F.lit(False))
    return df.withColumn(held, F.col(held) & ~back).drop(*[f"_{c}{i}" for i in range(len(lost)) for c in ("lost", "back")])


def holdout_split(df: DataFrame, cut: Cut, cover: Sequence[str] = (), labels=("train", "test"), out: str = "split") -> DataFrame:
    """One stratified cut with optional coverage repair; ``out`` holds the label."""
    repaired = repair_coverage(mark_holdout(df, cut, "_held"), "_held", cover)
    return repaired.withColumn(out, F.when(F.col("_held"), F.lit(labels[1])).otherwise(F.lit(labels[0]))).drop("_held")


def three_way_split(df: DataFrame, target: str, order_text: Column, cover: Sequence[str] = (),
                    p: float = 0.1, seeds=(1, 2), out: str = "split", accuracy: int | None = None) -> DataFrame:
    """Validation from a first cut, then test from a second cut over the rest.

    Both cuts read the rows and their hashes as written once; quantile breaks are recomputed for the
    second cut over the rows that remain.
    """
    rows = with_hashes(df, target, order_text, seeds)
    first = holdout_split(rows, Cut(target, order_text, p, seeds[0], accuracy), cover, ("rest", "validation"), out)
    rest = first.where(F.col(out) == "rest").drop(out)
    second = holdout_split(rest, Cut(target, order_text, p, seeds[1], accuracy), cover, ("train", "test"), out)
    return first.where(F.col(out) == "validation").drop(_hash_column(seeds[1])).unionByName(second)


def shared_levels(df: DataFrame, cols: Sequence[str], split_col: str = "split",
                  train_label: str = "train") -> DataFrame:
    """One row per (column, level): whether it occurs in training and its code-point rank."""
    stacked = None
    for c in cols:
        part = (df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).cast("string").alias("level"))
                .agg(F.max((F.col(split_col) == train_label).cast("int")).alias("_tr"))
                .withColumn("column", F.lit(c)))
        stacked = part if stacked is None else stacked.unionByName(part)
    w = Window.partitionBy("column").orderBy("level")
    return stacked.select("column", "level", (F.col("_tr") == 1).alias("in_train"),
                          (F.row_number().over(w) - 1).cast("int").alias("level_index"))
