"""The best items that each user has not had yet, when items rank alike for all users.

Additive models rank items by their own effects; a user's effect only moves all predictions by the same
amount. So items are ranked once, and each user takes the first free places of that one list. Users and
items are never crossed, however many items have equal scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.numbering import number_rows

#: Ranked lists of at most so many items are broadcast; most users meet at the same few places.
_BROADCAST_ITEMS = 1_000_000


def free_places(users: DataFrame, ranked: DataFrame, had: DataFrame, k: int, total: int, width: float) -> DataFrame:
    """``user, offset, place``: the places among which a user's best ``k`` free items are.

    ``ranked`` has ``place, score``, ``had`` the sorted places that each ``user`` can't take. These are the first
    ``k`` free places, and the first ``k`` free ones of each score that can round to the same prediction as the last of them.
    """
    levels = ranked.groupBy("score").agg(F.min("place").alias("first"), F.max("place").alias("last")).withColumn(
        "step", F.floor(F.col("score") / width))
    # Rounding can make items equal whose scores lie in the same or in neighbouring steps.
    lower = levels.select(F.col("score").alias("lower"), F.struct("first", "last").alias("level"),
                          F.explode(F.array("step", F.col("step") + 1)).alias("step"))
    near = levels.join(lower, "step").where("lower <= score").groupBy("score").agg(F.collect_list("level").alias("near"))
    near = ranked.join(near, "score").select("place", "near")
    lists = (users.join(had, "user", "left").withColumn("had", F.coalesce("had", F.array().cast("array<bigint>")))
             .where(F.size("had") < total).withColumn("own", _first_free(f"array(struct(1L as first, {total}L as last))", k)))
    return (lists.withColumn("place", F.element_at("own", -1)).join(_sent(near, total), "place")
            .select("user", "offset", F.array_union("own", _first_free("near", k)).alias("places"))
            .select("user", "offset", F.explode("places").alias("place")))


def _first_free(ranges: str, k: int) -> Column:
    """The first ``k`` places of each range ``first, last`` that aren't in ``had``."""
    # The j-th free place is j plus the taken places that have fewer than j free ones before them.
    taken = "transform(filter(had, p -> p between r.first and r.last), (p, i) -> p - r.first - i)"
    near_start = f"transform({ranges}, r -> struct(r.first as first, r.last as last, filter({taken}, x -> x < {k}) as taken))"
    places = f"transform(sequence(1L, {k}L), j -> r.first - 1 + j + size(filter(r.taken, x -> x < j)))"
    return F.expr(f"flatten(transform({near_start}, r -> filter({places}, p -> p <= r.last)))")


def _sent(items: DataFrame, total: int) -> DataFrame:
    return F.broadcast(items) if total <= _BROADCAST_ITEMS else items


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10, digits: int = 6) -> DataFrame:
    """``user, pos, item, predicted``: the ``k`` items with the highest predictions for each user.

    ``users`` has ``user, offset``, ``items`` has ``item, score``, ``seen`` has ``user, item``; repeats in it
    don't matter. A prediction is the sum of offset and score, rounded to ``digits`` places; equal ones
    come by the smaller item. A user with fewer unseen items gets them all.
    """
    # Equal scores that were summed in different orders differ in their last digits; without these they are equal again.
    score = F.round("score", digits + 6).alias("score")
    ranked = number_rows(items.select("item", score), [F.desc("score"), "item"], "place")
    total = ranked.count()
    had = (seen.join(_sent(ranked.select("item", "place"), total), "item")
           .groupBy("user").agg(F.sort_array(F.collect_set("place")).alias("had")))
    places = free_places(users, ranked, had, k, total, 2 * 10.0 ** -digits)
    found = places.join(_sent(ranked.select("place", "item", "score"), total), "place").select(
        "user", "item", F.round(F.col("offset") + F.col("score"), digits).alias("predicted"))
    pos = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("predicted"), "item"))
    return found.withColumn("pos", pos).where(F.col("pos") <= k).select("user", "pos", "item", "predicted")
