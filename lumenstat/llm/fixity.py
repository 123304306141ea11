"""Fixity audit of web archives: find damaged records by comparing hash trees of two copies.

Every record is hashed with its offset. Records in one range of offsets form a leaf, neighbouring
ranges form the next level, and so on up to one root for each archive. Two copies are compared
root first, and only branches whose hashes differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.sources.persist import stored


def record_hashes(records: DataFrame, archive: str = "archive", offset: str = "offset", payload: str = "payload") -> DataFrame:
    """``archive, offset, hash`` of each record, written once so that payloads are read once."""
    return stored(records.select(
        F.col(archive).cast("string").alias("archive"), F.col(offset).cast("long").alias("offset"),
        F.unhex(F.sha2(F.coalesce(F.col(payload).cast("binary"), F.lit(b"")), 256)).alias("hash")), "fixity")


def combine(*keys: str) -> Column:
    """Hash of the children's hashes in order of their place."""
    children = F.transform(F.sort_array(F.collect_list(F.struct(*keys, "hash"))),
                           lambda c: F.concat(*[F.coalesce(F.hex(c[k].cast("string")), F.lit("-")) for k in keys],
                                              F.lit(":"), F.hex(c["hash"])))
    return F.unhex(F.sha2(F.array_join(children, ","), 256)).alias("hash")


def hash_tree(hashes: DataFrame, leaf_bytes: int, fan_out: int, levels: int) -> list[DataFrame]:
    """Levels of the tree from the leaves to the roots, each ``archive, place, hash``.

    ``place`` is the number of the offset range; a missing record changes its own range only.
    """
    level = (hashes.withColumn("place", F.floor(F.coalesce("offset", F.lit(-1)) / leaf_bytes))
             .groupBy("archive", "place").agg(combine("offset")))
    tree = [stored(level, "fixity-tree")]
    for _ in range(levels):
        above = tree[-1].withColumn("child", F.col("place")).withColumn("place", F.floor(F.col("place") / fan_out))
        tree.append(stored(above.groupBy("archive", "place").agg(combine("child")), "fixity-tree"))
    return tree


def differing(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Keys whose hashes differ between two tables or that only one of them has, with both hashes."""
    a = left.select(*keys, F.col("hash").alias("hash_a"))
    b = right.select(*[F.col(k).alias(f"b_{k}") for k in keys], F.col("hash").alias("hash_b"))
    same = [F.col(k).eqNullSafe(F.col(f"b_{k}")) for k in keys]
    joined = a.join(b, same, "full").where(~F.col("hash_a").eqNullSafe(F.col("hash_b")))
    return joined.select(*[F.when(F.col("hash_a").isNull(), F.col(f"b_{k}")).otherwise(F.col(k)).alias(k) for k in keys],
                         "hash_a", "hash_b")


def below(nodes: DataFrame, parents: DataFrame, place: Column) -> DataFrame:
    """The rows of ``nodes`` that lie under one of the differing ``parents``."""
    p = parents.select(F.col("archive").alias("in_archive"), F.col("place").alias("in_place"))
    return nodes.join(p, F.col("archive").eqNullSafe(F.col("in_archive")) & (place == F.col("in_place")), "left_semi")


def audit_copies(master: DataFrame, copy: DataFrame, archive: str = "archive", offset: str = "offset",
                 payload: str = "payload", leaf_bytes: int = 1 << 18, fan_out: int = 32) -> DataFrame:
    """Records that differ between two copies: ``archive, offset, status, master_sha256, copy_sha256``.

    ``status`` is ``changed``, ``missing`` (from the copy) or ``extra``. Records are told apart by
    archive and offset, null counting as a value; repeated rows of one place are compared as one
    group. A null payload counts as empty. Equal copies and empty tables give no rows; other
    columns are not read.
    """
    sides = [record_hashes(df, archive, offset, payload) for df in (master, copy)]
    last = max((s.agg(F.max("offset")).first()[0] or 0) // leaf_bytes for s in sides)
    levels = 0
    while last >= fan_out ** levels:
        levels += 1
    trees = [hash_tree(s, leaf_bytes, fan_out, levels) for s in sides]
    bad = differing(trees[0][-1], trees[1][-1], "archive", "place")
    for depth in range(levels - 1, -1, -1):
        parent = F.floor(F.col("place") / fan_out)
        bad = differing(*[below(t[depth], bad, parent) for t in trees], "archive", "place")
    leaf = F.floor(F.coalesce("offset", F.lit(-1)) / leaf_bytes)
    records = [below(s, bad, leaf).groupBy("archive", "offset").agg(F.array_join(F.sort_array(
        F.collect_list(F.lower(F.hex("hash")))), ",").alias("hash")) for s in sides]
    status = F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "extra").otherwise("changed")
    return differing(*records, "archive", "offset").select(
        "archive", "offset", status.alias("status"), F.col("hash_a").alias("master_sha256"), F.col("hash_b").alias("copy_sha256"))
