"""Near-duplicate documents by chosen-path set similarity join.

A document is the set of its word shingles. Texts with equal sets count as one from the start. In
each of several independent trees, documents branch by a minwise-chosen shingle: those that agree
on it share a node. A small node is compared exhaustively; a larger one is branched again by another
minwise shingle, and its documents are also compared with one pivot, which joins most of a large group
of near copies without comparing all their pairs. These comparisons use short sketches; every link that
matters is then confirmed on the full sets. In nodes that stay large, each document outside the node's
main group is compared with all others, on the full sets and in blocks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import broadcast_if_few
from lumenstat.llm.components import connected_components
from lumenstat.sources.persist import stored

MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, without collisions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - size + 1)
    total = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        total = scramble(total + MIX) + hashes[i:i + runs]
    return np.unique(scramble(total))


def sketch(shingles: np.ndarray, functions: int) -> np.ndarray:
    """Least value of the set under each of ``functions`` hash functions."""
    keys = scramble(np.arange(1, functions + 1, dtype=np.uint64) * MIX)
    least = np.full(functions, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        x = (shingles[at:at + 1024, None] ^ keys) * (keys | np.uint64(1))
        least = np.minimum(least, (x ^ (x >> np.uint64(32))).min(axis=0))
    return scramble(least)


def describe_sets(docs: DataFrame, size: int, functions: int, trees: int) -> DataFrame:
    """``key, n, content, roots, sketch`` of each document.

    ``n`` and ``content`` are the set's size and its digest, ``sketch`` has a byte for each minwise
    shingle, and ``roots`` the whole hash of the first ``trees`` of them.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text in b["text"].array:
                s = shingle_set(text, size)
                least = sketch(s, functions) if len(s) else np.empty(0, np.uint64)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), least[:trees].view(np.int64), (least & np.uint64(255)).astype(np.uint8).tobytes()))
            yield pd.DataFrame({"key": b["key"], **dict(zip(("n", "content", "roots", "sketch"), map(list, zip(*rows))))})

    return docs.select("key", "text").mapInPandas(run, "key bigint, n bigint, content binary, roots array<bigint>, sketch binary")


def branch(sets: DataFrame, functions: int, trees: int, node_rows: int, depth: int,
           block_rows: int) -> tuple[DataFrame, DataFrame | None, list[DataFrame]]:
    """The nodes of all trees that are small enough to compare by sketches, ``node, key, sketch``,
    those that stay large, ``node, key``, and the rows of larger nodes with their pivots.

    A node of more than ``node_rows`` rows branches again, ``depth`` times, and on while it has more
    than ``block_rows`` rows and still loses a tenth of them. Every third of these further times it
    branches in two ways, which makes up for the pairs that part on a long path. No path uses a minwise
    shingle twice.
    """
    orders = [random.Random(t).sample([f for f in range(functions) if f != t], functions - 1) for t in range(trees)]
    rows = (sets.select("key", "sketch", F.posexplode("roots").alias("tree", "root"))
            .select("key", "sketch", "tree", F.xxhash64("tree", "root").alias("node"), F.lit(None).cast("bigint").alias("above")))
    small, large, pivoted, level, used = [], [], [], 0, 0
    while True:
        pivot = F.min(F.struct(F.xxhash64("node", "key").alias("order"), "key", "sketch"))
        nodes = rows.groupBy("node").agg(F.count("*").alias("rows"), pivot.alias("pivot")).where("rows > 1")
        rows = stored(rows.join(nodes.select("node", "rows", "pivot.key", "pivot.sketch").toDF("node", "rows", "pivot", "pivot_sketch"), "node"), "near-nodes")
        small.append(rows.where(F.col("rows") <= node_rows).select("node", "key", "sketch"))
        rows = rows.where(F.col("rows") > node_rows)
        if rows.isEmpty():
            break
        pivoted.append(rows.where("key <> pivot").select("key", "sketch", "pivot", "pivot_sketch"))
        if level >= depth:
            stays = (F.col("rows") <= block_rows) | F.coalesce(10 * F.col("rows") > 9 * F.col("above"), F.lit(False))
            stays |= F.lit(used + 2 > functions - 1)
            large.append(rows.where(stays).select("node", "key"))
            rows = rows.where(~stays)
            if used + 2 > functions - 1:
                break
        ways = 2 if level >= depth and (level - depth) % 3 == 0 else 1
        chosen = [F.array(*[F.lit(order[i] + 1) for order in orders])[F.col("tree")] for i in range(used, used + ways)]
        node = F.explode(F.array(*[F.xxhash64("node", c, F.substring("sketch", c, F.lit(1))) for c in chosen]))
        rows = rows.select("key", "sketch", "tree", F.col("rows").alias("above"), node.alias("node"))
        level, used = level + 1, used + ways
    return reduce(DataFrame.union, small), reduce(DataFrame.union, large) if large else None, pivoted


def compare_pivots(rows: DataFrame, least_equal: int) -> DataFrame:
    """Candidate links ``a, b`` between the rows of large nodes and their pivots."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            one, other = (np.frombuffer(b"".join(b[c]), np.uint8).reshape(len(b), -1) for c in ("sketch", "pivot_sketch"))
            near = b[(one == other).sum(axis=1) >= least_equal]
            yield pd.DataFrame({"a": near[["key", "pivot"]].min(axis=1), "b": near[["key", "pivot"]].max(axis=1)})

    return rows.mapInPandas(run, "a bigint, b bigint")


def compare_nodes(rows: DataFrame, least_equal: int, best_only: bool) -> DataFrame:
    """Candidate links ``a, b`` among rows ``node, key, sketch, joined`` that share a node.

    Two rows are candidates if their sketches agree in ``least_equal`` places and ``joined``, the
    group each is known to belong to, differs. With ``best_only``, a row is linked just to the most
    similar one in its node. Rows are sorted by node, so the members of one are compared by shifting
    the table against itself.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            if rest is not None:
                b = pd.concat([rest, b], ignore_index=True)
            last = b["node"].to_numpy() == b["node"].iat[-1]
            rest = b[last]
            yield from compare(b[~last])
        if rest is not None:
            yield from compare(rest)

    def compare(b: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(b) < 2:
            return
        node, key, joined = (b[c].to_numpy() for c in ("node", "key", "joined"))
        marks = np.frombuffer(b"".join(b["sketch"]), np.uint8).reshape(len(b), -1)
        most, partner = np.zeros(len(b), np.int64), np.zeros(len(b), np.int64)
        shift, at = 1, np.flatnonzero(node[1:] == node[:-1])
        while len(at):
            apart = at[joined[at] != joined[at + shift]]
            equal = (marks[apart] == marks[apart + shift]).sum(axis=1)
            near, equal = apart[equal >= least_equal], equal[equal >= least_equal]
            if best_only:
                for one, other in ((near, near + shift), (near + shift, near)):
                    better = equal > most[one]
                    most[one[better]], partner[one[better]] = equal[better], other[better]
            else:
                yield pd.DataFrame({"a": key[near], "b": key[near + shift]})
            shift += 1
            at = at[at + shift < len(b)]
            at = at[node[at] == node[at + shift]]
        yield pd.DataFrame({"a": key[most > 0], "b": key[partner[most > 0]]})

    found = (rows.select("node", "key", "sketch", "joined").repartition("node").sortWithinPartitions("node")
             .mapInPandas(run, "a bigint, b bigint"))
    return stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-candidates")


def full_sets(ends: DataFrame, docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``key, set`` of the documents in ``ends``, which has each ``key`` once.

    Their texts are read again, so that the sets of all documents need not be kept.
    """
    ends = stored(sets.select("key", "content").join(ends, "key"), "near-ends")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            s = [shingle_set(t, size) for t in b["text"]]
            same = [xxhash.xxh3_128_digest(x.tobytes()) == c for x, c in zip(s, b["content"])]
            yield pd.DataFrame({"key": b["key"], "set": [x.view(np.int64) for x in s]})[same]

    full = docs.join(broadcast_if_few(ends), "key").select("key", "text", "content")
    return full.mapInPandas(run, "key bigint, set array<bigint>")


def confirmed(links: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``links`` whose full shingle sets have a similarity of ``percent`` or more."""
    full = full_sets(links.select(F.explode(F.array("a", "b")).alias("key")).distinct(), docs, sets, size)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return stored(links.select("a", "b").join(full.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
                  .join(full.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
                  .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"), "near-links")


def common_counts(one: list[np.ndarray], other: list[np.ndarray], often: int = 32) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``other``.

    Shingles in more than ``often`` sets are counted by matrix products, the others pair by pair.
    """
    sizes = [len(s) for s in (*one, *other)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle, times = np.unique(np.concatenate([*one, *other]), return_inverse=True, return_counts=True)
    common = np.zeros((len(one), len(other)), np.float32)
    frequent = np.flatnonzero(times > often)
    column = np.full(len(times), -1)
    column[frequent] = np.arange(len(frequent))
    for at in range(0, len(frequent), 2048):
        inside = (column[shingle] >= at) & (column[shingle] < at + 2048)
        has = np.zeros((len(sizes), min(2048, len(frequent) - at)), np.float32)
        has[owner[inside], column[shingle[inside]] - at] = 1
        common += has[:len(one)] @ has[len(one):].T
    rare = np.flatnonzero((times[shingle] > 1) & (times[shingle] <= often))
    rare = rare[np.argsort(shingle[rare], kind="stable")]
    shingle, owner = shingle[rare], owner[rare]
    for shift in range(1, often):
        at = np.flatnonzero(shingle[shift:] == shingle[:-shift])
        at = at[(owner[at] < len(one)) & (owner[at + shift] >= len(one))]
        np.add.at(common, (owner[at], owner[at + shift] - len(one)), 1)
    return common


def compare_large(rows: DataFrame, groups: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int,
                  block_rows: int) -> DataFrame:
    """Links ``a, b`` between the known ``groups`` inside large nodes, ``node, key``, by full sets.

    The rows outside a node's main group are cut into blocks, all its rows too, and every block of
    the first kind meets every block of the second. What is in one group already is not compared.
    """
    rows = stored(rows.join(groups, "key", "left").select("node", "key", F.coalesce("component", "key").alias("joined")), "near-large")
    blocks = lambda n: F.ceil(2 * F.col(n) / block_rows)
    nodes = (rows.groupBy("node", "joined").agg(F.count("*").alias("n")).groupBy("node")
             .agg(F.max_by("joined", F.struct("n", "joined")).alias("main"), F.sum("n").alias("rows"), (F.sum("n") - F.max("n")).alias("apart"))
             .where("apart > 0").select("node", "main", blocks("apart").alias("ones"), blocks("rows").alias("others")))
    rows = stored(rows.join(nodes, "node"), "near-apart")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    ones = rows.where("joined <> main").select("node", "key", "joined", F.lit(True).alias("first"), F.pmod(F.xxhash64("key"), "ones").alias("i"), every("others").alias("j"))
    others = rows.select("node", "key", "joined", F.lit(False).alias("first"), every("ones").alias("i"), F.pmod(F.xxhash64("key"), "others").alias("j"))

    def compare(b: pd.DataFrame) -> pd.DataFrame:
        one, other = b[b["first"]], b[~b["first"]]
        if one.empty or other.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        common = common_counts(list(one["set"]), list(other["set"]))
        total = np.add.outer(one["set"].map(len).to_numpy(), other["set"].map(len).to_numpy())
        near = (100 * common >= percent * (total - common)) & (one["joined"].to_numpy()[:, None] != other["joined"].to_numpy())
        i, j = np.nonzero(near)
        return pd.DataFrame({"a": one["joined"].to_numpy()[i], "b": other["joined"].to_numpy()[j]}).drop_duplicates()

    full = full_sets(rows.select("key").distinct(), docs, sets, size)
    found = ones.union(others).join(full, "key").groupBy("node", "i", "j").applyInPandas(compare, "a bigint, b bigint")
    return stored(found.distinct(), "near-links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                    trees: int = 12, functions: int = 64, node_rows: int = 32, depth: int = 2,
                    block_rows: int = 4096) -> DataFrame:
    """One row per document: ``key, n_shingles, component_id`` (the smallest key reachable over
    links) and ``kept`` (whether it is the document's own).

    Documents are linked if their sets of ``size``-word shingles share ``percent`` or more of their
    union. All trees miss a pair at exactly that similarity with a chance of about one in a hundred
    million, or two in ten thousand among documents that share so much that their nodes stay large.
    Where more than ``block_rows`` do, nodes branch further, and more such pairs are missed.
    Null and empty texts are linked with nothing. Keys are integers; rows that repeat a key are one
    document, and of its texts the one with the smallest digest is compared. A null key has a null
    component and is kept. An empty table gives no rows, and other columns are not read.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    described = stored(describe_sets(docs, size, functions, trees), "near-sets")
    copies = (described.where("n > 0 and key is not null").groupBy("content")
              .agg(F.min("key").alias("first"), F.first("roots").alias("roots"), F.first("sketch").alias("sketch")))
    copies = stored(copies, "near-copies")
    sets = copies.groupBy(F.col("first").alias("key")).agg(F.min_by(F.struct("content", "roots", "sketch"), "content").alias("s")).select("key", "s.*")
    share = percent / 100
    least_equal = int(functions * share - 5.5 * (functions * share * (1 - share)) ** 0.5)
    nodes, large, pivoted = branch(sets, functions, trees, node_rows, depth, block_rows)

    # The best link in each node joins most groups; only links between groups are left to look at.
    best = compare_nodes(nodes.withColumn("joined", F.col("key")), least_equal, best_only=True)
    if pivoted:
        best = stored(best.union(compare_pivots(reduce(DataFrame.union, pivoted), least_equal)).distinct(), "near-candidates")
    sure = confirmed(best, docs, sets, size, percent)
    groups = stored(connected_components(sure).toDF("key", "component"), "near-groups")
    nodes = nodes.join(groups, "key", "left").withColumn("joined", F.coalesce("component", "key"))
    between = compare_nodes(nodes, least_equal, best_only=False)
    links = groups.union(confirmed(between, docs, sets, size, percent))
    if large is not None:
        links = links.union(compare_large(large, groups, docs, sets, size, percent, block_rows))
    groups = connected_components(links.toDF("a", "b"))
    return (described.select("key", "n", "content").join(copies.select("content", "first"), "content", "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .withColumn("component_id", F.when(F.col("key").isNotNull(), F.coalesce("component", "first", "key")))
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id",
                    F.col("component_id").eqNullSafe(F.col("key")).alias("kept")))
