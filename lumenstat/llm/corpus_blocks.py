"""Texts as numbered words, in blocks of bounded size.

A corpus that several passes read is tokenized once. Each block keeps the distinct words of its
own documents, so no task ever needs the vocabulary of the whole corpus; counts over all blocks
are added up by ranges of the words' hash and joined back to the blocks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.sources.persist import stored

#: Stands for the end of a text. No word holds a blank.
END = b" end"
BLOCK = ("block bigint, keys array<{}>, held array<boolean>, lengths array<bigint>, tokens binary, "
         "word_hash array<bigint>, word_ending array<int>, word_count array<bigint>")


def word_ending(word: bytes) -> int:
    """A number for the last two bytes of a word; the end of a text has -1."""
    return -1 if word == END else zlib.crc32(word[-2:]) >> 1


def word_groups(block, classes: int, parts: int) -> np.ndarray:
    """The group of each word in a block's list: its class, from its ending, and a part of that, from its hash.

    The end of a text has class 0 to itself.
    """
    ending = np.asarray(block.word_ending, np.int32)
    kind = np.where(ending < 0, 0, 1 + ending % (classes - 1))
    return kind * parts + (np.asarray(block.word_hash).view(np.uint64) % np.uint64(parts)).astype(np.int32)


def pack_block(keys: list, held: list[bool], tokens: list[np.ndarray], words: list[bytes]) -> pd.DataFrame:
    """One row of a block table; its name follows from its content, so a repeated task agrees."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    learnt = np.concatenate([np.empty(0, np.int32), *(t for t, out in zip(tokens, held) if not out)])
    content = np.concatenate(tokens).tobytes()
    return pd.DataFrame({
        "block": np.array([xxhash.xxh3_64_intdigest(content + repr(keys).encode())], np.uint64).view(np.int64),
        "keys": [keys], "held": [held], "lengths": [[len(t) for t in tokens]], "tokens": [zstandard.compress(content, 1)], "word_hash": [hashes],
        "word_ending": [np.array([word_ending(w) for w in words], np.int32)],
        "word_count": [np.bincount(learnt, minlength=len(words))]})


def read_tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int32)


def encode_corpus(docs: DataFrame, block_tokens: int = 1_000_000) -> DataFrame:
    """Blocks of documents from ``key, held, text``, written once to the shared folder.

    ``tokens`` has, document after document, each word's place in the block's word list as a
    32-bit integer, compressed. ``word_count`` counts a word in documents that are not held out.
    """
    def word_list() -> defaultdict[bytes, int]:
        places = defaultdict()
        places.default_factory = places.__len__  # a new word gets the next free number
        places[END]
        return places

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, held, tokens, places, size = [], [], [], word_list(), 0
        for batch in batches:
            for key, out, text in zip(batch["key"].tolist(), batch["held"], batch["text"]):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                keys.append(None if pd.isna(key) else key)
                held.append(bool(out))
                size += len(words)
                if size >= block_tokens:
                    yield pack_block(keys, held, tokens, list(places))
                    keys, held, tokens, places, size = [], [], [], word_list(), 0
        if keys:
            yield pack_block(keys, held, tokens, list(places))

    kind = docs.schema["key"].dataType.simpleString()
    return stored(docs.select("key", "held", "text").mapInPandas(encode, BLOCK.format(kind)), "corpus-blocks")


def word_totals(blocks: DataFrame, classes: int, parts: int, slice_words: int = 1 << 18) -> tuple[DataFrame, np.ndarray]:
    """Counts over all blocks of the words in each block's list, and what groups of words add up to.

    Each word list is cut into slices by ranges of the hash, one row each, so that words travel
    together; there are as many ranges as keep ``slice_words`` list entries in one on average. The
    table, ``block, part, counts``, is written once to the shared folder. The array has a row for each
    group: its tokens, its distinct words, and its words seen once.
    """
    groups = classes * parts
    entries = blocks.agg(F.sum(F.size("word_hash"))).first()[0] or 0
    bits = max(1, int(entries // slice_words).bit_length())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (r for batch in batches for r in batch.itertuples()):
            hashes = np.asarray(b.word_hash).view(np.uint64)
            order = np.argsort(hashes)
            part = (hashes[order] >> np.uint64(64 - bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            columns = (hashes, word_groups(b, classes, parts).astype(np.int32), np.asarray(b.word_count, np.int32))
            slices = [[x.tobytes() for x in np.split(c[order], starts[1:])] for c in columns]
            yield pd.DataFrame({"block": b.block, "part": part[starts], **dict(zip(("hashes", "classes", "counts"), slices))})

    def add(b: pd.DataFrame) -> pd.DataFrame:
        hashes, kinds, counts = (np.frombuffer(b"".join(b[c]), t) for c, t in
                                 (("hashes", np.uint64), ("classes", np.int32), ("counts", np.int32)))
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        kind = kinds[first]
        sums = np.stack([np.bincount(kind, of, groups) for of in (total, total > 0, total == 1)], axis=1).astype(np.int64)
        ends = np.cumsum(b["hashes"].map(len) // 8)
        return pd.DataFrame({"block": b["block"], "part": b["part"], "counts": [x.tobytes() for x in np.split(total[place], ends[:-1])],
                             "sums": [sums.ravel()] + [None] * (len(b) - 1)})

    slices = blocks.select("block", "word_hash", "word_ending", "word_count").mapInPandas(
        cut, "block bigint, part bigint, hashes binary, classes binary, counts binary")
    totals = stored(slices.groupBy("part").applyInPandas(add, "block bigint, part bigint, counts binary, sums array<bigint>"), "word-totals")
    sums = np.zeros(3 * groups, np.int64)
    for r in totals.select(F.posexplode("sums").alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n")).collect():
        sums[r["i"]] = r["n"]
    return totals.select("block", "part", "counts"), sums.reshape(groups, 3)


def with_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Blocks with ``totals``, their slices of the table of counts."""
    return blocks.join(totals.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("totals")), "block")


def total_counts(word_hash: np.ndarray, totals: list) -> np.ndarray:
    """The count over all blocks of each word in a block's list; blocks alike repeat their slices."""
    slices = {s["part"]: s["counts"] for s in totals}
    counts = np.empty(len(word_hash), np.int64)
    counts[np.argsort(word_hash.view(np.uint64))] = np.frombuffer(b"".join(slices[p] for p in sorted(slices)), np.int64)
    return counts
