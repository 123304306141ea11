"""Removes passages that already occur earlier in the corpus, found by recompression.

Runs of a word and pairs of neighbours are merged into phrases, round after round. What a phrase
becomes depends on the words near it alone, so a passage has the same phrases inside wherever it
occurs. Names are fingerprints, so all tasks name alike without a common table. Only windows whose
phrases all occur elsewhere can be repeats; those are then compared as wholes.

Texts are kept in blocks of bounded size, and blocks exchange sorted slices of names. A slice holds
a fixed number of names on average, however large the corpus; a name that is common counts once a block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.sources.persist import stored

BLOCK = "block bigint, ids array<bigint>, lengths array<bigint>, words binary, tokens binary"
#: Stands for a missing id, which counts as the last.
NO_ID = (1 << 63) - 1
BEFORE, AFTER = np.int32(-1 << 30), np.int32(1 << 30)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A fingerprint of each ordered pair of fingerprints."""
    x = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * _ODD
    x = (x ^ x >> np.uint64(32)) * _ODD
    return x ^ x >> np.uint64(29)


def phrase_extents(words: np.ndarray, first: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The first and last word that decide each phrase left after so many rounds of merging.

    ``first`` marks the first word of each document. A phrase that the edge of a document helps to
    decide reaches beyond it.
    """
    name, low = words, np.arange(len(words), dtype=np.int32)
    high, last = low, np.append(first[1:], True)

    def around() -> tuple[np.ndarray, np.ndarray]:
        before, after = np.roll(low, 1), np.roll(high, -1)
        before[first], after[last] = BEFORE, AFTER
        return before, after

    before, after = around()
    start = np.flatnonzero(first | (name != np.roll(name, 1)))
    size = np.diff(np.append(start, len(name)))
    name = np.where(size > 1, mix(name[start], size.astype(np.uint64)), name[start])
    low, high, first, last = before[start], after[start + size - 1], first[start], last[start + size - 1]
    for number in range(rounds):
        before, after = around()
        right = (mix(name, np.uint64(number)) >> np.uint64(63)).astype(bool)  # joins the one before, if that is none
        head = ~right & np.roll(right, -1) & ~last
        tail = np.roll(head, 1)
        low, high = np.where(right & ~tail, before, low), np.where(right | head, high, after)
        kept = np.flatnonzero(~tail)
        end = kept + head[kept]
        name = np.where(head[kept], mix(name[kept], name[end]), name[kept])
        low, high, first, last = low[kept], high[end], first[kept], last[end]
    return low, high


def passage_names(words: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Fingerprints of passages: each is covered by two stretches whose length is a power of two."""
    names, stretch, size = np.empty(len(start), np.uint64), words, 1
    while len(start) and size <= length.max():
        here = np.flatnonzero((length >= size) & (length < 2 * size))
        one, two = stretch[start[here]], stretch[start[here] + length[here] - size]
        names[here] = mix(mix(one, two), length[here].astype(np.uint64))
        stretch = mix(stretch[:-size], stretch[size:]) if len(stretch) > size else stretch[:0]
        size *= 2
    return names


class Block:
    """A row of the block table, unpacked."""

    def __init__(self, row, window: int):
        self.row, self.window = row, window
        self.words = zstandard.decompress(row.words).split(b"\n")
        self.tokens = np.frombuffer(zstandard.decompress(row.tokens), np.int32)
        self.names = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))[self.tokens]
        self.lengths = np.asarray(row.lengths, np.int64)
        self.ends = np.cumsum(self.lengths)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that a window can hold with all that decides them: name, first word, last word."""
        first = np.zeros(len(self.tokens), bool)
        first[(self.ends - self.lengths)[self.lengths > 0]] = True
        low, high = phrase_extents(self.names, first)
        held = np.flatnonzero((low >= 0) & (high < AFTER) & (high - low < self.window))
        low, high = low[held], high[held]
        return passage_names(self.names, low, high - low + 1), low, high

    def possible_repeats(self, low: np.ndarray, high: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The starts of windows that lie in one document and hold no phrase that occurs only once."""
        changes = np.zeros(len(self.tokens) + 1, np.int32)
        long = self.lengths >= self.window
        np.add.at(changes, (self.ends - self.lengths)[long], -1)
        np.add.at(changes, self.ends[long] - self.window + 1, 1)
        np.add.at(changes, np.maximum(high[~shared] - self.window + 1, 0), 1)
        np.add.at(changes, low[~shared] + 1, -1)
        return np.flatnonzero(np.cumsum(changes[:-1]) == -1)

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names of the different windows that start there, the first of each, and which of them each start has."""
        names = passage_names(self.names, starts, np.full(len(starts), self.window))
        return np.unique(names, return_index=True, return_inverse=True)

    def without(self, starts: np.ndarray) -> pd.DataFrame:
        """What is left of each document when the windows that start there are taken out."""
        changes = np.zeros(len(self.tokens) + 1, np.int32)
        np.add.at(changes, starts, 1)
        np.add.at(changes, starts + self.window, -1)
        left = np.cumsum(changes[:-1]) == 0
        counts = np.append(0, np.cumsum(left))[np.append(0, self.ends)]
        kept = [self.words[i] for i in self.tokens[left].tolist()]
        texts = [b" ".join(kept[a:b]).decode("utf-8", "surrogatepass") for a, b in zip(counts, counts[1:])]
        return pd.DataFrame({"id": self.row.ids, "n_words": self.lengths,
                             "n_removed": self.lengths - np.diff(counts), "text": texts})


def encode(window_words: int):
    """Packs documents ``id, text`` into blocks of about so many words, each in the order of ids."""
    def pack(number: int, docs: list, words: list[bytes]) -> pd.DataFrame:
        docs.sort(key=lambda d: d[0])
        tokens = np.concatenate([d[1] for d in docs]).astype(np.int32)
        return pd.DataFrame({"block": number, "ids": [[d[0] for d in docs]], "lengths": [[len(d[1]) for d in docs]],
                             "words": zstandard.compress(b"\n".join(words), 1), "tokens": zstandard.compress(tokens.tobytes(), 1)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, docs, size, places = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            for key, text in zip(batch["id"].tolist(), batch["text"]):
                if places is None:
                    places = defaultdict()
                    places.default_factory = places.__len__  # a new word gets the next free number
                words = (text or "").encode("utf-8", "surrogatepass").split()
                docs.append((key, np.fromiter(map(places.__getitem__, words), np.int32, len(words))))
                size += len(words)
                if size >= window_words:
                    yield pack(number, docs, list(places))
                    number, docs, size, places = number + 1, [], 0, None
        if docs:
            yield pack(number, docs, list(places))
    return run


def slices_of(names: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How names are dealt to slices: their order, where slices start in it, and the slices' numbers."""
    part = (mix(names, np.uint64(1)) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    starts = np.flatnonzero(np.diff(part[order], prepend=-1))
    return order, starts, part[order][starts]


def cut(block: int, bits: int, dealt: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each slice of the names ``dealt``, with the bytes of each column."""
    order, starts, parts = slices_of(dealt, bits)
    return pd.DataFrame({"block": block, "part": parts, **{
        k: [x.tobytes() for x in np.split(c[order], starts[1:])] if len(parts) else [] for k, c in columns.items()}})


def answers(names: np.ndarray, bits: int, slices: list | None) -> np.ndarray:
    """The answer for each name, from the answers that came back by slice."""
    if slices is None:
        return np.zeros(len(names), bool)
    order, starts, _ = slices_of(names, bits)
    found, sizes = np.zeros(len(names), bool), np.diff(np.append(starts, len(names)))
    back = [np.unpackbits(np.frombuffer(s["found"], np.uint8), count=n) for s, n in zip(sorted(slices, key=lambda s: s["part"]), sizes)]
    found[order] = np.concatenate([np.empty(0, np.uint8), *back])
    return found


def answered(slices: pd.DataFrame, found: np.ndarray, width: int) -> pd.DataFrame:
    ends = np.cumsum(slices.iloc[:, 2].map(len) // width)
    return pd.DataFrame({"block": slices["block"], "part": slices["part"], "found": [np.packbits(x).tobytes() for x in np.split(found, ends[:-1])]})


def in_several(slices: pd.DataFrame) -> pd.DataFrame:
    """Which phrases of one slice other blocks have, too."""
    names = np.frombuffer(b"".join(slices["names"]), np.uint32)
    _, place, count = np.unique(names, return_inverse=True, return_counts=True)
    return answered(slices, count[place] > 1, 4)


def seen_earlier(slices: pd.DataFrame) -> pd.DataFrame:
    """Which windows of one slice a block before has, by the ids of documents, then by the order read."""
    names, ids = (np.frombuffer(b"".join(slices[c]), t) for c, t in (("names", np.uint64), ("ids", np.int64)))
    block = np.repeat(slices["block"].to_numpy(), slices["names"].map(len) // 8)
    order = np.lexsort((block, ids, names))
    found = np.zeros(len(names), bool)
    found[order[1:]] = names[order[1:]] == names[order[:-1]]
    return answered(slices, found, 8).assign(starts=slices["starts"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20,
                   block_words: int = 500_000, slice_names: int = 1 << 21) -> DataFrame:
    """Each document without the words of any ``window``-word passage that also starts earlier.

    Earlier means in a document with a smaller ``key``, or before in the same one; passages are judged
    as they are in the input. Returns ``key, n_words, n_removed, text``, one row for each input row; the
    words kept are joined by single blanks. A null text has no words. Null keys count as the largest, and
    rows that share a key come in the order in which they are read, so one of them keeps a passage. Other
    columns are not read.
    """
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).cast("string").alias("text"))
    blocks = stored(source.mapInPandas(encode(block_words), BLOCK), "passage-blocks")
    total = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    bits = max(1, (int(total) // 4 // slice_names).bit_length())
    rows = lambda batches: (r for batch in batches for r in batch.itertuples())

    def name_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in rows(batches):
            names = np.unique(Block(r, window).phrases()[0])
            yield cut(r.block, bits, names, names=(names >> np.uint64(32)).astype(np.uint32))

    def name_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in rows(batches):
            block = Block(r, window)
            phrases, low, high = block.phrases()
            names, place, count = np.unique(phrases, return_inverse=True, return_counts=True)
            starts = block.possible_repeats(low, high, ((count > 1) | answers(names, bits, r.slices))[place])
            names, first, _ = block.windows(starts)
            ids = np.repeat(np.asarray(r.ids, np.int64), block.lengths)[starts[first]]
            out = cut(r.block, bits, names, names=names, ids=ids)
            out["starts"] = [zstandard.compress(np.diff(starts, prepend=0).astype(np.int32).tobytes(), 1)] + [None] * (len(out) - 1) if len(out) else []
            yield out

    def take_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in rows(batches):
            block = Block(r, window)
            packed = [s["starts"] for s in (() if r.slices is None else r.slices) if s["starts"] is not None]
            starts = np.cumsum(np.frombuffer(zstandard.decompress(packed[0]), np.int32)) if packed else np.empty(0, np.int64)
            names, first, place = block.windows(starts)
            again = answers(names, bits, r.slices)[place]
            again |= first[place] != np.arange(len(starts))
            yield block.without(starts[again])

    def with_slices(found: DataFrame, *columns: str) -> DataFrame:
        return blocks.join(found.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("slices")), "block", "left")

    phrases = blocks.mapInPandas(name_phrases, "block bigint, part bigint, names binary")
    shared = phrases.groupBy("part").applyInPandas(in_several, "block bigint, part bigint, found binary")
    windows = with_slices(shared, "part", "found").mapInPandas(
        name_windows, "block bigint, part bigint, names binary, ids binary, starts binary")
    repeated = windows.groupBy("part").applyInPandas(seen_earlier, "block bigint, part bigint, found binary, starts binary")
    left = with_slices(repeated, "part", "found", "starts").mapInPandas(take_out, "id bigint, n_words bigint, n_removed bigint, text string")
    return left.select(F.nullif("id", F.lit(NO_ID)).alias(key), "n_words", "n_removed", "text")
