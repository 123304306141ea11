"""Pack documents into training sequences without padding and without mixing documents.

A document's tokens are cut into full sequences and then into pieces whose lengths are the powers
of two that make up the rest. Pieces of equal length lie together, ready to be batched as they are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "key {}, start bigint, length bigint, ids binary, doc_tokens bigint"
#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible,
    else the next one after the first 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def fast_encoder(tokenizer_json: str, longest_run: int = 1000) -> Callable[[str], bytes]:
    """Encode texts to little-endian 32-bit ids with a byte-level BPE tokenizer file.

    The file's vocabulary is used with the faster of two libraries that merge alike. Texts with a
    very long word or much white space go to the other one, whose time does not grow with the
    square of a word's length. The encoder stays with its process for later tasks.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    slow, parsed, letters = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json), byte_letters()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        lengths = list(map(len, text.split()))
        if max(lengths, default=0) > longest_run or len(text) - sum(lengths) - len(lengths) > longest_run:
            ids = slow.encode(text, add_special_tokens=False).ids
        else:
            ids = fast.encode(text, allowed_special="all")
        return np.array(ids, "<u4").tobytes()

    return encode


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then the powers of two of the rest, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``key, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer_file`` is a byte-level BPE tokenizer as JSON, read on the driver. ``longest`` is a power of two. ``ids`` holds the piece's tokens as little-endian 32-bit
    integers; each document ends with ``end_id``. Every piece is a sequence of its own, so
    ``offset`` is 0. Null and empty texts give one piece with the end token; repeated rows are
    packed each; an empty table gives no rows; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = fast_encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for k, document in zip(batch["key"].array, batch["text"].array):
                ids = encode(document or "") + end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    rows.append((k, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=["key", "start", "length", "ids", "doc_tokens"])
                    rows = []
            yield pd.DataFrame(rows, columns=["key", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(cut, PIECES.format(kind))
    return (pieces.sortWithinPartitions("length")
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
            .withColumnRenamed("key", key))
