"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import broadcast_if_few
from lumenstat.llm.mixing import mix_sources
from lumenstat.llm.near_dup import near_duplicates
from lumenstat.llm.packing import pack_documents
from lumenstat.llm.quality import judge_quality
from lumenstat.llm.secrets import mask_secrets
from lumenstat.session import work_dir
from lumenstat.sources.persist import stored
from lumenstat.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on their own and with regard to their source.

    Null and empty texts fail, a null source counts as a source, and of repeated rows all stay or all go.
    """
    return judge_quality(docs).where("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that share an id, or have none, are told apart by their texts; rows equal in both are one
    document, and the other members of a group are preferred to them. Texts without words have no copies.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_shared"), F.lit(True).alias("_is_shared"))
    shared = broadcast_if_few(stored(shared, "shared-ids"))
    # Keys made from texts lie above 2^62, far from ids that count documents.
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    keyed = (docs.join(shared, docs["doc_id"].eqNullSafe(shared["_shared"]), "left")
             .withColumn("_key", F.when(F.col("_is_shared"), made).otherwise(F.col("doc_id"))))
    copies = near_duplicates(keyed.select("_key", "text"), key="_key").where("not kept").select("_key").distinct()
    left = keyed.join(broadcast_if_few(stored(copies, "copies")), "_key", "left_anti")
    return (left.where("_is_shared is null").unionByName(left.where("_is_shared").dropDuplicates(["_key"]))
            .select(docs.columns))


def masked_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by its kind in brackets.

    All rows stay, those with null texts and repeated ones too.
    """
    return mask_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in whole copies; those it leaves out go.

    Texts without words are never taken; a null source counts as a source, repeated rows as documents of their own.
    """
    mixed = mix_sources(docs)
    copies = F.ceil(F.try_divide("taken", "size")).cast("int")
    return (mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select("row.*"))


def packed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens, none of which mixes documents.

    A null or empty text gives a sequence with the end token alone; repeated rows are packed each.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result; an empty table gives an empty one."""
    docs = read_table(spark, source_dir, "documents")
    folder = work_dir(spark, "pipeline", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
