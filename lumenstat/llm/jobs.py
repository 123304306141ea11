"""The text operators applied to a folder of Parquet tables, with production parameters.

Every function takes ``(spark, source_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.conversations import repair_conversations
from lumenstat.llm.lm_score import score_documents
from lumenstat.llm.mixing import mix_sources
from lumenstat.llm.near_dup import near_duplicates
from lumenstat.llm.negatives import mine_hard_negatives
from lumenstat.llm.packing import pack_documents
from lumenstat.llm.pii import KINDS, find_personal_data
from lumenstat.llm.quality import judge_quality
from lumenstat.llm.repeats import remove_repeats
from lumenstat.llm.secrets import RULES, find_secrets
from lumenstat.llm.topk import exact_top_k, quantize
from lumenstat.llm.url_rules import filter_urls
from lumenstat.sources.tables import read_table

#: Allowed and blocked parts of the web; the longest fitting rule decides.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are good enough to train on, judged by themselves and by their source."""
    judged = judge_quality(read_table(spark, source_dir, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "soft_failed", "domain_rate")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is under a language model trained on six sevenths of them."""
    return score_documents(read_table(spark, source_dir, "documents"))


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    basic = [r.kind for r in RULES[:3]]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in basic],
                        F.sha2(describe(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        describe(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic kinds, and all spans with their scores."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    names = [k.name for k in KINDS]
    return found.select("doc_id", *[F.size(n).cast("long").alias(f"n_{n}") for n in names[:4]],
                        F.sha2(describe(F.concat(*names[:4])), 256).alias("base_sha256"),
                        describe(F.concat(*names)).alias("spans"), *[F.size(n).cast("long").alias(f"n_{n}") for n in names[4:]],
                        F.array_join(F.transform(F.concat(*names), lambda s: F.round(s["score"], 1).cast("string")), ",").alias("scores"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"), carry=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their three-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), size=3, percent=85)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule or reputation behind it."""
    return filter_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens: where each piece of a document lies."""
    packed = pack_documents(read_table(spark, source_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of 20 words, and a digest of what is left."""
    left = remove_repeats(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten hardest negatives for each of five positives of every hundredth vector.

    A seventh of the labels is moved on by one, so that some near vectors carry another label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", moved.alias("label"), quantize(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def conversation_repairs(turns: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each conversation of ``known``: its faults, and the cost, edits and digest of its repair.

    ``gaps`` counts turn numbers that are missing between the first and last, ``illegal`` neighbours that
    no repaired conversation has. A conversation without turns has zeros and empty texts.
    """
    lasting = known.select("conv_id").distinct().withColumn("piece", F.lit(None).cast("long"))
    edits = repair_conversations(turns).unionByName(lasting, allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list(F.when(F.col("piece").isNotNull(), F.struct("piece", "step", "edit", F.left("old_role", F.lit(1)).alias("was"), "role", "text"))))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    turn = F.col("turn")
    whole = edits.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.size(F.collect_set(turn)), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.coalesce(F.sum("cost"), F.lit(0)).alias("cost"), ordered.alias("edits"))
    was = F.transform(F.filter("edits", lambda e: e["edit"] != "I"), lambda e: e["was"])
    pairs = F.zip_with("was", F.slice("was", 2, F.greatest(F.size("was"), F.lit(1))), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long")
    lines = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), lambda e: F.concat(e["role"], F.lit(":"), e["text"]))
    return whole.withColumn("was", was).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "cost",
        F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"), F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
