"""Quality rules judged document by document and domain by domain.

A document fails outright when it is short or mostly repeats itself. Two softer signs, many
symbols and much text in repeated lines, are weighed against the domain it comes from: failures are
counted by domain, the rates are shrunk towards a beta prior fitted to all domains, and the
domain's verdict is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import SPACES, let, words
from lumenstat.sources.persist import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words", "n_lines")


def repeated_words(tokens: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text, the first time included.

    Windows are compared by a 64-bit hash. They are sorted with their positions, so equal
    windows become neighbours, and overlapping windows count each word once.
    """
    def repeated(windows: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(windows, i)["hash"] == F.get(windows, j)["hash"], F.lit(False))
        return F.filter(windows, lambda w, i: same(i, i - 1) | same(i, i + 1))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
            F.lit(0), lambda total, x: total + x)

    def count(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))
        return let(F.sort_array(windows), lambda s: let(
            F.sort_array(F.transform(repeated(s), lambda x: x["at"])), covered))

    return let(tokens, lambda w: F.when(F.size(w) > 3, count(w)).otherwise(F.lit(0)))


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use, as columns by name; an empty or null text has zeros."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    return {
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.length(F.translate(F.array_join(F.array_distinct(x), ""), SPACES, "")).cast("long").alias("distinct_line_chars"))),
        "word_counts": let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))),
    }


def judge_quality(docs: DataFrame, carry: Sequence[str] | None = None, text: str = "text",
                  domain: str = "source", min_words: int = 50, max_repeat_pct: int = 50,
                  max_symbols_per_word: float = 0.1, max_dup_line_share: float = 0.3,
                  trusted_rate: float = 0.01, rejected_rate: float = 0.5) -> DataFrame:
    """One row per document: ``row`` (a struct of the ``carry`` columns, all by default), the
    measures, ``base_failed``, ``soft_failed``, ``domain_rate`` and ``kept``.

    A document is kept if it passes the base rules, unless its domain is rejected (the lower
    bound of the domain's failure rate is above ``rejected_rate``), or it fails a soft rule and
    its domain is not one where failures are known to be rare (upper bound below
    ``trusted_rate``). Repeated lines count by their characters, so a short header that occurs twice
    weighs little. Null and empty texts have no words and fail; a null domain is a domain of
    its own; repeated rows are judged alike and all returned; an empty table gives no rows.
    Names in ``carry`` may be any, as they stay inside ``row``.
    """
    measured = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"),
                    F.col(domain).cast("string").alias("domain"),
                    *[c.alias(name) for name, c in measures(F.col(text)).items()])
        .select("row", "domain", "word_chars", "n_symbols", "line_counts.*", "word_counts.*")
        .withColumn("dup_line_chars", F.col("word_chars") - F.col("distinct_line_chars")).drop("distinct_line_chars")
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
        .withColumn("soft_failed", (F.col("n_symbols") > max_symbols_per_word * F.col("n_words"))
                    | (F.col("dup_line_chars") > max_dup_line_share * F.col("word_chars")))
    )
    measured = stored(measured, "quality")
    rates = domain_rates(measured.withColumn("failed", F.col("base_failed") | F.col("soft_failed")))
    joined = measured.join(rates.withColumnRenamed("domain", "rated"), F.col("domain").eqNullSafe(F.col("rated")))
    return joined.select(
        "row", *MEASURES, "base_failed", "soft_failed", F.col("rate").alias("domain_rate"),
        (~F.col("base_failed") & (F.col("low") <= rejected_rate)
         & (~F.col("soft_failed") | (F.col("high") < trusted_rate))).alias("kept"))


def domain_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each ``domain`` from the boolean ``failed``: ``rate``, and ``low`` and
    ``high``, about 1.64 standard deviations of the posterior below and above it.

    The beta prior has the mean of all documents; its strength follows, by moments, from how
    much more the domains' rates differ than chance alone explains.
    """
    counts = judged.groupBy("domain").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("domains")).first()
    mean = (total["bad"] or 0) / max(total["n"] or 0, 1)
    noise = mean * (1 - mean)
    spread = counts.agg(F.avg(F.pow(F.col("bad") / F.col("n") - mean, 2) - noise / F.col("n")).alias("v")).first()["v"]
    strength = min(max(noise / spread - 1, 2.0), 1000.0) if spread and spread > 0 else 1000.0
    rate = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return (counts.withColumn("rate", rate)
            .withColumn("error", 1.64 * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1)))
            .select("domain", "rate", (F.col("rate") - F.col("error")).alias("low"),
                    (F.col("rate") + F.col("error")).alias("high")))
