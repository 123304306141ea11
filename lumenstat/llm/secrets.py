"""Find leaked secrets, scanning each distinct text once for each version of a rule.

Texts are addressed by content. A ledger records which text has been scanned with which rule
version; a run scans only what the ledger lacks, adds it, and joins the findings to every document
that has the text. Scanning a grown table again therefore costs only its new texts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import broadcast_if_few
from lumenstat.session import work_dir
from lumenstat.sources.persist import path_exists, stored

SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
#: The rules (with versions) that a text was scanned with, and what they found.
LEDGER = "blob binary, rules array<string>, spans array<struct<start:bigint,rule:string,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``version`` is raised whenever the pattern or the check changes.

    ``hints`` are lower-case strings of which a text must hold one for the pattern to match;
    ``least`` is the least length of ``group``.
    """

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# The first line of a PEM or PGP key, header lines such as Proc-Type, runs of base64, and the last line if it is
# there. Line ends may be escaped, as in JSON. Prose after a quoted first line has no long runs and stays.
LINE_END, BASE64 = r"(?:\s|\\[nr])", "[A-Za-z0-9+/=]"
PRIVATE_KEY = (rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----{LINE_END}*(?:[A-Za-z][A-Za-z0-9-]*:[^\r\n\\]*{LINE_END}+)*"
               rf"{BASE64}{{16,}}(?:{LINE_END}+{BASE64}{{16,}})*(?:(?:{LINE_END}+{BASE64}+){{1,2}}(?={LINE_END}*(?:-----END|\Z)))?"
               rf"(?:{LINE_END}*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----)?")
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18, 0, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{16,}", 16),
    Rule("private_key", 2, PRIVATE_KEY, 40, 0, ("private key",)),
)
HEX_ONLY = bytes(ord("x") if chr(i) in "0123456789abcdef" else ord(" ") for i in range(256))


def scanner(rules: Sequence[Rule]) -> Callable[[str, set[str]], list[tuple[int, str, int]]]:
    """A function that returns the spans ``(start, rule, end)`` of the named rules in a text.

    The patterns are ASCII, so the text is searched as bytes with one byte for each code point.
    """
    compiled = [(r, re.compile(r.pattern.encode()), [h.encode() for h in r.hints]) for r in rules]

    def scan(text: str, names: set[str]) -> list[tuple[int, str, int]]:
        plain = text.encode("ascii", "replace")
        lower, found = plain.lower(), []
        for rule, pattern, hints in compiled:
            if rule.name not in names:
                continue
            if not (any(h in lower for h in hints) if hints else b"x" * rule.least in plain.translate(HEX_ONLY)):
                continue
            found += [(m.start(), rule.name, m.end()) for m in pattern.finditer(plain)
                      if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return found

    return scan


def content_hash(text: str) -> Column:
    """What addresses a text: its SHA-256; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_unseen(docs: DataFrame, ledger: str, rules: Sequence[Rule], text: str) -> None:
    """Scan every distinct text that ``ledger`` lacks for some rule, and append the result to it.

    A repeated text is read where it first occurs, by key; only rows that repeat both key and text
    are scanned each. Documents to pass over, because their text is repeated or known, are removed
    by an anti-join on key and content.
    """
    spark, names = docs.sparkSession, [r.name for r in rules]
    content, blob = F.coalesce(F.col(text), F.lit("")), content_hash(text)
    todo = docs.select("id", blob.alias("blob")).groupBy("blob").agg(F.min("id").alias("first"))
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
        todo = todo.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    else:
        todo = todo.withColumn("seen", F.array().cast("array<string>"))
    todo = stored(todo.select("blob", "first", F.array_except(F.lit(names), "seen").alias("rules")), "secrets-todo")
    partial = todo.where(F.size("rules").between(1, len(names) - 1)).select("blob", "rules")
    passed = docs.select("id", blob.alias("blob")).join(
        todo.where(F.size("rules") > 0).select("blob", "first"), "blob", "left")
    passed = stored(passed.where(~F.col("id").eqNullSafe(F.col("first"))).select("id").distinct(), "secrets-passed")
    fresh = docs.join(broadcast_if_few(passed), "id", "left_anti").select(blob.alias("blob"), content.alias("text"))
    fresh = (fresh.join(broadcast_if_few(partial, 200_000), "blob", "left")
             .withColumn("rules", F.coalesce("rules", F.lit(names))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scan = scanner(rules)
        for b in batches:
            yield pd.DataFrame({"blob": b["blob"], "rules": b["rules"],
                                "spans": [scan(t, set(r)) for t, r in zip(b["text"], b["rules"])]})

    fresh.select("blob", "rules", "text").mapInPandas(run, LEDGER).write.mode("append").parquet(ledger)


def secrets_by_content(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES,
                       ledger: str | None = None) -> DataFrame:
    """``blob, spans`` for every distinct text with a secret, after scanning what is new.

    ``blob`` is the SHA-256 of the text. ``ledger`` is a folder that keeps what has been scanned
    between runs; by default the run has one of its own.
    """
    spark, names = docs.sparkSession, F.lit([r.name for r in rules])
    ledger = ledger or work_dir(spark, "stored", f"ledger-{uuid.uuid4().hex}")
    identity = F.struct(F.col(key).alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"))
    scan_unseen(docs.select(F.col(text).alias("text"), identity.alias("id")), ledger, rules, "text")
    current = F.filter("spans", lambda s: F.array_contains(names, s["rule"]))
    placed = F.transform(F.flatten(F.collect_list("spans")), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["rule"]).cast("int").alias("rank"),
        F.substring_index(s["rule"], "@", 1).alias("kind"), s["end"].alias("end")))
    return (spark.read.schema(LEDGER).parquet(ledger).withColumn("spans", current).where(F.size("spans") > 0)
            .groupBy("blob").agg(F.sort_array(F.array_distinct(placed)).alias("spans")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES,
                 ledger: str | None = None) -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of ``(start, rank, kind, end)`` by
    start, then rule.

    Offsets count code points, ``end`` is exclusive. Null texts count as empty and have no spans;
    repeated rows are all returned; an empty table gives no rows; other columns are not read.
    """
    known = secrets_by_content(docs, key, text, rules, ledger)
    return (docs.select(F.col(key).alias("key"), content_hash(text).alias("blob")).join(known, "blob", "left")
            .select(F.col("key").alias(key), F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of the sorted ``spans`` replaced by its kind in brackets, overlapping ones as one."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int"))
        parts = F.when(s["start"] < done["end"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(before, F.concat(F.lit("["), s["kind"], F.lit("]")))))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), parts.alias("parts"))

    return F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, (done["end"] + 1).cast("int"), F.length(text))))


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", size: str = "n_chars",
                 rules: Sequence[Rule] = RULES, ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    ``size``, if ``docs`` has it, becomes the new length of the texts changed. All rows stay, and
    so do null texts. Findings are joined by content, so repeated keys do no harm.
    """
    known = stored(secrets_by_content(docs, key, text, rules, ledger), "secrets-found")
    joined = (docs.select(F.struct("*").alias("row"), content_hash(text).alias("blob"))
              .join(broadcast_if_few(known, 200_000), "blob", "left")
              .withColumn("clean", F.when(F.col("spans").isNotNull(), masked(F.col("row")[text], F.col("spans")))))
    new = {text: F.coalesce("clean", F.col("row")[text])}
    if size in docs.columns:
        new[size] = F.coalesce(F.length("clean").cast(docs.schema[size].dataType), F.col("row")[size])
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
