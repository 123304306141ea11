"""Personal data: patterns propose spans, checksums confirm them, context words score them.

E-mail addresses, IP addresses, payment cards (Luhn), phone numbers, bank accounts (IBAN, mod 97)
and US social security numbers are found with DataFrame functions only, so the scan stays inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import let, running_sum

SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Luhn check of the digits in ``value``: every second digit from the right counts double."""
    def total(d: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            x = F.substring(d, F.length(d) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return acc + F.when(x > 9, x - 9).otherwise(x)
        return F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), add)
    return let(digits(value), lambda d: total(d) % 10 == 0)


def passes_mod97(value: Column) -> Column:
    """IBAN check: first four characters moved to the end, letters as 10 to 35, remainder 1."""
    def remainder(text: Column) -> Column:
        def add(acc: Column, c: Column) -> Column:
            letter = c.rlike("[A-Z]")
            return (acc * F.when(letter, 100).otherwise(10)
                    + F.when(letter, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)) % 97
        return F.aggregate(F.split(text, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(add(a, c)))
    clean = F.regexp_replace(value, " ", "")
    return let(clean, lambda v: remainder(F.concat(F.substring(v, F.lit(5), F.length(v)), F.substring(v, 1, 4))) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, ``confirm`` checks a proposed text, ``hint`` is a cheap test that
    a text must pass before the pattern is tried, ``base`` the score of a confirmed span and
    ``context`` the words nearby that raise it. Spans that score below ``least`` are dropped.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    hint: Callable[[Column], Column]
    base: float
    context: str
    least: float = 0.0


def between(value: Column, low: int, high: int) -> Column:
    return F.length(digits(value)).between(low, high)


# Possessive quantifiers and the looks behind keep the scan linear in the length of a text.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), lambda t: F.contains(t, F.lit("@")), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?(?:\.|$)){4}$"),
         lambda t: t.rlike(r"[0-9]\.[0-9]"), 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda v: F.when(between(v, 16, 19), passes_luhn(v)).otherwise(False),
         lambda t: t.rlike(r"[0-9](?:[ -]?[0-9]){15}"), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: between(v, 8, 15),
         lambda t: F.contains(t, F.lit("+")), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", passes_mod97,
         lambda t: t.rlike(r"\b[A-Z]{2}[0-9]{2}[ A-Z0-9]"), 0.6, "iban|account|bank|konto", 0.6),
    # Part numbers and the like look the same, so only a word nearby makes it personal.
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
         lambda t: t.rlike("[0-9]{3}-[0-9]{2}-[0-9]{4}"), 0.5, r"\bssn\b|social security", 0.6),
)


def find_spans(text: Column, kind: Kind, window: int = 40) -> Column:
    """Confirmed spans of one kind in a text: leftmost first, none overlapping.

    ``start`` and ``end`` (exclusive) count code points. The text between two matches and the
    matches themselves alternate, so their running lengths give every position.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts["found"], lambda m, i: (F.length(F.get(parts["gaps"], i)) + F.length(m)).cast("long"))
        near = lambda i: F.lower(F.concat_ws(" ", F.right(F.get(parts["gaps"], i), F.lit(window)),
                                             F.left(F.get(parts["gaps"], i + 1), F.lit(window))))
        return let(running_sum(lengths), lambda ends: F.transform(
            parts["found"], lambda m, i: F.struct(
                F.lit(kind.name).alias("kind"), (F.get(ends, i) - F.length(m)).alias("start"),
                F.get(ends, i).alias("end"), m.alias("value"),
                (F.lit(kind.base) + F.when(near(i).rlike(kind.context), 0.1).otherwise(0.0)).alias("score"))))

    spans = let(F.struct(found.alias("found"), F.split(text, kind.pattern, -1).alias("gaps")), place)
    confirmed = F.filter(spans, lambda s: kind.confirm(s["value"]) & (s["score"] >= kind.least))
    return F.when(kind.hint(text), confirmed).otherwise(F.array()).cast(SPAN)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per document: ``key``, and one array of spans for each kind, named for the kind.

    Null and empty texts have no spans, repeated rows are all returned, an empty table gives no
    rows, and other columns of ``docs`` are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("key"), *[find_spans(whole, k).alias(k.name) for k in kinds]).withColumnRenamed("key", key)
