"""Column helpers for text fields: trimming, leading words, trailing years, lenient casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

# Unicode-aware outer white space, carriage returns and tabs included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Plain decimal numbers. A cast alone also takes ``8.3d``, ``2014f`` and ``Infinity``.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_outer(c: Column) -> Column:
    """Remove outer white space of any kind (``F.trim`` only removes spaces)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def leading_word(c: Column) -> Column:
    """The leading run of Unicode letters: ``Sci-Fi`` -> ``Sci``; ``''`` when there is none."""
    return F.regexp_extract(c, r"^\p{L}+", 0)


def title_year(c: Column) -> Column:
    """The year in a trailing ``(YYYY)``: characters five to two from the end, as an int."""
    return F.substring(c, -5, 4).try_cast("int")


def suffix_year(c: Column) -> Column:
    """The last five characters, trimmed, as a number: ``2009-2010`` -> -2010, ``2013/2014`` -> null."""
    return lenient_cast(strip_outer(F.right(c, F.lit(5))), DoubleType())


def lenient_cast(c: Column, to: DataType | str) -> Column:
    """Cast to a number where anything but a plain decimal number becomes null instead of an error."""
    return F.when(c.cast("string").rlike(_NUMBER), c.try_cast(to))


def rescale_score(c: Column, factor: int = 10) -> Column:
    """Text score as a double, times ``factor``, truncated toward zero to an int; null if too large."""
    return (lenient_cast(c, "double") * factor).try_cast("int")


def lump_values(c: Column, keep, other: str = "Other") -> Column:
    """Values outside the allow-list (null included) become ``other``."""
    return F.when(c.isin(list(keep)), c).otherwise(F.lit(other))


def signed_integer_text(c: Column) -> Column:
    """``c`` as a long when it is an optional sign and digits only, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))
