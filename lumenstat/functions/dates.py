"""Column helpers for epochs, calendar parts and month-day-year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORDINAL = r"(?i)(\d)(st|nd|rd|th)\b"


def epoch_timestamp(c: Column) -> Column:
    return F.timestamp_seconds(c)


def epoch_utc_date(c: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session zone."""
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def age_in_years(year: Column, as_of_year: int) -> Column:
    return (F.lit(as_of_year) - year).cast("int")


def parse_mdy(c: Column, extra_formats=()) -> Column:
    """``April 4th, 2015`` -> 2015-04-04: outer white space and ordinals dropped, month name
    in full, English, case-insensitive; null when no format reads it."""
    from lumenstat.functions.text import strip_outer

    clean = F.regexp_replace(strip_outer(c), _ORDINAL, "$1")
    return F.coalesce(*[F.try_to_date(clean, fmt) for fmt in ("MMMM d, yyyy", *extra_formats)])
