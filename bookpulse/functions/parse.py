"""Parsing of the raw dump's text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count written as optional spaces, an optional sign, ASCII digits, an
# optional fraction and optional spaces.  Group 1 is the integer part.
INT_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# The only accepted date text: yyyy-MM-dd with two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_part(c: str | Column) -> Column:
    """Integer part of a numeric text, NULL when unreadable or out of INT range.

    ``"4.7"`` gives 4, ``" 5 "`` gives 5, ``"+3"`` gives 3; ``"n/a"``,
    ``"1,204"``, full-width digits and empty text give NULL.
    """
    c = _col(c)
    digits = F.regexp_extract(c, INT_TEXT, 1)
    return F.when(c.rlike(INT_TEXT), digits.try_cast("int"))


def strict_date(c: str | Column) -> Column:
    """A DATE when the text is exactly yyyy-MM-dd and a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, DATE_FORMAT))


def blank_to_null(c: str | Column) -> Column:
    """Empty text as NULL, which is how a landed tab-separated field reads."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


# Seconds since 1970 of 0001-01-01 and 9999-12-31 23:59:59 UTC: the span of
# instants a timestamp holds without overflow.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    """A timestamp from seconds since 1970 UTC; NULL outside years 1 to 9999."""
    c = _col(c)
    return F.when(c.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(c))
