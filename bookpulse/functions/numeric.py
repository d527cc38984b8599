"""Numeric helpers for the marts' published figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round half up to two decimals on the shortest decimal form of a double.

    Spark's ``round`` on a double goes through the double's shortest
    decimal text, so 41/40 = 1.025 gives 1.03 and 23/160*100 gives 14.37.
    """
    return F.round(c, 2)


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` divided first, NULL when ``whole`` is 0."""
    return F.try_divide(part, whole) * F.lit(100.0)
