"""Joins that stay balanced when one key holds a large share of the rows.

A large table joined to a table with one row per key sends every row of
a hot key (a product with a third of all reviews) to one task.  Salting
spreads those rows: each large-side row gets a salt from a hash of its
other columns, the one-row-per-key side is replicated once per salt, and
the join runs on (key, salt).  The replicated side grows by a fixed
factor, never with the data's skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_join(large: DataFrame, keyed: DataFrame, on: Sequence[str],
                salt_by: Sequence[str], salts: int = DEFAULT_SALTS) -> DataFrame:
    """Inner join of ``large`` with ``keyed`` (one row per ``on``), salted by ``salt_by``."""
    on = list(on)
    salted_large = large.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts)).cast("int"))
    replicated = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(replicated, on + ["_salt"]).drop("_salt")
