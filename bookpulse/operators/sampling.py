"""Repeatable fixed-size random samples and ordered top-n.

Spark's ``sample`` takes a fraction, not a size, and its choice depends
on partitioning.  Here each row gets a uniform value from a seeded hash
of its key, and the sample is the n rows with the smallest values: the
same seed on the same data gives the same rows, whatever the layout.

To keep large samples off a single task, rows are first filtered by a
threshold on that value chosen so that a little more than n rows pass
(a distributed filter); only those survivors are ranked.  If too few pass,
the threshold is widened and the filter repeated, so the result is always
exactly the n smallest values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform_hash(seed: int, keys: Sequence[str]) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def hash_sample(df: DataFrame, keys: Sequence[str], n: int, seed: int = 42,
                oversample: float = 1.2) -> DataFrame:
    """The n rows with the smallest seeded hash of ``keys`` (all rows if fewer)."""
    if n <= 0:
        return df.limit(0)
    scored = df.withColumn("_u", uniform_hash(seed, keys))
    total = df.count()
    if total <= n:
        return df
    fraction = min(1.0, oversample * n / total + 32.0 / total)
    while True:
        survivors = scored.filter(F.col("_u") < F.lit(fraction))
        if fraction >= 1.0 or survivors.count() >= n:
            break
        fraction = min(1.0, fraction * 2.0)
    order = [F.col("_u")] + [F.col(k).asc_nulls_last() for k in keys]
    return survivors.orderBy(*order).limit(n).drop("_u")


def ranked_top(df: DataFrame, order: Sequence[Column], n: int,
               rank_col: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, so only small data meets in one
    place; the rank is then numbered over those n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
