"""Parquet tables: Silver, the Gold marts and feed batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table with its stored schema, or a given one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a whole table with Snappy-compressed Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def parquet_append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").option("compression", "snappy").parquet(path)


def partitioned_overwrite(df: DataFrame, path: str, by: Sequence[str],
                          sort_by: Sequence[str] = ()) -> None:
    """Replace a whole table laid out in ``col=value`` folders.

    Static overwrite mode is set on the writer, so periods that only the
    older contents had disappear too, whatever the session default.  A
    rebalance on the folder columns sends each period to few tasks (AQE
    splits a period too large for one) so every folder gets few files, and
    sorting within files by ``sort_by`` gives row-group statistics that
    let point lookups skip data.
    """
    out = df.hint("rebalance", *by)
    if sort_by:
        out = out.sortWithinPartitions(*by, *sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy(*by)
        .parquet(path)
    )


def partitions_overwrite(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the ``by`` folders present in ``df``; others stay.

    Used to make a rerun of a batch idempotent: a batch written partly
    before a stop is replaced, not added to.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*by)
        .parquet(path)
    )
