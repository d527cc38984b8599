"""Access to the input tables of a deployment folder.

A deployment folder holds one Parquet table per input:
``raw_reviews`` (the raw tab-separated dump as string rows),
``latest_reviews`` (the raw load that followed it, same columns),
``feed_lines`` (the JSON-lines feed, one row per received line) and
``marketplaces`` (the market reference table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    """Path of one input table inside a deployment folder."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one input table of a deployment folder."""
    return spark.read.parquet(table_path(tables, name))


def raw_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """The raw review dump as string rows."""
    return read_table(spark, tables, "raw_reviews")


def feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The JSON-lines feed, one row per received line."""
    return read_table(spark, tables, "feed_lines")


def marketplaces(spark: SparkSession, tables: str) -> DataFrame:
    """The market reference table."""
    return read_table(spark, tables, "marketplaces")
