"""The layers every job starts from, derived lazily from the input tables.

Nothing here is collected or cached: each job's plan reaches back to the
Parquet scan, so Catalyst prunes the columns a job does not use and the
raw review text is never read by a job that only needs keys and ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import tables
from bookpulse.operators import clean, marts
from bookpulse.session import checkpoint_base


def landed_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Raw review rows as a Bronze landing reads them (empty text is NULL)."""
    return clean.as_landed(tables.raw_reviews(spark, base))


def silver(spark: SparkSession, base: str, load: str = "raw_reviews") -> DataFrame:
    """Silver rows of the raw dump, or of another raw load.

    Rows whose id would land as NULL (NULL or empty text) are filtered on
    the raw column first, a predicate the Parquet reader can apply itself.
    """
    raw = tables.read_table(spark, base, load)
    has_id = F.col("review_id").isNotNull() & (F.col("review_id") != F.lit(""))
    return clean.silver_reviews(clean.as_landed(raw.filter(has_id)))


def both_loads(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows of the raw dump and of the load that followed it."""
    return silver(spark, base).unionByName(silver(spark, base, "latest_reviews"))


def keyed_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows with the mart key names ``asin`` and ``reviewerID``."""
    return clean.conform_keys(silver(spark, base))


def dated_silver(spark: SparkSession, base: str) -> DataFrame:
    """Keyed Silver rows that have a review year and month."""
    return clean.require_period(clean.add_review_period(keyed_silver(spark, base)))


def product_mart(spark: SparkSession, base: str) -> DataFrame:
    """The product mart, derived lazily from the raw dump."""
    return marts.product_metrics(keyed_silver(spark, base))


def monthly_mart(spark: SparkSession, base: str) -> DataFrame:
    """The product-month mart, derived lazily from the raw dump."""
    return marts.monthly_product_metrics(dated_silver(spark, base))


def reviewer_mart(spark: SparkSession, base: str) -> DataFrame:
    """The reviewer mart, derived lazily from the raw dump."""
    return marts.reviewer_metrics(keyed_silver(spark, base))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    For a mart that a job reads several times (a cap, then the rows under
    it; bounds, then bins): the aggregation over the raw reviews runs once,
    and the mart, one row per product or reviewer, is what gets reused.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)
