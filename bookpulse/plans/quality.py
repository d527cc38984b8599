"""Quality checks and duplicate reports over the raw dump's layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse import tables
from bookpulse.operators import quality
from bookpulse.plans import gold, layers
from bookpulse.session import run_dir
from bookpulse.sources import parquet


def check_product_keys(spark: SparkSession, base: str) -> DataFrame:
    """Product mart rows with a NULL key or a non-positive rating count."""
    return quality.check_product_keys(layers.product_mart(spark, base))


def check_periods(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mart rows with a year before 1990 or a month outside 1..12."""
    return quality.check_periods(layers.monthly_mart(spark, base))


def check_rating_range(spark: SparkSession, base: str) -> DataFrame:
    """Product mart rows whose mean rating lies outside 1..5."""
    return quality.check_rating_range(layers.product_mart(spark, base))


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw, feed, Silver and three mart tables."""
    return quality.table_row_counts({
        "raw_reviews": tables.raw_reviews(spark, base),
        "feed_lines": tables.feed_lines(spark, base),
        "silver_reviews": layers.silver(spark, base),
        "product_metrics": layers.product_mart(spark, base),
        "monthly_product_metrics": layers.monthly_mart(spark, base),
        "reviewer_metrics": layers.reviewer_mart(spark, base),
    })


def silver_contract_report(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each documented Silver rule, one row per rule."""
    return quality.silver_contract_report(layers.silver(spark, base))


def gold_contract_report(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the marts, then check the written tables: schema, key uniqueness, percentages."""
    silver_path = run_dir(spark, "silver")
    gold_base = run_dir(spark, "gold")
    parquet.parquet_overwrite(layers.silver(spark, base), silver_path)
    gold.write_gold(spark, silver_path, gold_base)
    return quality.gold_contract_report(read_written_marts(spark, gold_base))


def read_written_marts(spark: SparkSession, gold_base: str) -> dict[str, DataFrame]:
    """The marts as stored: file schemas, with the monthly folders' year and month discovered.

    No schema is imposed, so a mart written with the wrong columns or
    types shows up in the schema check.
    """
    return {m: parquet.parquet_scan(spark, f"{gold_base}/{m}") for m in gold.MARTS}


def silver_exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct Silver rows (timestamp ignored) with their copy counts."""
    return quality.silver_exact_dedup(layers.silver(spark, base))


def duplicate_review_report(spark: SparkSession, base: str) -> DataFrame:
    """Review ids on several Silver rows: exact copies or conflicting versions."""
    return quality.duplicate_review_report(layers.silver(spark, base))


def invalid_marketplace_rows(spark: SparkSession, base: str) -> DataFrame:
    """Marketplace values matching no market code, with their row counts."""
    return quality.invalid_marketplace_rows(layers.silver(spark, base),
                                            tables.marketplaces(spark, base))
