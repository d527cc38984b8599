"""Named views over the written Gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse.schemas import MART_SCHEMAS

VIEW_NAMES = {
    "product_metrics": "v_products",
    "monthly_product_metrics": "v_monthly",
    "reviewer_metrics": "v_reviewers",
}


def read_mart(spark: SparkSession, gold_base: str, mart: str) -> DataFrame:
    """Read one mart with its declared schema.

    The monthly mart's year and month come from its folder names through
    partition discovery on the table root; giving the schema keeps their
    INT type and lets an empty table read as an empty DataFrame.
    """
    path = f"{gold_base.rstrip('/')}/{mart}"
    schema = MART_SCHEMAS[mart]
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*schema.fieldNames())


def gold_views(spark: SparkSession, gold_base: str) -> dict[str, DataFrame]:
    """Register ``v_products``, ``v_monthly`` and ``v_reviewers``; return them."""
    views = {}
    for mart, view in VIEW_NAMES.items():
        df = read_mart(spark, gold_base, mart)
        df.createOrReplaceTempView(view)
        views[view] = df
    return views
