"""Round trips of the storage formats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bookpulse.operators import clean, marts
from bookpulse.schemas import BRONZE_COLUMNS, MONTHLY_PRODUCT_METRICS
from bookpulse.sources import parquet, views

from rows import DIRTY, raw


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def _bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.select(*BRONZE_COLUMNS).collect())


def test_parquet_overwrite_replaces(spark):
    path = _fresh("silver") + "/t"
    silver = clean.silver_reviews(clean.as_landed(raw(spark, DIRTY)))
    parquet.parquet_overwrite(silver.filter(F.col("product_id") == "A"), path)
    parquet.parquet_overwrite(silver.filter(F.col("product_id") == "B"), path)
    got = parquet.parquet_scan(spark, path)
    assert [r["product_id"] for r in got.collect()] == ["B"]


def test_partitioned_overwrite_drops_stale_periods(spark):
    base = _fresh("gold")
    path = f"{base}/monthly_product_metrics"
    silver = clean.conform_keys(clean.silver_reviews(clean.as_landed(raw(spark, DIRTY))))
    monthly = marts.monthly_product_metrics(clean.require_period(clean.add_review_period(silver)))
    stale = monthly.withColumn("review_year", F.lit(1999))
    parquet.partitioned_overwrite(stale, path, ["review_year", "review_month"])
    parquet.partitioned_overwrite(monthly, path, ["review_year", "review_month"], sort_by=["asin"])
    back = views.read_mart(spark, base, "monthly_product_metrics")
    assert back.filter(F.col("review_year") == 1999).count() == 0
    assert back.schema == MONTHLY_PRODUCT_METRICS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, monthly.select(*MONTHLY_PRODUCT_METRICS.fieldNames()).collect()), key=str)
    import os
    assert sorted(os.listdir(f"{path}/review_year=2023")) == [
        "review_month=1", "review_month=11", "review_month=2", "review_month=3"]


def test_empty_monthly_mart_reads_as_empty_view(spark):
    base = _fresh("gold")
    empty = spark.createDataFrame([], MONTHLY_PRODUCT_METRICS)
    parquet.partitioned_overwrite(empty, f"{base}/monthly_product_metrics",
                                  ["review_year", "review_month"])
    back = views.read_mart(spark, base, "monthly_product_metrics")
    assert back.count() == 0 and back.schema == MONTHLY_PRODUCT_METRICS
