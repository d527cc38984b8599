"""Publish Gold marts for the dashboard: only checked rows, and all marts at once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators import quality
from bookpulse.plans import gold, layers
from bookpulse.session import run_dir
from bookpulse.sources import parquet, releases, views

SET_ASIDE = "set_aside"


def publish_marts(spark: SparkSession, built: str, store: str, name: str) -> DataFrame:
    """Check the marts below ``built`` row by row and make the sound rows the store's current release.

    Rows that break a rule go to ``set_aside/<mart>`` of the release, with a
    ``broken_rules`` column.  Dashboard jobs read the folder that
    ``releases.current`` names.  Returns the rows published and set aside.
    """
    folder = releases.new_folder(store)
    for mart in gold.MARTS:
        rows = views.read_mart(spark, built, mart).withColumn("broken_rules", quality.broken_rules(mart))
        sound = rows.filter(F.size("broken_rules") == 0).drop("broken_rules")
        gold.write_mart(sound, folder, mart)
        parquet.parquet_overwrite(rows.filter(F.size("broken_rules") > 0), f"{folder}/{SET_ASIDE}/{mart}")
    releases.release(spark, store, folder, name)
    return published_rows(spark, folder)


def published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart of a release, the rows published and those set aside."""
    parts = []
    for mart in gold.MARTS:
        good = views.read_mart(spark, folder, mart).select(F.lit(1).alias("good"))
        bad = spark.read.parquet(f"{folder}/{SET_ASIDE}/{mart}").select(F.lit(0).alias("good"))
        parts.append(good.unionByName(bad).agg(
            F.count_if(F.col("good") == 1).alias("rows_published"),
            F.count_if(F.col("good") == 0).alias("rows_set_aside"),
        ).select(F.lit(mart).alias("mart"), "rows_published", "rows_set_aside"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def gold_publish_checked(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Build the marts of the raw dump and publish their sound rows in ``store`` (a new one by default)."""
    silver_path, built = run_dir(spark, "silver"), run_dir(spark, "gold")
    parquet.parquet_overwrite(layers.silver(spark, base), silver_path)
    gold.write_gold(spark, silver_path, built)
    return publish_marts(spark, built, store or run_dir(spark, "published"), f"run {uuid.uuid4().hex[:12]}")
