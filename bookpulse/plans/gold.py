"""Silver to Gold: the three marts, their refresh and rebuild, and the
incremental product-mart merge."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.functions import pct, round2
from bookpulse.operators import clean, marts
from bookpulse.plans import bronze, layers
from bookpulse.session import run_dir
from bookpulse.sources import keyed_table, parquet, views

MARTS = ("product_metrics", "monthly_product_metrics", "reviewer_metrics")


def product_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The product mart of the raw dump."""
    return layers.product_mart(spark, base)


def rejection_rate(spark: SparkSession, base: str, max_rating: int = 2) -> DataFrame:
    """Per product: percentage of ratings at or below ``max_rating``."""
    return marts.rejection_rate(layers.keyed_silver(spark, base), "asin", max_rating)


def monthly_product_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The product-month mart of the raw dump."""
    return layers.monthly_mart(spark, base)


def reviewer_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The reviewer mart of the raw dump."""
    return layers.reviewer_mart(spark, base)


def product_title_summary(spark: SparkSession, base: str) -> DataFrame:
    """The first-version product table: short title, ratings, mean rating and helpful votes."""
    return marts.product_title_summary(layers.silver(spark, base))


def write_gold(spark: SparkSession, silver_path: str, gold_base: str) -> None:
    """Write the three marts from a Silver table, each replacing its old contents.

    Each mart is its own job over a column-pruned scan of Silver (keys,
    rating and date only), so nothing is cached: at scale three narrow
    columnar scans cost less than holding Silver in executor memory.  The
    monthly mart goes to ``review_year=Y/review_month=M`` folders, sorted
    by product inside each so product lookups skip row groups.
    """
    keyed = clean.conform_keys(parquet.parquet_scan(spark, silver_path))
    dated = clean.require_period(clean.add_review_period(keyed))
    write_mart(marts.product_metrics(keyed), gold_base, "product_metrics")
    write_mart(marts.monthly_product_metrics(dated), gold_base, "monthly_product_metrics")
    write_mart(marts.reviewer_metrics(keyed), gold_base, "reviewer_metrics")


def write_mart(rows: DataFrame, gold_base: str, mart: str) -> None:
    """Replace one mart below ``gold_base``, the monthly one in its year and month folders."""
    path = f"{gold_base}/{mart}"
    if mart == "monthly_product_metrics":
        parquet.partitioned_overwrite(rows, path, ["review_year", "review_month"], sort_by=["asin"])
    else:
        parquet.parquet_overwrite(rows, path)


def mart_row_counts(spark: SparkSession, gold_base: str, name_col: str = "mart") -> DataFrame:
    """Rows of each written mart, NULL-key rows included."""
    parts = [
        views.read_mart(spark, gold_base, m).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(m).alias(name_col), "row_count")
        for m in MARTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_gold(spark: SparkSession, silver_path: str, gold_base: str) -> DataFrame:
    """Write the three marts from a Silver table and report the rows of each."""
    write_gold(spark, silver_path, gold_base)
    return mart_row_counts(spark, gold_base)


def gold_refresh(spark: SparkSession, base: str, silver_path: str | None = None,
                 gold_base: str | None = None) -> DataFrame:
    """Write Silver of the raw dump, refresh the three marts from it, count them.

    Both folders are replaced; new ones are made where none is named.
    """
    silver_path = silver_path or run_dir(spark, "silver")
    gold_base = gold_base or run_dir(spark, "gold")
    parquet.parquet_overwrite(layers.silver(spark, base), silver_path)
    return refresh_gold(spark, silver_path, gold_base)


def rebuild(spark: SparkSession, bronze_path: str, lake_base: str,
            at: _dt.datetime | None = None) -> DataFrame:
    """Regenerate Silver and the three marts from a Bronze folder alone.

    Silver goes to ``<lake_base>/silver`` and the marts to
    ``<lake_base>/gold``; a rerun replaces them and yields the same marts.
    """
    silver_path = f"{lake_base}/silver"
    gold_base = f"{lake_base}/gold"
    bronze.build_silver(spark, bronze_path, silver_path, at)
    write_gold(spark, silver_path, gold_base)
    silver_count = parquet.parquet_scan(spark, silver_path).agg(
        F.count(F.lit(1)).alias("row_count")).select(
        F.lit("silver_reviews").alias("table_name"), "row_count")
    return silver_count.unionByName(mart_row_counts(spark, gold_base, "table_name"))


def rebuild_from_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw dump in Bronze, then rebuild Silver and Gold from it."""
    bronze_path = run_dir(spark, "bronze")
    lake_base = run_dir(spark, "lake")
    bronze.land_raw_reviews(spark, base, bronze_path)
    return rebuild(spark, bronze_path, lake_base)


def gold_views(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the marts, register their views and return ``v_monthly``."""
    silver_path = run_dir(spark, "silver")
    gold_base = run_dir(spark, "gold")
    parquet.parquet_overwrite(layers.silver(spark, base), silver_path)
    write_gold(spark, silver_path, gold_base)
    registered = views.gold_views(spark, gold_base)
    return registered["v_monthly"]


# --- incremental product mart -------------------------------------------

def product_state(keyed: DataFrame) -> DataFrame:
    """Exact, mergeable per-product components of the product mart."""
    r = F.col("star_rating")
    return keyed.groupBy("asin").agg(
        F.count(r).alias("n"), F.sum(r).alias("s"), F.count_if(r <= 2).alias("rej"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )


def merge_product_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two product states; products absent from ``update`` pass unchanged.

    A full outer join on the product key (NULL matching NULL) pairs each
    old row with at most one new row, so only products present in the new
    load change.
    """
    old = state.alias("o")
    new = update.alias("u")
    joined = old.join(new, F.col("o.asin").eqNullSafe(F.col("u.asin")), "full_outer")

    def add(c: str):
        return (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"u.{c}"), F.lit(0)))

    def s_sum():
        return F.when(F.col("o.s").isNull() & F.col("u.s").isNull(), F.lit(None)) \
            .otherwise(F.coalesce(F.col("o.s"), F.lit(0)) + F.coalesce(F.col("u.s"), F.lit(0)))

    return joined.select(
        F.coalesce(F.col("o.asin"), F.col("u.asin")).alias("asin"),
        add("n").cast("long").alias("n"), s_sum().cast("long").alias("s"),
        add("rej").cast("long").alias("rej"),
        F.least(F.col("o.first_review_date"), F.col("u.first_review_date")).alias("first_review_date"),
        F.greatest(F.col("o.last_review_date"), F.col("u.last_review_date")).alias("last_review_date"),
    )


def product_mart_from_state(state: DataFrame) -> DataFrame:
    """The published product mart from exact components; rounding happens here only."""
    n = F.col("n")
    return state.select(
        "asin",
        n.cast("long").alias("total_reviews"),
        round2(F.try_divide(F.col("s").cast("double"), n)).alias("avg_rating"),
        F.col("s").cast("long").alias("sum_rating"),
        round2(pct(F.col("rej"), n)).alias("rejection_rate_pct"),
        "first_review_date", "last_review_date",
    )


def merge_product_load(spark: SparkSession, table_path: str, new_silver: DataFrame,
                       load: str) -> DataFrame:
    """Merge a named load of Silver rows into the stored product table; return the product mart.

    The table keeps unrounded counts and sums, so after any number of loads
    the mart equals a full rebuild over all of them.  Only hash buckets with
    products of the load are rewritten; a load merged before changes nothing.
    """
    update = product_state(clean.conform_keys(new_silver))
    return product_mart_from_state(
        keyed_table.merge_load(update, table_path, ["asin"], load, merge_product_state))
