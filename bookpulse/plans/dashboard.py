"""Dashboard answers over the marts of the raw dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse import tables
from bookpulse.operators import insights
from bookpulse.plans import gold, layers
from bookpulse.session import run_dir
from bookpulse.sources import parquet, views


def global_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures over the three marts: products, reviews, rating, monthly rows, reviewers."""
    return insights.global_kpis(layers.product_mart(spark, base), layers.monthly_mart(spark, base),
                                layers.reviewer_mart(spark, base))


def monthly_rollup_top(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Monthly mart rolled up per product; the n products with the most ratings."""
    return insights.monthly_rollup_top(layers.monthly_mart(spark, base), n)


def reviewer_p99_trim(spark: SparkSession, base: str) -> DataFrame:
    """Reviewers whose rating count is within the 99th-percentile cap (at least 10)."""
    return insights.reviewer_p99_trim(layers.materialized(layers.reviewer_mart(spark, base)))


def reviewer_volume_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Trimmed reviewers per equal-width bin of their rating count."""
    reviewers = layers.materialized(layers.reviewer_mart(spark, base))
    trimmed = insights.reviewer_p99_trim(reviewers)
    return insights.reviewer_volume_histogram(trimmed, bins)


def reviewer_rating_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Reviewers per equal-width bin of their mean given rating."""
    return insights.reviewer_rating_histogram(
        layers.materialized(layers.reviewer_mart(spark, base)), bins)


def min_review_filter(spark: SparkSession, base: str, min_reviews: int = 15) -> DataFrame:
    """Product mart rows with at least ``min_reviews`` ratings."""
    return insights.min_review_filter(layers.product_mart(spark, base), min_reviews)


def top_rejected_products(spark: SparkSession, base: str, min_reviews: int = 15,
                          n: int = 20) -> DataFrame:
    """The n products with at least ``min_reviews`` ratings rejected most often."""
    return insights.top_rejected_products(layers.product_mart(spark, base), min_reviews, n)


def top_reviewed_products(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """The n products with the most ratings."""
    return insights.top_reviewed_products(layers.product_mart(spark, base), n)


def busiest_product(spark: SparkSession, base: str) -> str | None:
    """The product id with the most raw review rows (ties: smallest id)."""
    top = (
        tables.raw_reviews(spark, base).filter(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("product_id")).limit(1).collect()
    )
    return top[0]["product_id"] if top else None


def product_monthly_trend(spark: SparkSession, base: str, asin: str | None = None) -> DataFrame:
    """One product's monthly series; by default the busiest product's."""
    if asin is None:
        asin = busiest_product(spark, base)
    return insights.product_monthly_trend(layers.monthly_mart(spark, base), asin)


def product_sample(spark: SparkSession, base: str, n: int = 1000, min_reviews: int = 15,
                   seed: int = 42) -> DataFrame:
    """A repeatable sample of n products, then the minimum-ratings filter."""
    return insights.product_sample(layers.materialized(layers.product_mart(spark, base)),
                                   n, min_reviews, seed)


def reviewer_sample(spark: SparkSession, base: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, reviewers) reviewers with count and mean rating."""
    return insights.reviewer_sample(layers.materialized(layers.reviewer_mart(spark, base)), n, seed)


def table_preview(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first n product mart rows in product order (NULL last)."""
    return insights.table_preview(layers.product_mart(spark, base), n, "asin")


def dashboard_for_choices(spark: SparkSession, gold_base: str, min_reviews: int = 15, n: int = 20,
                          asin: str | None = None) -> DataFrame:
    """A user's own choices answered from the marts stored in ``gold_base``.

    Section ``rejected`` lists the n products with at least ``min_reviews``
    ratings that are rejected most often, section ``trend`` the months of
    the product ``asin``.  Only the stored marts are read.
    """
    products = views.read_mart(spark, gold_base, "product_metrics")
    monthly = views.read_mart(spark, gold_base, "monthly_product_metrics")
    rejected = insights.top_rejected_products(products, min_reviews, n).select(
        F.lit("rejected").alias("section"), F.col("rank").alias("position"),
        F.col("asin").alias("label"), F.col("total_reviews").alias("reviews"), "avg_rating",
        "rejection_rate_pct")
    # The window orders no more than the months of one product.
    trend = monthly.filter(F.col("asin") == F.lit(asin)).select(
        F.lit("trend").alias("section"),
        F.row_number().over(Window.orderBy("review_year", "review_month")).alias("position"),
        F.format_string("%04d-%02d", "review_year", "review_month").alias("label"),
        F.col("monthly_reviews").alias("reviews"), F.col("monthly_avg_rating").alias("avg_rating"),
        F.lit(None).cast("double").alias("rejection_rate_pct"))
    return rejected.unionByName(trend)


def dashboard_answers(spark: SparkSession, gold_base: str, asins: list[str] | None = None,
                      seed: int = 42) -> dict[str, DataFrame]:
    """Every dashboard widget answered from written marts, by widget name."""
    v = views.gold_views(spark, gold_base)
    products, monthly, reviewers = v["v_products"], v["v_monthly"], v["v_reviewers"]
    answers = {
        "headline": insights.global_kpis(products, monthly, reviewers),
        "top_rejected": insights.top_rejected_products(products),
        "product_sample": insights.product_sample(products, seed=seed),
        "most_reviewed": insights.top_reviewed_products(products),
        "reviewer_volume": insights.reviewer_volume_histogram(
            insights.reviewer_p99_trim(reviewers)),
        "reviewer_rating": insights.reviewer_rating_histogram(reviewers),
        "preview": insights.table_preview(products, 100, "asin"),
    }
    for asin in asins or []:
        answers[f"trend_{asin}"] = insights.product_monthly_trend(monthly, asin)
    return answers


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the marts, answer every widget, and report each answer's rows.

    Each widget's answer is written as its own small Parquet table under
    the refresh folder so a dashboard can serve it without touching Spark;
    the returned rows list widget, rows written and the folder.  The
    trend widget covers the products of the most-reviewed list.
    """
    silver_path = run_dir(spark, "silver")
    gold_base = run_dir(spark, "gold")
    answers_base = run_dir(spark, "dashboard")
    parquet.parquet_overwrite(layers.silver(spark, base), silver_path)
    gold.write_gold(spark, silver_path, gold_base)
    v = views.gold_views(spark, gold_base)
    most = insights.top_reviewed_products(v["v_products"])
    trends = (
        v["v_monthly"].join(F.broadcast(most.select("asin")), "asin", "left_semi")
        .select("asin", F.format_string("%d-%02d", "review_year", "review_month").alias("periodo"),
                "monthly_reviews", "monthly_avg_rating")
    )
    answers = dashboard_answers(spark, gold_base, seed=42)
    answers["trends"] = trends
    parts = []
    for name, df in answers.items():
        path = f"{answers_base}/{name}"
        parquet.parquet_overwrite(df, path)
        parts.append(parquet.parquet_scan(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("widget"), "rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
