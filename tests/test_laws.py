"""Laws the jobs promise, checked on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from bookpulse.operators import clean, insights, marts
from bookpulse.plans import analytics, dashboard, feed, gold, layers, quality
from bookpulse.sources import parquet


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_monthly_counts_sum_to_dated_ratings(spark, sf001):
    keyed = layers.keyed_silver(spark, sf001)
    undated = keyed.filter(F.col("review_date").isNull()).groupBy("asin").agg(
        F.count("star_rating").alias("u"))
    monthly = layers.monthly_mart(spark, sf001).groupBy("asin").agg(
        F.sum("monthly_reviews").alias("m"))
    products = layers.product_mart(spark, sf001)
    joined = (products.join(monthly, products["asin"].eqNullSafe(monthly["asin"]), "left")
              .join(undated, products["asin"].eqNullSafe(undated["asin"]), "left"))
    bad = joined.filter(F.coalesce("m", F.lit(0)) != F.col("total_reviews") - F.coalesce("u", F.lit(0)))
    assert bad.count() == 0


def test_samples_keep_their_laws(spark, sf001):
    products = layers.product_mart(spark, sf001)
    a = insights.product_sample(products, n=50, min_reviews=15, seed=9)
    b = insights.product_sample(products.repartition(7), n=50, min_reviews=15, seed=9)
    assert _rows(a) == _rows(b)
    rows = a.collect()
    assert len(rows) <= 50 and len({r["asin"] for r in rows}) == len(rows)
    assert all(r["total_reviews"] >= 15 for r in rows)
    reviewers = layers.reviewer_mart(spark, sf001)
    total = reviewers.count()
    assert insights.reviewer_sample(reviewers, n=100, seed=1).count() == min(100, total)
    assert insights.reviewer_sample(reviewers, n=10 ** 6, seed=1).count() == total


def test_histogram_counts_cover_rows(spark, sf001):
    trimmed = dashboard.reviewer_p99_trim(spark, sf001)
    vol = dashboard.reviewer_volume_histogram(spark, sf001)
    assert vol.agg(F.sum("reviewers")).first()[0] == trimmed.count()
    rated = layers.reviewer_mart(spark, sf001).filter(F.col("avg_rating_given").isNotNull()).count()
    assert dashboard.reviewer_rating_histogram(spark, sf001).agg(F.sum("reviewers")).first()[0] == rated


def test_distribution_and_market_split_cover_silver(spark, sf001):
    silver_rows = layers.silver(spark, sf001).count()
    dist = analytics.rating_distribution_by_product(spark, sf001)
    total = dist.agg(sum(F.sum(c) for c in dist.columns if c != "asin")).first()[0]
    assert total == silver_rows
    invalid = quality.invalid_marketplace_rows(spark, sf001).agg(F.sum("rows")).first()[0]
    codes = [r["code"] for r in analytics.marketplace_kpis(spark, sf001).collect()]
    matched = layers.silver(spark, sf001).filter(F.col("marketplace").isin(codes)).count()
    assert invalid + matched == silver_rows


def test_new_products_cover_dated_products(spark, sf001):
    products = layers.product_mart(spark, sf001)
    dated = products.filter(F.col("asin").isNotNull() & F.col("first_review_date").isNotNull()).count()
    assert analytics.new_products_per_month(spark, sf001).agg(F.sum("new_products")).first()[0] == dated


def test_three_loads_equal_a_rebuild(spark, sf001, tmp_path):
    silver = layers.silver(spark, sf001)
    part = F.pmod(F.xxhash64("review_id"), F.lit(3))
    for i in range(3):
        merged = gold.merge_product_load(spark, str(tmp_path), silver.filter(part == i), f"load {i}")
    assert _rows(merged) == _rows(marts.product_metrics(clean.conform_keys(silver)))
    again = gold.merge_product_load(spark, str(tmp_path), silver.filter(part == 1), "load 1")
    assert _rows(again) == _rows(merged)


def test_batch_ranges_outside_the_feed_are_empty(spark, sf001):
    assert feed.batch_range_scan(spark, sf001, 5, 89).count() == 0
    assert feed.batch_range_scan(spark, sf001, 3, 1).count() == 0


def test_gold_views_are_registered(spark, sf001):
    gold.gold_views(spark, sf001)
    for name in ("v_products", "v_monthly", "v_reviewers"):
        assert spark.table(name).count() > 0
    assert spark.table("v_monthly").columns == [
        "asin", "review_year", "review_month", "monthly_reviews", "monthly_avg_rating"]


def test_table_row_counts_has_six_tables(spark, sf001):
    names = [r["table_name"] for r in quality.table_row_counts(spark, sf001).collect()]
    assert names == ["raw_reviews", "feed_lines", "silver_reviews", "product_metrics",
                     "monthly_product_metrics", "reviewer_metrics"]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from bookpulse import cli
    assert "gold_refresh" in cli.jobs() and "busiest_product" not in cli.jobs()
    out = str(tmp_path / "top")
    assert cli.main(["top_rejected_products", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == dashboard.top_rejected_products(spark, sf001).count()


def test_command_line_answers_choices_from_stored_marts(spark, sf001, tmp_path):
    from bookpulse import cli
    marts_dir, out = str(tmp_path / "gold"), str(tmp_path / "answers")
    assert cli.main(["gold_refresh", "--tables", sf001, "--set", f"gold_base={marts_dir}"]) == 0
    asin = dashboard.top_reviewed_products(spark, sf001, 2).collect()[1]["asin"]
    assert cli.main(["dashboard_for_choices", "--tables", marts_dir, "--out", out, "--set", "n=5",
                     "--set", "min_reviews=3", "--set", f"asin={asin}"]) == 0
    got = spark.read.parquet(out)
    rejected = [r["label"] for r in got.filter("section = 'rejected'").orderBy("position").collect()]
    assert rejected == [r["asin"] for r in dashboard.top_rejected_products(spark, sf001, 3, 5).collect()]
    trend = [r["reviews"] for r in got.filter("section = 'trend'").orderBy("position").collect()]
    assert trend == [r["monthly_reviews"]
                     for r in dashboard.product_monthly_trend(spark, sf001, asin).collect()]
