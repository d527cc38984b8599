"""Review analytics jobs over the raw dump's layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse import tables
from bookpulse.operators import analytics, timelines
from bookpulse.plans import feed, layers


def rating_distribution_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Per product: ratings of each star value, out-of-range ratings and unrated rows."""
    return analytics.rating_distribution_by_product(layers.keyed_silver(spark, base))


def monthly_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar month over all products: ratings, mean rating and rejection rate."""
    return analytics.monthly_rating_trend(layers.dated_silver(spark, base))


def top_products_per_month(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """For each month, the n products with the most ratings, ranked."""
    return analytics.top_products_per_month(layers.monthly_mart(spark, base), n)


def product_rolling_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per product and month: ratings and mean over the trailing three calendar months."""
    return analytics.product_rolling_rating(layers.dated_silver(spark, base))


def reviewer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Reviewers of each first-review month that are active again k months later."""
    return analytics.reviewer_cohort_retention(layers.dated_silver(spark, base))


def helpfulness_by_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per star value 1..5: reviews, voted reviews and mean helpful-vote share."""
    return analytics.helpfulness_by_rating(layers.silver(spark, base))


def verified_purchase_rating_gap(spark: SparkSession, base: str, min_reviews: int = 15) -> DataFrame:
    """Per product with enough ratings: verified against unverified mean rating."""
    return analytics.verified_purchase_rating_gap(layers.keyed_silver(spark, base), min_reviews)


def marketplace_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per market of the market table: country, ratings, mean rating, distinct reviewers."""
    return analytics.marketplace_kpis(layers.silver(spark, base), tables.marketplaces(spark, base))


def product_title_variants(spark: SparkSession, base: str) -> DataFrame:
    """Products listed under several titles, and how many stay distinct normalized."""
    return analytics.product_title_variants(layers.silver(spark, base))


def reviewer_repeat_product_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer and product pairs with two or more distinct review ids."""
    return analytics.reviewer_repeat_product_reviews(layers.silver(spark, base))


def review_length_by_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per star value 1..5: reviews, mean word count and longest body."""
    return analytics.review_length_by_rating(layers.silver(spark, base))


def new_products_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Products whose first dated review falls in each calendar month."""
    return analytics.new_products_per_month(layers.product_mart(spark, base))


def product_rating_bayesian_average(spark: SparkSession, base: str,
                                    prior_weight: float = 10.0) -> DataFrame:
    """Per rated product: its ratings pulled toward the overall mean by a prior weight."""
    return analytics.product_rating_bayesian_average(layers.keyed_silver(spark, base), prior_weight)


def rating_cube(spark: SparkSession, base: str) -> DataFrame:
    """Ratings by market, year and verified purchase, with all subtotals."""
    return analytics.rating_cube(layers.silver(spark, base))


def rejection_surges(spark: SparkSession, base: str, least: int = 10, times: int = 5) -> DataFrame:
    """Weeks in which a product drew far more rejections than usual, over both raw loads."""
    return timelines.rejection_surges(layers.both_loads(spark, base), least, times)


def rating_shown_before_review(spark: SparkSession, base: str) -> DataFrame:
    """Per feed review, the product's rating count and mean just before it."""
    return timelines.rating_shown_before(feed.latest_feed_reviews(spark, base), layers.silver(spark, base))


def product_review_bursts(spark: SparkSession, base: str, min_reviewers: int = 3) -> DataFrame:
    """Runs of a product's feed reviews in quick succession by several reviewers."""
    return timelines.review_bursts(feed.latest_feed_reviews(spark, base), min_reviewers)
