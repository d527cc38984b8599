"""Gold marts: per product, per product and month, per reviewer.

Each mart is one ``groupBy().agg()``.  Spark runs it as a partial
aggregation before the shuffle and a final one after, so a product that
holds a large share of all reviews is folded into one row per map task
before it reaches the exchange.  Counts are of ratings, not of rows: a
group whose rows all lack a rating has count 0 and NULL mean, sum and
rate, while its dates still count.  Grouping keys are exact strings and
NULL keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import pct, round2


def _rating() -> Column:
    return F.col("star_rating")


def _rejections(max_rating: int = 2) -> Column:
    return F.count_if(_rating() <= F.lit(max_rating))


def product_metrics(reviews: DataFrame) -> DataFrame:
    """Per ``asin``: rating count, mean, sum, rejection rate, first and last date."""
    return reviews.groupBy("asin").agg(
        F.count(_rating()).alias("total_reviews"),
        round2(F.avg(_rating())).alias("avg_rating"),
        F.sum(_rating()).alias("sum_rating"),
        round2(pct(_rejections(), F.count(_rating()))).alias("rejection_rate_pct"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )


def rejection_rate(reviews: DataFrame, by: str = "asin", max_rating: int = 2) -> DataFrame:
    """Per key: percentage of ratings at or below ``max_rating``, two decimals."""
    return reviews.groupBy(by).agg(
        round2(pct(_rejections(max_rating), F.count(_rating()))).alias("rejection_rate_pct"))


def monthly_product_metrics(dated: DataFrame) -> DataFrame:
    """Per ``asin``, year and month of dated rows: rating count and mean."""
    return dated.groupBy("asin", "review_year", "review_month").agg(
        F.count(_rating()).alias("monthly_reviews"),
        round2(F.avg(_rating())).alias("monthly_avg_rating"),
    )


def reviewer_metrics(reviews: DataFrame) -> DataFrame:
    """Per ``reviewerID``: rating count (under both names), mean, active dates."""
    return (
        reviews.groupBy("reviewerID").agg(
            F.count(_rating()).alias("total_reviews_written"),
            round2(F.avg(_rating())).alias("avg_rating_given"),
            F.min("review_date").alias("first_active_date"),
            F.max("review_date").alias("last_active_date"),
        )
        .select("reviewerID", "total_reviews_written",
                F.col("total_reviews_written").alias("total_reviews_by_reviewer"),
                "avg_rating_given", "first_active_date", "last_active_date")
    )


def product_title_summary(silver: DataFrame, title_chars: int = 40) -> DataFrame:
    """First-version product table: short title, rating count and two means.

    Per non-null ``product_id``: the smallest title in code-point order cut
    to ``title_chars`` characters, the rating count, the mean rating and the
    mean helpful votes, both rounded to two decimals.
    """
    return (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(
            F.min("product_title").alias("product_title"),
            F.count(_rating()).alias("total_reviews"),
            round2(F.avg(_rating())).alias("avg_rating"),
            round2(F.avg("helpful_votes")).alias("avg_helpful_votes"),
        )
        .withColumn("product_title", F.substring("product_title", 1, title_chars))
    )


def feed_product_metrics(records: DataFrame) -> DataFrame:
    """Product mart of feed records: ``asin`` key, double ``star_rating``.

    Same rules as ``product_metrics``; the sum stays a double because feed
    ratings are doubles.  ``review_date`` must already be a DATE.
    """
    return records.groupBy("asin").agg(
        F.count(_rating()).alias("total_reviews"),
        round2(F.avg(_rating())).alias("avg_rating"),
        F.sum(_rating()).alias("sum_rating"),
        round2(pct(_rejections(), F.count(_rating()))).alias("rejection_rate_pct"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
