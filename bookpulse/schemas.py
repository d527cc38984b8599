"""Schemas of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the raw review dump (header of the tab-separated file).
BRONZE_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes",
    "total_votes", "vine", "verified_purchase", "review_headline",
    "review_body", "review_date",
]

COUNT_COLUMNS = ["star_rating", "helpful_votes", "total_votes"]

BRONZE = T.StructType([T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS])


def _silver_type(name: str) -> T.DataType:
    if name in COUNT_COLUMNS:
        return T.IntegerType()
    if name == "review_date":
        return T.DateType()
    return T.StringType()


SILVER = T.StructType(
    [T.StructField(c, _silver_type(c)) for c in BRONZE_COLUMNS]
    + [T.StructField("ingestion_timestamp", T.TimestampType())]
)

PRODUCT_METRICS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("sum_rating", T.LongType()),
    T.StructField("rejection_rate_pct", T.DoubleType()),
    T.StructField("first_review_date", T.DateType()),
    T.StructField("last_review_date", T.DateType()),
])

MONTHLY_PRODUCT_METRICS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("review_year", T.IntegerType()),
    T.StructField("review_month", T.IntegerType()),
    T.StructField("monthly_reviews", T.LongType()),
    T.StructField("monthly_avg_rating", T.DoubleType()),
])

REVIEWER_METRICS = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("total_reviews_written", T.LongType()),
    T.StructField("total_reviews_by_reviewer", T.LongType()),
    T.StructField("avg_rating_given", T.DoubleType()),
    T.StructField("first_active_date", T.DateType()),
    T.StructField("last_active_date", T.DateType()),
])

MART_SCHEMAS = {
    "product_metrics": PRODUCT_METRICS,
    "monthly_product_metrics": MONTHLY_PRODUCT_METRICS,
    "reviewer_metrics": REVIEWER_METRICS,
}

MART_KEYS = {
    "product_metrics": ["asin"],
    "monthly_product_metrics": ["asin", "review_year", "review_month"],
    "reviewer_metrics": ["reviewerID"],
}

# Declared schema of one JSON-lines feed record.
FEED_RECORD = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("star_rating", T.DoubleType()),
    T.StructField("votes", T.ArrayType(T.IntegerType())),
    T.StructField("vote", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("style", T.MapType(T.StringType(), T.StringType())),
    T.StructField("image", T.ArrayType(T.StringType())),
    T.StructField("vine", T.StringType()),
])

FEED_RECORD_COLUMNS = [f.name for f in FEED_RECORD.fields]
