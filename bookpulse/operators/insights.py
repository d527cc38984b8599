"""Dashboard answers computed from the Gold marts.

Every widget of the review dashboard is a small query over a mart:
headline figures, rankings, one product's trend, repeatable samples and
reviewer distributions.  They read marts, never Silver, so each stays
proportional to the number of products or reviewers, not of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import round2
from bookpulse.operators.sampling import hash_sample, ranked_top

# Reviewer mart columns across its versions, in order of preference.
REVIEWER_COUNT_NAMES = ("total_reviews_written", "total_reviews", "total_reviews_by_reviewer")
REVIEWER_RATING_NAMES = ("avg_rating_given", "avg_rating")


def exact_mean_of_rounded(c: Column) -> Column:
    """Mean of two-decimal values, summed exactly as integer hundredths.

    The sum is exact, so the result does not depend on how rows were
    partitioned; it is the double nearest the true mean.
    """
    hundredths = F.round(c * F.lit(100)).cast("long")
    return F.try_divide(F.sum(hundredths).cast("double"),
                        F.count(hundredths).cast("double") * F.lit(100.0))


def min_review_filter(products: DataFrame, min_reviews: int = 15) -> DataFrame:
    """Products with at least ``min_reviews`` ratings."""
    return products.filter(F.col("total_reviews") >= F.lit(min_reviews))


def resolve_reviewer_columns(reviewers: DataFrame) -> DataFrame:
    """``reviewerID``, count and mean rating from whichever mart version is present."""
    cols = set(reviewers.columns)
    count_col = next((c for c in REVIEWER_COUNT_NAMES if c in cols), None)
    rating_col = next((c for c in REVIEWER_RATING_NAMES if c in cols), None)
    if count_col is None or rating_col is None:
        raise ValueError(f"no reviewer count or rating column among {sorted(cols)}")
    return reviewers.select(
        "reviewerID",
        F.col(count_col).alias(REVIEWER_COUNT_NAMES[0]),
        F.col(rating_col).alias(REVIEWER_RATING_NAMES[0]),
    )


def global_kpis(products: DataFrame, monthly: DataFrame, reviewers: DataFrame) -> DataFrame:
    """One row of headline figures over the three marts.

    ``rating`` is the unweighted mean of product means, as the dashboard
    shows it; empty marts give zeros.  Each mart is reduced to one row
    before the rows are put side by side.
    """
    p = products.agg(
        F.count("asin").alias("products"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(exact_mean_of_rounded(F.col("avg_rating")), F.lit(0.0)).alias("rating"),
    )
    m = monthly.agg(F.count("asin").alias("monthly"))
    r = reviewers.agg(F.count("reviewerID").alias("reviewers"))
    return p.crossJoin(m).crossJoin(r).select("products", "reviews", "rating", "monthly", "reviewers")


def monthly_rollup_top(monthly: DataFrame, n: int = 100) -> DataFrame:
    """Per product: ratings over all months and mean of monthly means; top n by ratings."""
    rolled = monthly.groupBy("asin").agg(
        F.sum("monthly_reviews").cast("long").alias("total_reviews"),
        round2(exact_mean_of_rounded(F.col("monthly_avg_rating"))).alias("general_avg"),
    )
    order = [F.col("total_reviews").desc(), F.col("asin").asc_nulls_last()]
    return ranked_top(rolled, order, n).select(
        F.col("rank").cast("int"), "asin", "total_reviews", "general_avg")


def reviewer_p99_trim(reviewers: DataFrame, q: float = 0.99, floor: int = 10) -> DataFrame:
    """Reviewers whose rating count is at most max(floor(q-quantile), ``floor``).

    The quantile is exact with linear interpolation.  Spark's
    ``percentile`` keeps one counter per distinct value, and review counts
    take few distinct values, so the aggregation stays small.  The cap is
    one row, joined to every reviewer.
    """
    c = F.col("total_reviews_written")
    cap = reviewers.agg(
        F.greatest(F.floor(F.percentile(c, F.lit(q))), F.lit(floor)).cast("long").alias("cap"))
    return (
        reviewers.crossJoin(F.broadcast(cap))
        .filter(c <= F.col("cap"))
        .select("reviewerID", "total_reviews_written", "avg_rating_given", "cap")
    )


def _equal_width_bins(df: DataFrame, x: Column, bins: int) -> DataFrame:
    """``bin`` of x over ``bins`` equal widths of its observed range, with lo and hi."""
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    with_x = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    lo, hi = F.col("lo"), F.col("hi")
    bin_expr = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)))
    return (
        with_x.crossJoin(F.broadcast(bounds))
        .withColumn("bin", bin_expr.cast("int"))
        .groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("reviewers"))
    )


def reviewer_volume_histogram(trimmed: DataFrame, bins: int = 30) -> DataFrame:
    """Reviewers per equal-width bin of their rating count (after the trim)."""
    h = _equal_width_bins(trimmed, F.col("total_reviews_written"), bins)
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    return h.select(
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
        "reviewers",
    )


def reviewer_rating_histogram(reviewers: DataFrame, bins: int = 20) -> DataFrame:
    """Reviewers per equal-width bin of their mean rating, in hundredths."""
    hundredths = F.round(F.col("avg_rating_given") * F.lit(100)).cast("long")
    h = _equal_width_bins(reviewers, hundredths, bins)
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    return h.select(
        "bin",
        ((F.col("lo") + F.col("bin") * width) / F.lit(100.0)).alias("bin_low"),
        ((F.col("lo") + (F.col("bin") + 1) * width) / F.lit(100.0)).alias("bin_high"),
        "reviewers",
    )


def top_rejected_products(products: DataFrame, min_reviews: int = 15, n: int = 20) -> DataFrame:
    """The n qualifying products with the highest rejection rate."""
    order = [F.col("rejection_rate_pct").desc_nulls_last(), F.col("asin").asc_nulls_last()]
    return ranked_top(min_review_filter(products, min_reviews), order, n).select(
        F.col("rank").cast("int"), "asin", "total_reviews", "avg_rating", "rejection_rate_pct")


def top_reviewed_products(products: DataFrame, n: int = 30) -> DataFrame:
    """The n products with the most ratings."""
    order = [F.col("total_reviews").desc(), F.col("asin").asc_nulls_last()]
    return ranked_top(products, order, n).select(
        F.col("rank").cast("int"), "asin", "total_reviews")


def product_monthly_trend(monthly: DataFrame, asin: str | None) -> DataFrame:
    """One product's months in calendar order with a ``YYYY-MM`` label."""
    if asin is None:
        return monthly.limit(0).select(
            F.lit(None).cast("string").alias("periodo"), "monthly_reviews", "monthly_avg_rating")
    return (
        monthly.filter(F.col("asin") == F.lit(asin))
        .orderBy("review_year", "review_month")
        .select(
            F.format_string("%d-%02d", "review_year", "review_month").alias("periodo"),
            "monthly_reviews", "monthly_avg_rating",
        )
    )


def product_sample(products: DataFrame, n: int = 1000, min_reviews: int = 15,
                   seed: int = 42, filter_first: bool = False) -> DataFrame:
    """A repeatable sample of n products, then the minimum-ratings filter.

    As on the dashboard, the sample is drawn from the whole mart before
    filtering, so fewer than n rows may remain; ``filter_first`` filters
    before drawing instead.
    """
    source = min_review_filter(products, min_reviews) if filter_first else products
    drawn = hash_sample(source, ["asin"], n, seed)
    return min_review_filter(drawn, min_reviews).select(
        "asin", "total_reviews", "avg_rating", "rejection_rate_pct")


def reviewer_sample(reviewers: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) reviewers with count and mean rating."""
    return hash_sample(resolve_reviewer_columns(reviewers), ["reviewerID"], n, seed)


def table_preview(df: DataFrame, n: int = 100, order_by: str | None = None) -> DataFrame:
    """The first n rows by ``order_by`` ascending (NULL last), all columns."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
