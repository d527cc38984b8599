"""Approximate distinct counts and quantiles, and heavy-hitter products.

Distinct reviewers per calendar month use theta sketches: the number of
months is bounded by the calendar, so each map task holds at most one sketch
per month.  Stored per market and month, they answer any choice of both.

Distinct reviewers per product are counted exactly instead.  Spark's
HyperLogLog++ has no sparse form, so a 1% error costs a dense register
array of several kilobytes per product in every map task's partial
aggregate; with many products per task that ships far more than the
(product, reviewer) pairs themselves.  The exact count is a two-level
aggregation (pairs de-duplicated before and after the shuffle, then
counted per product) whose shuffle is bounded by the distinct pairs, and
an exact count meets any error bound.  Heavy hitters are counted exactly
for the same reason: the per-product count folds to one row per product
per task before the shuffle.

Quantiles use Spark's mergeable quantile summary with a rank error of
1/``accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_reviewers_per_product(silver: DataFrame) -> DataFrame:
    """Per product: distinct non-null reviewers (exact, within any stated error).

    ``count_distinct`` plans as the two-level aggregation described above:
    (product, reviewer) pairs are de-duplicated on both sides of a shuffle,
    then counted per product.
    """
    return silver.groupBy("asin").agg(F.count_distinct("customer_id").alias("reviewers_est"))


def approx_monthly_distinct_reviewers(dated: DataFrame, log_entries: int = 16) -> DataFrame:
    """Per calendar month: estimated distinct non-null reviewers, rated or not.

    Theta sketches count exactly up to 2^``log_entries`` reviewers a month and
    stay within about one percent beyond.
    """
    return dated.groupBy("review_year", "review_month").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).cast("long").alias("reviewers_est"))


def approx_reviewer_volume_quantiles(reviewers: DataFrame,
                                     qs: Sequence[float] = (0.5, 0.9, 0.99),
                                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ratings per reviewer, one row per q; rank error 1/``accuracy``.

    An empty mart gives one row per q with a NULL value.
    """
    summary = reviewers.agg(
        F.percentile_approx("total_reviews_written", list(qs), accuracy).alias("values"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    empty = F.array_repeat(F.lit(None).cast("bigint"), len(qs))
    values = F.coalesce(F.col("values").cast("array<bigint>"), empty)
    return summary.select(
        F.explode(F.arrays_zip(q_array.alias("q"), values.alias("value"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.value").cast("long").alias("value"))


def heavy_hitter_products(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all non-null ratings, with their counts."""
    counts = silver.groupBy("asin").agg(F.count("star_rating").alias("count_est"))
    total = silver.agg(F.count("star_rating").alias("n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("count_est") >= F.lit(share) * F.col("n"))
        .select("asin", "count_est")
    )


#: Sketches of this size estimate within 0.6% (one standard deviation).
REACH_SKETCH_BITS = 15
ALL_MARKETS = "all"


def reviewer_sketches(dated: DataFrame) -> DataFrame:
    """Per market and month, a mergeable sketch of who reviewed; takes Silver rows with a review period."""
    return dated.groupBy("marketplace", "review_year", "review_month").agg(
        F.theta_sketch_agg("customer_id", REACH_SKETCH_BITS).alias("reviewers"))


def reviewer_reach(questions: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimated number of different reviewers for each market and range of months asked about.

    ``questions`` has ``marketplace`` (``all`` for every market), ``from_month``
    and ``to_month`` (yyyy-MM, both included); ``sketches`` comes from
    ``reviewer_sketches``.  Reviewers of several months or markets count once.
    """
    asked = questions.select("marketplace", "from_month", "to_month").distinct()
    months = asked.withColumn("month", F.explode(F.sequence(
        F.to_date("from_month", "yyyy-MM"), F.to_date("to_month", "yyyy-MM"), F.expr("INTERVAL 1 MONTH"))))
    stored = sketches.select(
        F.col("marketplace").alias("market"), F.make_date("review_year", "review_month", F.lit(1)).alias("month"),
        "reviewers")
    found = months.join(stored, "month").filter(
        (F.col("marketplace") == ALL_MARKETS) | (F.col("marketplace") == F.col("market")))
    estimates = found.groupBy("marketplace", "from_month", "to_month").agg(
        F.theta_sketch_estimate(F.theta_union_agg("reviewers", REACH_SKETCH_BITS)).alias("reviewers_est"))
    return asked.join(estimates, ["marketplace", "from_month", "to_month"], "left").fillna(0, ["reviewers_est"])
