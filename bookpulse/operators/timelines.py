"""Reviews of a product in time: ratings shown before a review, bursts and surges.

A product can hold a third of all reviews, so its reviews never meet in one
task.  They are first folded by day, hour or week.  Windows then run over these
periods, whose number the calendar limits, or within a single day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions import round2

DAY, HOUR = 86_400, 3_600


def rating_shown_before(feed_reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Each feed review with the count and mean of its product's earlier ratings.

    Earlier are feed reviews of a smaller second and Silver rows of an earlier
    UTC date.  Takes feed reviews with ``asin``, ``reviewerID``,
    ``unixReviewTime`` and ``star_rating``; unrated ones are left out.
    """
    feed = feed_reviews.filter("star_rating IS NOT NULL").select(
        "asin", "reviewerID", "unixReviewTime", "star_rating", F.floor(F.col("unixReviewTime") / DAY).alias("day"))
    dated = silver.filter("star_rating IS NOT NULL AND review_date IS NOT NULL").select(
        F.col("product_id").alias("asin"), F.unix_date("review_date").cast("long").alias("day"),
        F.col("star_rating").cast("double").alias("star_rating"))
    days = feed.select("asin", "day", "star_rating").unionByName(dated).groupBy("asin", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("total"))
    past = Window.partitionBy("asin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("asin", "day", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("days_n"),
                         F.coalesce(F.sum("total").over(past), F.lit(0.0)).alias("days_total"))
    same_day = (Window.partitionBy("asin", "day").orderBy("unixReviewTime")
                .rangeBetween(Window.unboundedPreceding, -1))
    n = F.col("days_n") + F.count(F.lit(1)).over(same_day)
    total = F.col("days_total") + F.coalesce(F.sum("star_rating").over(same_day), F.lit(0.0))
    return feed.join(before, ["asin", "day"]).select(
        "asin", "reviewerID", "unixReviewTime", "star_rating", n.alias("earlier_ratings"),
        round2(F.try_divide(total, n)).alias("avg_before"))


def review_bursts(feed_reviews: DataFrame, min_reviewers: int = 3) -> DataFrame:
    """Runs of a product's reviews, each at most an hour after the one before, by several reviewers.

    Reviews of one clock hour always belong to the same run, so runs are put
    together from hours.  Takes the columns of ``rating_shown_before``.
    """
    hourly = feed_reviews.withColumn("hour", F.floor(F.col("unixReviewTime") / HOUR))
    hours = hourly.groupBy("asin", "hour").agg(
        F.min("unixReviewTime").alias("first"), F.max("unixReviewTime").alias("last"),
        F.count(F.lit(1)).alias("n"), F.count("star_rating").alias("rated"), F.sum("star_rating").alias("total"))
    order = Window.partitionBy("asin").orderBy("hour")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > HOUR, F.lit(True))
    runs = hours.withColumn("opens", F.when(apart, F.col("first"))).withColumn(
        "start", F.last("opens", ignorenulls=True).over(order))
    sums = runs.groupBy("asin", "start").agg(
        F.max("last").alias("end"), F.sum("n").alias("reviews"),
        round2(F.try_divide(F.sum("total"), F.sum("rated"))).alias("avg_rating"))
    reviewers = (hourly.select("asin", "hour", "reviewerID").distinct()
                 .join(runs.select("asin", "hour", "start"), ["asin", "hour"])
                 .groupBy("asin", "start").agg(F.count_distinct("reviewerID").alias("reviewers")))
    return sums.join(reviewers.filter(F.col("reviewers") >= min_reviewers), ["asin", "start"]).select(
        "asin", F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("end").alias("ended_at"),
        "reviews", "reviewers", "avg_rating")


def rejection_surges(silver: DataFrame, least: int = 10, times: int = 5) -> DataFrame:
    """Weeks in which a product drew ``least`` rejections or more, at least ``times`` its usual number.

    Usual is the weekly mean of the 52 weeks before; reviews that occur on
    several rows count once a week.  Takes Silver rows.
    """
    rejected = silver.filter("star_rating <= 2 AND product_id IS NOT NULL AND review_date IS NOT NULL")
    weeks = rejected.groupBy("product_id", F.trunc("review_date", "week").alias("week_start")).agg(
        F.count_distinct("review_id").alias("rejections"), F.count_distinct("customer_id").alias("reviewers"))
    year = Window.partitionBy("product_id").orderBy(F.unix_date("week_start")).rangeBetween(-52 * 7, -7)
    before = F.coalesce(F.sum("rejections").over(year), F.lit(0))
    return weeks.withColumn("before", before).filter(
        (F.col("rejections") >= least) & (F.col("rejections") * 52 >= F.col("before") * times)).select(
        "product_id", "week_start", "rejections", "reviewers", (F.col("before") / 52).alias("usual_per_week"))
