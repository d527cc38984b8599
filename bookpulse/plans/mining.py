"""Sketch, graph, text and learning jobs over the raw dump's layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse import tables
from bookpulse.operators import graph, learn, recommend, sketches, text
from bookpulse.plans import layers
from bookpulse.session import run_dir
from bookpulse.sources import parquet


def approx_distinct_reviewers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Per product: distinct reviewers (counted exactly)."""
    return sketches.approx_distinct_reviewers_per_product(layers.keyed_silver(spark, base))


def approx_monthly_distinct_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar month: estimated distinct active reviewers (theta sketch)."""
    return sketches.approx_monthly_distinct_reviewers(layers.dated_silver(spark, base))


def approx_reviewer_volume_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of ratings per reviewer (quantile sketch)."""
    return sketches.approx_reviewer_volume_quantiles(layers.reviewer_mart(spark, base))


def approx_heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    """Products holding at least 1% of all ratings, with their counts."""
    return sketches.heavy_hitter_products(layers.keyed_silver(spark, base))


def reviewer_product_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected reviewer-product clusters, one row per node."""
    return graph.connected_components(graph.review_edges(layers.silver(spark, base)))


def reviewer_trust_scores(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer trust and trust-weighted product ratings, one row per node."""
    return graph.trust_scores(layers.silver(spark, base))


def review_text_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of reviews whose bodies are near copies, with their Jaccard similarity."""
    return text.near_duplicate_pairs(layers.silver(spark, base))


def review_topic_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each review's topic and weight, with the topic's leading words; NULL for reviews without words."""
    assigned, words = learn.topic_clusters(layers.silver(spark, base))
    return assigned.join(F.broadcast(words), "topic", "left").select(
        "review_id", "topic", "topic_weight", F.col("words").alias("topic_words"))


def rejection_text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train on rows outside the held-out set, save the model, score held-out rows."""
    rows = learn.rejection_training_rows(layers.silver(spark, base))
    train = rows.filter(~learn.held_out(F.col("review_id")))
    test = rows.filter(learn.held_out(F.col("review_id")))
    model = learn.fit_rejection_classifier(train)
    model.write().overwrite().save(run_dir(spark, "rejection-model"))
    return learn.score_rejections(model, test)


def helpful_votes_predictor(spark: SparkSession, base: str) -> DataFrame:
    """Train on rows outside the held-out set, save the model, predict held-out rows."""
    rows = learn.helpful_votes_rows(layers.silver(spark, base))
    train = rows.filter(~learn.held_out(F.col("review_id")))
    test = rows.filter(learn.held_out(F.col("review_id")))
    model = learn.fit_helpful_votes(train)
    model.write().overwrite().save(run_dir(spark, "helpful-votes-model"))
    return learn.score_helpful_votes(model, test)


def rejection_reason_words(spark: SparkSession, base: str, min_ratings: int = 15, n: int = 10) -> DataFrame:
    """Per product, the words that set its rejections apart from its other reviews."""
    return text.rejection_words(layers.silver(spark, base), min_ratings, n)


def book_recommendations(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Ten books for every reviewer of the latest load, learned without each one's last book.

    The last book of reviewers with five or more is held out, to measure the
    recommendations with.  The model is saved at ``model_path``.
    """
    reviews = layers.silver(spark, base, "latest_reviews").select(
        "customer_id", "product_id", "star_rating", "review_date").dropna(
        subset=["customer_id", "product_id", "review_date"])
    training = reviews.join(recommend.last_products(reviews), ["customer_id", "product_id"], "left_anti")
    return recommend.recommend(training, model_path or run_dir(spark, "recommender"))


def store_reviewer_sketches(spark: SparkSession, base: str, summary: str) -> None:
    """Write the small table that ``reviewer_reach`` answers from, one sketch per market and month."""
    parquet.parquet_overwrite(sketches.reviewer_sketches(layers.dated_silver(spark, base)), summary)


def reviewer_reach_for_choices(spark: SparkSession, base: str) -> DataFrame:
    """Different reviewers of every market, and of all, in each year from 2000 to 2023 and in all of them."""
    summary = run_dir(spark, "reviewer-sketches")
    store_reviewer_sketches(spark, base, summary)
    markets = tables.marketplaces(spark, base).select(F.col("code").alias("marketplace")).unionByName(
        spark.createDataFrame([(sketches.ALL_MARKETS,)], "marketplace string"))
    periods = [(f"{first}-01", f"{last}-12") for first, last in [*((y, y) for y in range(2000, 2024)), (2000, 2023)]]
    questions = markets.withColumn("period", F.explode(F.array(*[
        F.struct(F.lit(a).alias("from_month"), F.lit(b).alias("to_month")) for a, b in periods])))
    return sketches.reviewer_reach(questions.select("marketplace", "period.*"), parquet.parquet_scan(spark, summary))
