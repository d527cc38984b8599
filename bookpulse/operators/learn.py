"""Models over review text: rejection classifier, helpful-votes regressor,
topic clusters.

All three are Spark ML pipelines, so featurization and training run as
distributed jobs: words are hashed into a fixed-width vector (no
vocabulary to collect), and the estimators aggregate gradients or sufficient statistics across
partitions.  Held-out rows are chosen by a rule on the review id, so the
split is the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.session import run_dir
from bookpulse.sources.parquet import parquet_overwrite, parquet_scan

HELD_OUT_RULE = r"[0-6]\z"


def held_out(review_id: Column) -> Column:
    """Rows kept for scoring only: review ids ending in a character 0 to 6."""
    return F.coalesce(review_id.rlike(HELD_OUT_RULE), F.lit(False))


def review_text(headline: Column, body: Column) -> Column:
    """Headline and body joined into one text (a missing part counts as empty)."""
    return F.concat_ws(" ", F.coalesce(headline, F.lit("")), F.coalesce(body, F.lit("")))


def _written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a Parquet table of this run, of which later steps read only the columns they use."""
    path = run_dir(rows.sparkSession, name)
    parquet_overwrite(rows, path)
    return parquet_scan(rows.sparkSession, path)


def _text_stages(input_col: str, features: str, num_features: int) -> list:
    """Lower-case word tokens hashed into ``num_features`` term counts.

    Hashing needs no vocabulary pass over the data, and the regularized
    linear models downstream weigh terms themselves, so no IDF pass is run.
    """
    return [
        RegexTokenizer(inputCol=input_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+",
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol=features, numFeatures=num_features),
    ]


def _fit_on_vectors(featurizer: PipelineModel, regression: Estimator, train: DataFrame, label: Column,
                    name: str) -> PipelineModel:
    """``featurizer`` followed by ``regression``, fitted to ``label``.

    A regression reads its rows several times, so their vectors are written
    once and the texts are split into words only for that.  The vectors go
    without the assembler's description of every single column, which each
    task of each training step would have to load.
    """
    vectors = featurizer.transform(train).select(
        F.col("features").alias("features", metadata={}), label.alias("label"))
    return PipelineModel(stages=[*featurizer.stages, regression.fit(_written_once(vectors, name))])


def rejection_training_rows(silver: DataFrame) -> DataFrame:
    """Rated rows with a body, labelled ``rejected`` = rating <= 2."""
    r = F.col("star_rating")
    return (
        silver.filter(r.between(1, 5) & F.col("review_body").isNotNull())
        .select("review_id", (r <= 2).alias("rejected"),
                review_text(F.col("review_headline"), F.col("review_body")).alias("text"))
    )


def fit_rejection_classifier(train: DataFrame, num_features: int = 1 << 16) -> PipelineModel:
    """Logistic regression on hashed headline and body word counts."""
    featurizer = PipelineModel(stages=_text_stages("text", "features", num_features))
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                                    regParam=0.01, elasticNetParam=0.0)
    return _fit_on_vectors(featurizer, regression, train, F.col("rejected").cast("double"), "rejection-vectors")


def score_rejections(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``review_id``, ``rejected`` and ``score`` = modelled probability of a rejection."""
    scored = model.transform(rows.withColumn("label", F.col("rejected").cast("double")))
    return scored.select("review_id", "rejected",
                         vector_to_array("probability")[1].alias("score"))


def helpful_votes_rows(silver: DataFrame) -> DataFrame:
    """Rows with a known, non-negative helpful-vote count and their predictors."""
    return (
        silver.filter(F.col("helpful_votes").isNotNull() & (F.col("helpful_votes") >= 0)
                      & F.col("review_body").isNotNull())
        .select(
            "review_id", F.col("helpful_votes").cast("double").alias("helpful_votes"),
            review_text(F.col("review_headline"), F.col("review_body")).alias("text"),
            F.coalesce(F.col("star_rating"), F.lit(0)).cast("double").alias("rating"),
            F.col("star_rating").isNull().cast("double").alias("unrated"),
            (F.col("verified_purchase") == "Y").cast("double").alias("verified"),
            (F.col("vine") == "Y").cast("double").alias("vine_flag"),
            F.log1p(F.char_length("review_body")).alias("log_chars"),
        )
        .fillna(0.0, subset=["verified", "vine_flag"])
    )


def fit_helpful_votes(train: DataFrame, num_features: int = 1 << 16) -> PipelineModel:
    """Linear regression of log(1 + helpful votes) on text, rating and flags."""
    featurizer = PipelineModel(stages=[
        *_text_stages("text", "_text_vec", num_features),
        VectorAssembler(inputCols=["_text_vec", "rating", "unrated", "verified", "vine_flag",
                                   "log_chars"], outputCol="features"),
    ])
    regression = LinearRegression(featuresCol="features", labelCol="label", maxIter=100,
                                  regParam=0.05, elasticNetParam=0.0)
    return _fit_on_vectors(featurizer, regression, train, F.log1p("helpful_votes"), "helpful-votes-vectors")


def score_helpful_votes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``review_id``, actual ``helpful_votes`` and ``predicted_votes`` (>= 0)."""
    scored = model.transform(rows.withColumn("label", F.log1p("helpful_votes")))
    return scored.select("review_id", F.col("helpful_votes").cast("long").alias("helpful_votes"),
                         F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_votes"))


def topic_clusters(silver: DataFrame, topics: int = 8, top_words: int = 8, max_iter: int = 20,
                   num_features: int = 1 << 16, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """LDA topics over all headline and body words.

    Returns (per review: ``review_id``, ``topic``, ``topic_weight``) and
    (per topic: ``topic``, ``words``).  Words of any length and frequency
    count, hashed into ``num_features`` columns and weighed by rarity.  Stop words count only in
    reviews that have no others.  A review without words has a NULL topic
    and weight.  A topic's leading words are those that most exceed the
    number of its reviews expected to hold them by their share of all reviews.
    """
    docs = silver.filter(F.col("review_id").isNotNull()).select(
        "review_id", review_text(F.col("review_headline"), F.col("review_body")).alias("text"))
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    telling = StopWordsRemover(inputCol="tokens", outputCol="telling")
    words = telling.transform(tokens.transform(docs)).select(
        "review_id", F.when(F.size("telling") > 0, F.col("telling")).otherwise(F.col("tokens")).alias("words"))
    counted = _written_once(
        HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features).transform(words), "topic-counts")
    worded = counted.filter(F.size("words") > 0)
    # Every mini-batch is drawn in a pass over all reviews, which should read their final vectors and nothing else.
    worded = _written_once(
        IDF(inputCol="counts", outputCol="features").fit(worded).transform(worded).drop("counts"), "topic-vectors")
    # A light prior and early large steps, since the few mini-batches must outweigh the random start.
    model = LDA(k=topics, maxIter=max_iter, seed=seed, optimizer="online", learningOffset=10.0,
                topicConcentration=0.01, topicDistributionCol="shares").fit(worded.select("features"))
    shares = vector_to_array("shares")
    placed = _written_once(model.transform(worded).select(
        "review_id", "words", (F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("topic"),
        F.array_max(shares).alias("topic_weight")), "topic-reviews")
    without = counted.filter(F.size("words") == 0).select(
        "review_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("topic_weight"))
    return placed.drop("words").unionByName(without), _leading_words(placed, top_words)


def _leading_words(placed: DataFrame, n: int) -> DataFrame:
    """The ``n`` words of each ``topic`` that most exceed their expected number of reviews."""
    sizes = placed.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"))
    total = sizes.agg(F.sum("reviews").alias("all_reviews"))
    held = placed.select("topic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "topic").agg(
        F.count(F.lit(1)).alias("held"))
    # One row per word, with its count in each of the few topics.
    by_word = held.groupBy("word").agg(
        F.sum("held").alias("anywhere"), F.collect_list(F.struct("topic", "held")).alias("topics"))
    excess = (
        by_word.select("word", "anywhere", F.inline("topics"))
        .join(F.broadcast(sizes.crossJoin(total)), "topic")
        .withColumn("excess", F.col("held") - F.col("anywhere") * F.col("reviews") / F.col("all_reviews"))
    )
    order = Window.partitionBy("topic").orderBy(F.desc("excess"), "word")
    return (excess.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("ranked"))
            .select("topic", F.col("ranked.word").alias("words")))
