"""Graph, text, sketch, ordering and learning jobs against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse.operators import graph, learn, sketches
from bookpulse.operators.ordering import global_ordinal
from bookpulse.plans import layers, mining


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = {(f"r{rnd.randrange(60)}", f"p{rnd.randrange(80)}") for _ in range(90)}
    edges |= {("x", "p0"), ("p0", "q")}  # a reviewer id equal to a product id stays separate
    df = spark.createDataFrame(sorted(edges), "r string, p string")
    got = {(r["node_type"], r["node_id"]): (r["component"], r["component_size"])
           for r in graph.connected_components(df).collect()}
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a
    for r, p in edges:
        parent[find(("reviewer", r))] = find(("product", p))
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "product")
        for n in members:
            assert got[n] == (label, len(members))
    assert len(got) == len(parent)


def test_global_ordinal_matches_sort(spark):
    df = spark.range(3000).select(F.col("id"), ((F.col("id") * 7919) % 1009).alias("k"))
    out = global_ordinal(df, [F.col("k"), F.col("id")], "pos", partitions=5)
    got = [r["id"] for r in out.orderBy("pos").collect()]
    want = [r["id"] for r in df.orderBy("k", "id").collect()]
    assert got == want
    assert [r["pos"] for r in out.orderBy("pos").collect()] == list(range(1, 3001))


def test_sketches_within_stated_bounds(spark, sf001):
    keyed = layers.keyed_silver(spark, sf001)
    est = {r["asin"]: r["reviewers_est"] for r in
           sketches.approx_distinct_reviewers_per_product(keyed).collect()}
    exact = {r["asin"]: r["n"] for r in keyed.groupBy("asin").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    within = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact)
    reviewers = layers.reviewer_mart(spark, sf001)
    counts = np.array([r[0] for r in reviewers.select("total_reviews_written").collect()])
    m = len(counts)
    for row in sketches.approx_reviewer_volume_quantiles(reviewers).collect():
        q, v = row["q"], row["value"]
        assert (counts < v).sum() <= (q + 0.01) * m
        assert (counts <= v).sum() >= (q - 0.01) * m


def test_rejection_classifier_auc(spark, sf001):
    scored = mining.rejection_text_classifier(spark, sf001).collect()
    pos = [r["score"] for r in scored if r["rejected"]]
    neg = [r["score"] for r in scored if not r["rejected"]]
    assert pos and neg and all(0.0 <= s <= 1.0 for s in pos + neg)
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.75
    ids = {r["review_id"] for r in scored}
    assert all(i[-1] in "0123456" for i in ids)


def test_trust_scores_are_bounded(spark, sf001):
    out = mining.reviewer_trust_scores(spark, sf001)
    rev = out.filter(F.col("entity") == "reviewer")
    prod = out.filter(F.col("entity") == "product")
    assert rev.filter((F.col("score") <= 0) | (F.col("score") > 1)).count() == 0
    assert prod.filter((F.col("score") < 1 - 1e-9) | (F.col("score") > 5 + 1e-9)).count() == 0
    assert rev.count() > 0 and prod.count() > 0


def test_topics_cover_reviews(spark, sf001):
    out = mining.review_topic_clusters(spark, sf001)
    assert out.count() == layers.silver(spark, sf001).count()
    assert out.select("topic").distinct().count() > 1
    assert out.filter("topic IS NOT NULL AND (topic_words IS NULL OR size(topic_words) = 0)").isEmpty()


def test_topics_follow_rare_and_short_words(spark):
    # Reviews made up for the test: two subjects without a common word, in short words
    # and in another script, and reviews without any word.
    subjects = ["\u6d77 \u8239 \u98a8 \u6ce2 \u5cf6", "ox ax fa mu pi"]
    rnd = random.Random(2)
    rows = [(f"R{i:03d}", None, " ".join(rnd.choices(subjects[i % 2].split(), k=30))) for i in range(120)]
    rows += [("S1", None, None), ("S2", "", " !? "), ("S3", "The", None)]
    silver = spark.createDataFrame(rows, "review_id string, review_headline string, review_body string")
    assigned, words = learn.topic_clusters(silver, topics=2, max_iter=40)
    topic = {r["review_id"]: r["topic"] for r in assigned.collect()}
    assert len(topic) == len(rows)
    assert topic["S1"] is None and topic["S2"] is None and topic["S3"] is not None
    sides = [{topic[f"R{i:03d}"] for i in range(side, 120, 2)} for side in (0, 1)]
    assert sorted(map(list, sides)) == [[0], [1]]
    leading = {r["topic"]: set(r["words"][:5]) for r in words.collect()}
    for side, subject in zip(sides, subjects, strict=True):
        assert leading[side.pop()] == set(subject.split())


def test_topic_training_reads_vectors_only(spark, monkeypatch):
    # Reviews made up for the test.
    silver = spark.createDataFrame([(f"R{i}", None, f"{'sea ship' if i % 2 else 'ox farm'} {i}") for i in range(40)],
                                   "review_id string, review_headline string, review_body string")
    plans = []
    fit = learn.LDA.fit

    def planned(lda, rows):
        plans.append(rows.select("features")._jdf.queryExecution().executedPlan().toString())
        return fit(lda, rows)

    monkeypatch.setattr(learn.LDA, "fit", planned)
    assert learn.topic_clusters(silver, topics=2, max_iter=2)[0].count() == 40
    assert len(plans) == 1 and "ReadSchema: struct<features:" in plans[0] and "UDF" not in plans[0]


@pytest.mark.parametrize("rows_of, fit", [
    (learn.rejection_training_rows, learn.fit_rejection_classifier),
    (learn.helpful_votes_rows, learn.fit_helpful_votes)])
def test_text_models_split_each_text_once(spark, rows_of, fit):
    # Reviews made up for the test.
    reviews = [(f"R{i}", 1 + i % 5, i % 7, "Y", "N", None, f"a {'dull' if i % 5 < 2 else 'fine'} book {i}")
               for i in range(40)]
    silver = spark.createDataFrame(reviews, "review_id string, star_rating int, helpful_votes int, "
                                   "verified_purchase string, vine string, review_headline string, review_body string")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    model = fit(rows_of(silver).withColumn("text", counted("text")))
    assert read.value == len(reviews)
    assert model.transform(rows_of(silver)).select("prediction").distinct().count() > 1


@pytest.mark.parametrize("name", ["helpful_votes_predictor"])
def test_regressor_scores_held_out_rows(spark, sf001, name):
    out = mining.helpful_votes_predictor(spark, sf001)
    rows = out.collect()
    assert rows and all(r["review_id"][-1] in "0123456" for r in rows)
    assert all(r["predicted_votes"] >= 0 for r in rows)


def test_quantiles_of_an_empty_mart_are_null(spark):
    empty = spark.createDataFrame([], "reviewerID string, total_reviews_written bigint")
    rows = sketches.approx_reviewer_volume_quantiles(empty).collect()
    assert [(r["q"], r["value"]) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_components_collapse_a_long_chain(spark):
    n = 120
    edges = [(f"r{i:03d}", f"p{i:03d}") for i in range(n)] + [(f"r{i + 1:03d}", f"p{i:03d}")
                                                            for i in range(n - 1)]
    df = spark.createDataFrame(edges, "r string, p string")
    got = {(r["node_type"], r["node_id"]): (r["component"], r["component_size"])
           for r in graph.connected_components(df).collect()}
    assert len(got) == 2 * n
    assert set(got.values()) == {("p000", 2 * n)}
