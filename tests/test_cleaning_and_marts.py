"""Typing rules, rounding and the marts on hand-built dirty rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookpulse.functions import int_part, round2, strict_date
from bookpulse.operators import clean, insights, marts, quality
from bookpulse.operators.sampling import hash_sample

from rows import DIRTY, raw


def _silver(spark):
    return clean.conform_keys(clean.silver_reviews(clean.as_landed(raw(spark, DIRTY))))


@pytest.mark.parametrize("text,expected", [
    ("4", 4), ("4.7", 4), (" 5 ", 5), ("+3", 3), ("-1", -1), ("0", 0), ("9", 9),
    ("n/a", None), ("4 stars", None), ("５", None), ("99999999999", None), ("", None),
    ("1,204", None), ("12abc", None), (None, None), ("-0.9", 0),
])
def test_int_part(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(int_part("s").alias("i")).first()["i"]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("2019-05-01", dt.date(2019, 5, 1)), ("2019-02-30", None), ("2019-1-5", None),
    ("0000-00-00", None), (" 2019-05-01", None), ("2019-05-01 00:00:00", None),
    ("01/05/2019", None), ("1989-12-31", dt.date(1989, 12, 31)),
    ("2031-06-01", dt.date(2031, 6, 1)), (None, None),
])
def test_strict_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(strict_date("s").alias("d")).first()["d"]
    assert got == expected


def test_rounding_on_shortest_decimal(spark):
    df = spark.createDataFrame([(41 / 40, 23 / 160 * 100)], "a double, b double")
    row = df.select(round2(F.col("a")).alias("a"), round2(F.col("b")).alias("b")).first()
    assert (row["a"], row["b"]) == (1.03, 14.37)


def test_silver_keeps_duplicates_and_drops_null_ids(spark):
    silver = _silver(spark)
    assert silver.count() == 8
    assert silver.filter(F.col("review_id") == "r1").count() == 2


def test_product_mart(spark):
    got = {r["asin"]: r.asDict() for r in marts.product_metrics(_silver(spark)).collect()}
    assert got["A"]["total_reviews"] == 4 and got["A"]["avg_rating"] == 3.25
    assert got["A"]["sum_rating"] == 13 and got["A"]["rejection_rate_pct"] == 50.0
    assert got["A"]["first_review_date"] == dt.date(2023, 1, 15)
    assert got["A"]["last_review_date"] == dt.date(2023, 3, 5)
    assert (got["B"]["total_reviews"], got["B"]["avg_rating"], got["B"]["first_review_date"]) == (1, 4.0, None)
    assert (got["C"]["total_reviews"], got["C"]["avg_rating"], got["C"]["sum_rating"],
            got["C"]["rejection_rate_pct"]) == (0, None, None, None)
    assert got["C"]["first_review_date"] == dt.date(2023, 11, 2)
    assert got[None]["total_reviews"] == 1 and got[None]["rejection_rate_pct"] == 0.0


def test_monthly_mart_sums_to_dated_ratings(spark):
    silver = _silver(spark)
    monthly = marts.monthly_product_metrics(clean.require_period(clean.add_review_period(silver)))
    got = {(r["asin"], r["review_year"], r["review_month"]): (r["monthly_reviews"], r["monthly_avg_rating"])
           for r in monthly.collect()}
    assert got == {("A", 2023, 1): (3, 4.0), ("A", 2023, 2): (1, 1.0), ("A", 2023, 3): (0, None),
                   ("C", 2023, 11): (0, None), (None, 2023, 1): (1, 3.0)}


def test_reviewer_mart(spark):
    got = {r["reviewerID"]: r for r in marts.reviewer_metrics(_silver(spark)).collect()}
    assert (got["u1"]["total_reviews_written"], got["u1"]["avg_rating_given"]) == (3, 3.67)
    assert got["u1"]["total_reviews_by_reviewer"] == 3
    assert (got["u3"]["total_reviews_written"], got["u3"]["avg_rating_given"]) == (0, None)
    assert got["u3"]["first_active_date"] == dt.date(2023, 3, 5)


def test_global_kpis_mean_of_means(spark):
    silver = _silver(spark)
    p = marts.product_metrics(silver)
    m = marts.monthly_product_metrics(clean.require_period(clean.add_review_period(silver)))
    r = marts.reviewer_metrics(silver)
    row = insights.global_kpis(p, m, r).first()
    assert (row["products"], row["reviews"], row["monthly"], row["reviewers"]) == (3, 6, 4, 4)
    assert row["rating"] == pytest.approx(3.4166666666, abs=1e-9)


def test_global_kpis_empty_marts(spark):
    p = marts.product_metrics(_silver(spark).limit(0))
    m = p.select("asin").limit(0)
    r = marts.reviewer_metrics(_silver(spark).limit(0))
    row = insights.global_kpis(p, m, r).first()
    assert tuple(row) == (0, 0, 0.0, 0, 0)


def test_quality_checks_fire(spark):
    rows = DIRTY + [dict(review_id="r9", product_id="D", customer_id="u9", star_rating="9",
                         review_date="1989-12-31")]
    silver = clean.conform_keys(clean.silver_reviews(clean.as_landed(raw(spark, rows))))
    p = marts.product_metrics(silver)
    m = marts.monthly_product_metrics(clean.require_period(clean.add_review_period(silver)))
    assert quality.check_product_keys(p).first()["violations"] == 2
    assert quality.check_periods(m).first()["violations"] == 1
    assert quality.check_rating_range(p).first()["violations"] == 1


def test_conform_keys_leaves_existing(spark):
    df = spark.createDataFrame([("x", "y", "c")], "asin string, product_id string, customer_id string")
    out = clean.conform_keys(df).first()
    assert (out["asin"], out["reviewerID"]) == ("x", "c")


@pytest.mark.parametrize("cols,count_src,rating_src", [
    (["total_reviews_written", "total_reviews", "avg_rating_given"], "total_reviews_written",
     "avg_rating_given"),
    (["total_reviews", "total_reviews_by_reviewer", "avg_rating"], "total_reviews", "avg_rating"),
    (["total_reviews_by_reviewer", "avg_rating"], "total_reviews_by_reviewer", "avg_rating"),
])
def test_resolve_reviewer_columns(spark, cols, count_src, rating_src):
    values = {c: (float(i + 1) if "avg" in c else i + 10) for i, c in enumerate(cols)}
    schema = "reviewerID string, " + ", ".join(
        f"{c} {'double' if 'avg' in c else 'bigint'}" for c in cols)
    df = spark.createDataFrame([("r", *[values[c] for c in cols])], schema)
    out = insights.resolve_reviewer_columns(df).first()
    assert out["total_reviews_written"] == values[count_src]
    assert out["avg_rating_given"] == values[rating_src]


def test_sample_is_repeatable_and_layout_free(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("asin"))
    a = {r["asin"] for r in hash_sample(df, ["asin"], 100, seed=3).collect()}
    b = {r["asin"] for r in hash_sample(df.repartition(13), ["asin"], 100, seed=3).collect()}
    assert a == b and len(a) == 100
    c = {r["asin"] for r in hash_sample(df, ["asin"], 100, seed=4).collect()}
    assert c != a


# Five clean reviews made up for the tests, each with its own product, customer and month.
CLEAN = [
    dict(review_id="c1", product_id="0345803484", customer_id="1", star_rating="5",
         helpful_votes="10", total_votes="12", review_date="2023-01-15"),
    dict(review_id="c2", product_id="0439139600", customer_id="2", star_rating="5",
         helpful_votes="5", total_votes="5", review_date="2023-02-10"),
    dict(review_id="c3", product_id="0060853980", customer_id="3", star_rating="4",
         helpful_votes="2", total_votes="3", review_date="2023-03-01"),
    dict(review_id="c4", product_id="038549081X", customer_id="4", star_rating="1",
         helpful_votes="0", total_votes="4", review_date="2023-04-12"),
    dict(review_id="c5", product_id="0316769487", customer_id="5", star_rating="3",
         helpful_votes="1", total_votes="1", review_date="2023-05-20"),
]


def test_five_clean_reviews(spark):
    silver = clean.conform_keys(clean.silver_reviews(clean.as_landed(raw(spark, CLEAN))))
    p = marts.product_metrics(silver)
    m = marts.monthly_product_metrics(clean.require_period(clean.add_review_period(silver)))
    r = marts.reviewer_metrics(silver)
    assert (p.count(), m.count(), r.count()) == (5, 5, 5)
    assert insights.global_kpis(p, m, r).first()["rating"] == pytest.approx(3.6)
    rates = {x["asin"]: x["rejection_rate_pct"] for x in p.collect()}
    assert rates.pop("038549081X") == 100.0 and set(rates.values()) == {0.0}
    assert insights.top_rejected_products(p).count() == 0
    assert {x["cap"] for x in insights.reviewer_p99_trim(r).collect()} == {10}
    for check in (quality.check_product_keys(p), quality.check_periods(m),
                  quality.check_rating_range(p)):
        assert check.first()["violations"] == 0


def test_marts_survive_repartitioning(spark, sf001):
    from bookpulse.plans import layers
    keyed = layers.keyed_silver(spark, sf001)
    a = sorted(map(tuple, marts.product_metrics(keyed).collect()), key=repr)
    b = sorted(map(tuple, marts.product_metrics(keyed.repartition(23, "review_id")).collect()), key=repr)
    assert a == b
