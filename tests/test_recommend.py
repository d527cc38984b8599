"""Recommendations and reviewer reach: measured against plain answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from bookpulse.operators import recommend
from bookpulse.plans import analytics_sql, layers, mining
from oracle_cases import duck_rows


@pytest.fixture(scope="module")
def recommended(spark, sf001):
    out = mining.book_recommendations(spark, sf001).toPandas()
    reviews = layers.silver(spark, sf001, "latest_reviews").select(
        "customer_id", "product_id", "review_date").dropna().toPandas()
    return out, reviews


def test_hits_beat_the_most_read_list(recommended):
    out, reviews = recommended
    held, seen = {}, {}
    for customer, rows in reviews.groupby("customer_id"):
        if rows.product_id.nunique() >= 5:
            held[customer] = max(zip(rows.review_date, rows.product_id))[1]
        seen[customer] = set(rows.product_id) - {held.get(customer)}
    training = reviews[[held.get(c) != p for c, p in zip(reviews.customer_id, reviews.product_id)]]
    popular = training.product_id.value_counts().index
    lists = out.groupby("customer_id").product_id.apply(list)
    assert set(lists.index) == set(training.customer_id)
    assert all(len(v) == len(set(v)) == 10 and not seen[c] & set(v) for c, v in lists.items())
    assert (out.sort_values(["customer_id", "rank"]).groupby("customer_id").score.diff().fillna(0) <= 0).all()
    hits = sum(p in lists[c] for c, p in held.items())
    plain = sum(p in [q for q in popular if q not in seen[c]][:10] for c, p in held.items())
    assert len(held) >= 50 and hits >= 1.5 * plain


def test_best_unseen_equals_full_scores_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 7)
    random = np.random.default_rng(2)
    left, right = random.standard_normal((20, 3)), random.standard_normal((31, 3))
    seen = {(int(u), int(i)) for u, i in zip(random.integers(0, 20, 200), random.integers(0, 31, 200))}
    seen |= {(3, i) for i in range(29)}

    def table(m):
        return spark.createDataFrame([(i, v) for i, v in enumerate(m.tolist())], "id int, features array<float>")

    got = recommend.best_unseen(table(left), table(right), spark.createDataFrame(sorted(seen), "user int, item int"), 5)
    scores = left @ right.T
    expected = {(u, rank + 1, i) for u in range(20) for rank, i in enumerate(
        [i for i in np.argsort(-scores[u]) if (u, i) not in seen][:5])}
    assert {(r["user"], r["rank"], r["item"]) for r in got.collect()} == expected
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan      # pairs of blocks are not shuffled


def test_no_reviews_give_no_recommendations(spark, tmp_path):
    none = spark.createDataFrame([], "customer_id string, product_id string, star_rating int, review_date date")
    assert recommend.recommend(none, str(tmp_path / "m")).count() == 0
    last = recommend.last_products(spark.createDataFrame(
        [("u", p, 5, dt.date(2024, 1, d)) for p, d in zip("abcdeea", (1, 2, 3, 9, 9, 1, 2))], none.schema))
    assert [tuple(r) for r in last.collect()] == [("u", "e")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reach_is_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    names, rows = duck_rows(folder, analytics_sql.REVIEWER_REACH)
    exact = {r[:3]: r[3] for r in rows}
    got = {(r["marketplace"], r["from_month"], r["to_month"]): r["reviewers_est"]
           for r in mining.reviewer_reach_for_choices(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[q] - n) <= 0.05 * n for q, n in exact.items())
