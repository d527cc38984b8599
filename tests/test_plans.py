"""Physical plans: pruned scans, pushed filters, top-n, no Python evaluation."""

from __future__ import annotations

import tempfile

import pytest

from bookpulse.operators import insights
from bookpulse.plans import dashboard, gold, layers, quality
from bookpulse.sources import parquet, views


def plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def gold_base(spark, sf001):
    base = tempfile.mkdtemp(prefix="gold-")
    silver = tempfile.mkdtemp(prefix="silver-")
    parquet.parquet_overwrite(layers.silver(spark, sf001), silver)
    gold.write_gold(spark, silver, base)
    return base


def test_product_mart_reads_only_its_columns(spark, sf001, capsys):
    text = plan(layers.product_mart(spark, sf001), capsys)
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("review_body" not in line for line in schema_lines)
    assert "HashAggregate" in text and "partial_count" in text


def test_marts_run_without_python(spark, sf001, capsys):
    for df in (layers.product_mart(spark, sf001), layers.monthly_mart(spark, sf001),
               layers.reviewer_mart(spark, sf001), quality.silver_contract_report(spark, sf001)):
        text = plan(df, capsys)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_filter_reaches_parquet(spark, gold_base, capsys):
    products = views.read_mart(spark, gold_base, "product_metrics")
    text = plan(insights.min_review_filter(products, 15), capsys)
    assert "PushedFilters" in text and "GreaterThanOrEqual(total_reviews,15)" in text


def test_trend_lookup_is_pushed_down(spark, gold_base, capsys):
    monthly = views.read_mart(spark, gold_base, "monthly_product_metrics")
    text = plan(insights.product_monthly_trend(monthly, "0012345679"), capsys)
    assert "EqualTo(asin,0012345679)" in text


def test_top_n_is_a_bounded_sort(spark, gold_base, capsys):
    products = views.read_mart(spark, gold_base, "product_metrics")
    text = plan(insights.top_rejected_products(products), capsys)
    assert "TakeOrderedAndProject" in text


def test_top_per_month_limits_before_shuffle(spark, sf001, capsys):
    from bookpulse.plans import analytics
    text = plan(analytics.top_products_per_month(spark, sf001), capsys)
    assert "WindowGroupLimit" in text


def test_dashboard_preview_orders_by_key(spark, sf001):
    rows = dashboard.table_preview(spark, sf001).collect()
    keys = [r["asin"] for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is None, k or ""))


def test_feed_parsing_stays_in_the_jvm(spark, sf001, capsys):
    from bookpulse.plans import feed
    for df in (feed.jsonl_scan(spark, sf001), feed.feed_rejected_lines(spark, sf001)):
        text = plan(df, capsys)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_review_id_filter_reaches_parquet(spark, sf001, capsys):
    text = plan(layers.silver(spark, sf001), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("IsNotNull(review_id)" in line for line in pushed)
