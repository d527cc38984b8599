"""Jobs paired with the reference SQL that states what they return."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from bookpulse.plans import (analytics, analytics_sql, corrections, dashboard, dashboard_sql, feed,
                             feed_sql, gold, gold_sql, mining, publish, quality, quality_sql)

CASES = {
    "product_metrics": (gold.product_metrics, gold_sql.PRODUCT_METRICS),
    "rejection_rate": (gold.rejection_rate, gold_sql.REJECTION_RATE),
    "monthly_product_metrics": (gold.monthly_product_metrics, gold_sql.MONTHLY_PRODUCT_METRICS),
    "reviewer_metrics": (gold.reviewer_metrics, gold_sql.REVIEWER_METRICS),
    "product_title_summary": (gold.product_title_summary, gold_sql.PRODUCT_TITLE_SUMMARY),
    "gold_refresh": (gold.gold_refresh, gold_sql.GOLD_REFRESH_COUNTS),
    "rebuild_from_bronze": (gold.rebuild_from_bronze, gold_sql.REBUILD_COUNTS),
    "gold_publish_checked": (publish.gold_publish_checked, gold_sql.PUBLISHED_ROWS),
    "corrected_load_to_gold": (corrections.corrected_load_to_gold, gold_sql.CORRECTED_LOAD_CHANGES),
    "gold_views": (gold.gold_views, gold_sql.MONTHLY_PRODUCT_METRICS),
    "global_kpis": (dashboard.global_kpis, dashboard_sql.GLOBAL_KPIS),
    "monthly_rollup_top": (dashboard.monthly_rollup_top, dashboard_sql.MONTHLY_ROLLUP_TOP),
    "reviewer_p99_trim": (dashboard.reviewer_p99_trim, dashboard_sql.REVIEWER_P99_TRIM),
    "reviewer_volume_histogram": (dashboard.reviewer_volume_histogram,
                                  dashboard_sql.REVIEWER_VOLUME_HISTOGRAM),
    "reviewer_rating_histogram": (dashboard.reviewer_rating_histogram,
                                  dashboard_sql.REVIEWER_RATING_HISTOGRAM),
    "min_review_filter": (dashboard.min_review_filter, dashboard_sql.MIN_REVIEW_FILTER),
    "top_rejected_products": (dashboard.top_rejected_products, dashboard_sql.TOP_REJECTED_PRODUCTS),
    "top_reviewed_products": (dashboard.top_reviewed_products, dashboard_sql.TOP_REVIEWED_PRODUCTS),
    "product_monthly_trend": (dashboard.product_monthly_trend, dashboard_sql.PRODUCT_MONTHLY_TREND),
    "table_preview": (dashboard.table_preview, dashboard_sql.TABLE_PREVIEW),
    "check_product_keys": (quality.check_product_keys, quality_sql.CHECK_PRODUCT_KEYS),
    "check_periods": (quality.check_periods, quality_sql.CHECK_PERIODS),
    "check_rating_range": (quality.check_rating_range, quality_sql.CHECK_RATING_RANGE),
    "table_row_counts": (quality.table_row_counts, quality_sql.TABLE_ROW_COUNTS),
    "silver_contract_report": (quality.silver_contract_report, quality_sql.SILVER_CONTRACT_REPORT),
    "silver_exact_dedup": (quality.silver_exact_dedup, quality_sql.SILVER_EXACT_DEDUP),
    "gold_contract_report": (quality.gold_contract_report, quality_sql.GOLD_CONTRACT_REPORT),
    "duplicate_review_report": (quality.duplicate_review_report, quality_sql.DUPLICATE_REVIEW_REPORT),
    "invalid_marketplace_rows": (quality.invalid_marketplace_rows,
                                 quality_sql.INVALID_MARKETPLACE_ROWS),
    "rating_distribution_by_product": (analytics.rating_distribution_by_product,
                                       analytics_sql.RATING_DISTRIBUTION_BY_PRODUCT),
    "monthly_rating_trend": (analytics.monthly_rating_trend, analytics_sql.MONTHLY_RATING_TREND),
    "top_products_per_month": (analytics.top_products_per_month,
                               analytics_sql.TOP_PRODUCTS_PER_MONTH),
    "product_rolling_rating": (analytics.product_rolling_rating,
                               analytics_sql.PRODUCT_ROLLING_RATING),
    "reviewer_cohort_retention": (analytics.reviewer_cohort_retention,
                                  analytics_sql.REVIEWER_COHORT_RETENTION),
    "helpfulness_by_rating": (analytics.helpfulness_by_rating, analytics_sql.HELPFULNESS_BY_RATING),
    "verified_purchase_rating_gap": (analytics.verified_purchase_rating_gap,
                                     analytics_sql.VERIFIED_PURCHASE_RATING_GAP),
    "marketplace_kpis": (analytics.marketplace_kpis, analytics_sql.MARKETPLACE_KPIS),
    "product_title_variants": (analytics.product_title_variants,
                               analytics_sql.PRODUCT_TITLE_VARIANTS),
    "reviewer_repeat_product_reviews": (analytics.reviewer_repeat_product_reviews,
                                        analytics_sql.REVIEWER_REPEAT_PRODUCT_REVIEWS),
    "review_length_by_rating": (analytics.review_length_by_rating,
                                analytics_sql.REVIEW_LENGTH_BY_RATING),
    "new_products_per_month": (analytics.new_products_per_month,
                               analytics_sql.NEW_PRODUCTS_PER_MONTH),
    "product_rating_bayesian_average": (analytics.product_rating_bayesian_average,
                                        analytics_sql.PRODUCT_RATING_BAYESIAN_AVERAGE),
    "rating_cube": (analytics.rating_cube, analytics_sql.RATING_CUBE),
    "rejection_surges": (analytics.rejection_surges, analytics_sql.REJECTION_SURGES),
    "rating_shown_before_review": (analytics.rating_shown_before_review, analytics_sql.RATING_SHOWN_BEFORE),
    "product_review_bursts": (analytics.product_review_bursts, analytics_sql.REVIEW_BURSTS),
    "rejection_reason_words": (mining.rejection_reason_words, analytics_sql.REJECTION_REASON_WORDS),
    "approx_heavy_hitter_products": (mining.approx_heavy_hitter_products,
                                     analytics_sql.APPROX_HEAVY_HITTER_PRODUCTS),
    "approx_distinct_reviewers_per_product": (mining.approx_distinct_reviewers_per_product,
                                              analytics_sql.DISTINCT_REVIEWERS_PER_PRODUCT),
    "feed_rejected_lines": (feed.feed_rejected_lines, feed_sql.FEED_REJECTED_LINES),
    "batch_split": (feed.batch_split, feed_sql.BATCH_RECORD_COUNTS),
    "feed_arrival_lag": (feed.feed_arrival_lag, feed_sql.FEED_ARRIVAL_LAG),
    "feed_to_gold": (feed.feed_to_gold, feed_sql.FEED_PRODUCT_MART),
    "feed_upsert_latest_review": (feed.feed_upsert_latest_review, feed_sql.LATEST_REVIEW_VERSIONS),
    "unified_review_silver": (feed.unified_review_silver, feed_sql.UNIFIED_REVIEW_SILVER),
    "feed_schema_drift": (feed.feed_schema_drift, feed_sql.FEED_SCHEMA_DRIFT),
    "jsonl_scan": (feed.jsonl_scan, feed_sql.JSONL_RECORDS),
    "product_source_rating_gap": (feed.product_source_rating_gap,
                                  feed_sql.PRODUCT_SOURCE_RATING_GAP),
    "feed_to_bronze_batches": (feed.feed_to_bronze_batches, feed_sql.BATCHED_RECORDS),
    "batch_range_scan": (feed.batch_range_scan, feed_sql.BATCH_RANGE_1_TO_89),
    "batch_range_to_silver_union": (feed.batch_range_to_silver_union,
                                    feed_sql.BATCH_RANGE_1_TO_89),
}

TABLES = ("raw_reviews", "latest_reviews", "feed_lines", "marketplaces")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def compare(spark_df, tables_dir: str, sql: str) -> list[str]:
    """Differences between a job's rows and the reference rows, as messages."""
    cols = spark_df.columns
    ours = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.collect())
    ref_cols, ref_rows = duck_rows(tables_dir, sql)
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    idx = [ref_cols.index(c) for c in cols]
    theirs = Counter(tuple(_norm(r[i]) for i in idx) for r in ref_rows)
    problems = []
    if ours != theirs:
        extra = list((ours - theirs).items())[:3]
        lacking = list((theirs - ours).items())[:3]
        problems.append(f"rows differ: {sum(ours.values())} vs {sum(theirs.values())}; "
                        f"only ours {extra}; only reference {lacking}")
    return problems
