"""Data-quality checks and reports.

Each check is a single aggregation of conditional counts: one scan, no
shuffle beyond a one-row final aggregate.  A row whose condition is NULL
is not a violation.  Reports that need key uniqueness group by the key,
which Spark pre-aggregates per map task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.schemas import MART_KEYS, MART_SCHEMAS


def _one_check(df: DataFrame, name: str, violation: Column) -> DataFrame:
    return df.agg(F.count_if(violation).alias("violations")).select(
        F.lit(name).alias("check"), "violations")


def check_product_keys(products: DataFrame) -> DataFrame:
    """Product rows with a NULL key or a non-positive rating count."""
    return _one_check(products, "product_keys",
                      F.col("asin").isNull() | (F.col("total_reviews") <= 0))


def check_periods(monthly: DataFrame) -> DataFrame:
    """Monthly rows with a year before 1990 or a month outside 1..12."""
    return _one_check(monthly, "periods",
                      (F.col("review_year") < 1990) | ~F.col("review_month").between(1, 12))


def check_rating_range(products: DataFrame) -> DataFrame:
    """Product rows whose mean rating lies outside 1.0..5.0."""
    return _one_check(products, "rating_range",
                      (F.col("avg_rating") < 1.0) | (F.col("avg_rating") > 5.0))


#: What makes a mart row unfit for the dashboard: a name for each rule and when a row breaks it.
MART_ROW_RULES = {
    "product_metrics": {
        "key_missing": "asin IS NULL",
        "no_ratings": "total_reviews <= 0",
        "rating_out_of_range": "avg_rating < 1.0 OR avg_rating > 5.0",
    },
    "monthly_product_metrics": {
        "key_missing": "asin IS NULL",
        "year_too_early": "review_year < 1990",
        "no_such_month": "review_month NOT BETWEEN 1 AND 12",
    },
    "reviewer_metrics": {"key_missing": "reviewerID IS NULL"},
}


def broken_rules(mart: str) -> Column:
    """The names of the rules that a row of this mart breaks; a NULL condition breaks none."""
    return F.filter(F.array(*[F.when(F.expr(broken), F.lit(name))
                              for name, broken in MART_ROW_RULES[mart].items()]), lambda name: name.isNotNull())


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, NULL keys and repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_ALNUM = r"^[A-Za-z0-9]+\z"

SILVER_RULES = (
    "review_id_not_null", "review_id_unique", "product_id_not_null",
    "ingestion_timestamp_not_null", "marketplace_code", "customer_id_alphanumeric",
    "product_parent_alphanumeric", "category_books", "rating_1_to_5",
    "helpful_votes_non_negative", "total_votes_at_least_helpful", "vine_y_n",
    "verified_purchase_y_n", "review_date_in_bounds",
)


def silver_contract_report(silver: DataFrame, lo: _dt.date = _dt.date(1995, 1, 1),
                           hi: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Violations of each documented Silver rule, one row per rule; no row removed.

    The uniqueness rule counts rows whose id occurs more than once; ids are
    reduced to (id, rows) by a pre-aggregated group-by, and only repeated
    ids are joined back as counts, so no review text moves.
    """
    def present_and(c: str, bad: Column) -> Column:
        return F.col(c).isNotNull() & bad

    rules = {
        "review_id_not_null": F.col("review_id").isNull(),
        "product_id_not_null": F.col("product_id").isNull(),
        "ingestion_timestamp_not_null": F.col("ingestion_timestamp").isNull(),
        "marketplace_code": present_and("marketplace", ~F.col("marketplace").rlike(r"^[A-Z]{2}\z")),
        "customer_id_alphanumeric": present_and("customer_id", ~F.col("customer_id").rlike(_ALNUM)),
        "product_parent_alphanumeric": present_and("product_parent",
                                                   ~F.col("product_parent").rlike(_ALNUM)),
        "category_books": present_and("product_category", F.col("product_category") != "Books"),
        "rating_1_to_5": present_and("star_rating", ~F.col("star_rating").between(1, 5)),
        "helpful_votes_non_negative": F.col("helpful_votes") < 0,
        "total_votes_at_least_helpful": F.col("total_votes") < F.col("helpful_votes"),
        "vine_y_n": present_and("vine", ~F.col("vine").isin("Y", "N")),
        "verified_purchase_y_n": present_and("verified_purchase",
                                             ~F.col("verified_purchase").isin("Y", "N")),
        "review_date_in_bounds": present_and(
            "review_date", ~F.col("review_date").between(F.lit(lo), F.lit(hi))),
    }
    row_checks = silver.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    repeated = (
        silver.filter(F.col("review_id").isNotNull())
        .groupBy("review_id").agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("review_id_unique"))
    )
    wide = row_checks.crossJoin(repeated)
    stack = ", ".join(f"'{name}', `{name}`" for name in SILVER_RULES)
    return wide.selectExpr(
        f"stack({len(SILVER_RULES)}, {stack}) as (rule, violations)"
    ).withColumn("violations", F.col("violations").cast("long"))


def _schema_matches(df: DataFrame, mart: str) -> bool:
    want = {(f.name, f.dataType.simpleString()) for f in MART_SCHEMAS[mart].fields}
    have = {(f.name, f.dataType.simpleString()) for f in df.schema.fields}
    return want == have


def key_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (NULL counting as a value) occurs more than once, as one count."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
    )


def gold_contract_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Schema, key-uniqueness and percentage-range checks of the three marts."""
    parts = []
    for mart in ("product_metrics", "monthly_product_metrics", "reviewer_metrics"):
        df = marts[mart]
        schema_bad = 0 if _schema_matches(df, mart) else 1
        parts.append(df.sparkSession.range(1).select(
            F.lit(mart).alias("mart"), F.lit("schema").alias("check"),
            F.lit(schema_bad).cast("long").alias("violations")))
        keys = [k for k in MART_KEYS[mart] if k in df.columns]
        parts.append(key_duplicates(df, keys).select(
            F.lit(mart).alias("mart"), F.lit("key_unique").alias("check"), "violations"))
    products = marts["product_metrics"]
    parts.append(products.agg(
        F.count_if(~F.col("rejection_rate_pct").between(0.0, 100.0)).alias("violations")
    ).select(F.lit("product_metrics").alias("mart"), F.lit("pct_range").alias("check"),
             "violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CONTENT_COLUMNS = (
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
)


def silver_exact_dedup(silver: DataFrame) -> DataFrame:
    """One row per distinct Silver row (timestamp ignored) with its copy count.

    Grouping on all content columns treats NULL as equal to NULL, and the
    partial aggregation collapses copies before the shuffle.
    """
    return silver.groupBy(*CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def content_digest(columns=CONTENT_COLUMNS) -> Column:
    """SHA-256 of a row's content as canonical JSON (NULL fields omitted).

    Rows with equal content, NULL matching NULL, get equal digests; the
    chance that two different rows share one is negligible (2^-128 even
    across 2^64 rows).
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def duplicate_review_report(silver: DataFrame) -> DataFrame:
    """Review ids on two or more rows: rows, distinct versions and their kind.

    Each row is reduced to (id, content digest) before any shuffle, so
    counting versions moves 32 bytes per row instead of the review text.
    """
    versions = (
        silver.filter(F.col("review_id").isNotNull())
        .select("review_id", content_digest().alias("digest"))
        .groupBy("review_id", "digest").agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        versions.groupBy("review_id").agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") > 1)
        .withColumn("kind", F.when(F.col("versions") == 1, F.lit("exact_copies"))
                    .otherwise(F.lit("conflicting")))
    )


def invalid_marketplace_rows(silver: DataFrame, markets: DataFrame) -> DataFrame:
    """Marketplace values (NULL included) that match no market code, with row counts.

    Silver is first reduced to one row per marketplace value; only that
    small result meets the market table.
    """
    per_value = silver.groupBy("marketplace").agg(F.count(F.lit(1)).alias("rows"))
    codes = markets.select(F.col("code").alias("marketplace"))
    return per_value.join(codes, on="marketplace", how="left_anti")
