"""Small input tables built by the tests themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookpulse.schemas import BRONZE, BRONZE_COLUMNS


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw review rows; unspecified columns are filled with plain text."""
    filled = []
    for i, r in enumerate(rows):
        base = {c: f"{c}-{i}" for c in BRONZE_COLUMNS}
        base.update({"marketplace": "US", "product_category": "Books", "vine": "N",
                     "verified_purchase": "Y", "helpful_votes": "0", "total_votes": "0"})
        base.update(r)
        filled.append(tuple(base[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(filled, BRONZE)


# Dirty reviews made up for the tests: a duplicate, a rejection, an unrated
# row, a fraction with an impossible date, a product without ratings, a NULL
# product and a row without an id.
DIRTY = [
    dict(review_id="r1", product_id="A", customer_id="u1", star_rating="5", review_date="2023-01-15"),
    dict(review_id="r1", product_id="A", customer_id="u1", star_rating="5", review_date="2023-01-15"),
    dict(review_id="r2", product_id="A", customer_id="u2", star_rating="2", review_date="2023-01-20"),
    dict(review_id="r3", product_id="A", customer_id="u1", star_rating="1", review_date="2023-02-01"),
    dict(review_id="r4", product_id="A", customer_id="u3", star_rating="abc", review_date="2023-03-05"),
    dict(review_id="r5", product_id="B", customer_id="u2", star_rating="4.7", review_date="2023-02-30"),
    dict(review_id="r6", product_id="C", customer_id="u3", star_rating=None, review_date="2023-11-02"),
    dict(review_id="r7", product_id=None, customer_id="u4", star_rating="3", review_date="2023-01-01"),
    dict(review_id=None, product_id="A", customer_id="u1", star_rating="1", review_date="2022-12-31"),
]
