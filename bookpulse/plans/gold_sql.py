"""Reference SQL (DuckDB) for the Bronze, Silver and Gold jobs."""

from bookpulse.plans.sql_fragments import (LANDED_SELECT, LAYERS, MARTS, int_part, round2, silver_of,
                                           strict_date)

TSV_LANDED_ROWS = f"""
SELECT {LANDED_SELECT}
FROM raw_reviews
"""

_RAW_COLUMNS = (
    "marketplace, customer_id, review_id, product_id, product_parent, product_title, "
    "product_category"
)

CAST_COUNTS = f"""
SELECT {_RAW_COLUMNS},
       {int_part('star_rating')} AS star_rating,
       {int_part('helpful_votes')} AS helpful_votes,
       {int_part('total_votes')} AS total_votes,
       vine, verified_purchase, review_headline, review_body, review_date
FROM raw_reviews
"""

PARSE_REVIEW_DATE = f"""
SELECT {_RAW_COLUMNS}, star_rating, helpful_votes, total_votes,
       vine, verified_purchase, review_headline, review_body,
       {strict_date('review_date')} AS review_date
FROM raw_reviews
"""

REQUIRE_REVIEW_ID = """
SELECT * FROM raw_reviews WHERE review_id IS NOT NULL
"""

PRODUCT_METRICS = f"""
WITH {MARTS}
SELECT * FROM products
"""

REJECTION_RATE = f"""
WITH {MARTS}
SELECT asin, rejection_rate_pct FROM products
"""

MONTHLY_PRODUCT_METRICS = f"""
WITH {MARTS}
SELECT * FROM monthly
"""

REVIEWER_METRICS = f"""
WITH {MARTS}
SELECT * FROM reviewers
"""

PRODUCT_TITLE_SUMMARY = f"""
WITH {LAYERS}
SELECT product_id,
       substring(MIN(product_title), 1, 40) AS product_title,
       COUNT(star_rating) AS total_reviews,
       {round2('AVG(star_rating)')} AS avg_rating,
       {round2('AVG(helpful_votes)')} AS avg_helpful_votes
FROM silver WHERE product_id IS NOT NULL
GROUP BY product_id
"""

GOLD_REFRESH_COUNTS = f"""
WITH {MARTS}
SELECT 'product_metrics' AS mart, COUNT(*) AS row_count FROM products
UNION ALL SELECT 'monthly_product_metrics', COUNT(*) FROM monthly
UNION ALL SELECT 'reviewer_metrics', COUNT(*) FROM reviewers
"""

REBUILD_COUNTS = f"""
WITH {MARTS}
SELECT 'silver_reviews' AS table_name, COUNT(*) AS row_count FROM silver
UNION ALL SELECT 'product_metrics', COUNT(*) FROM products
UNION ALL SELECT 'monthly_product_metrics', COUNT(*) FROM monthly
UNION ALL SELECT 'reviewer_metrics', COUNT(*) FROM reviewers
"""

RESOLVED_REVIEWER_VERSIONS = f"""
WITH {MARTS}
SELECT v.version, reviewerID, total_reviews_written, avg_rating_given
FROM reviewers, (VALUES ('v1'), ('v2'), ('v3')) AS v(version)
"""

PUBLISHED_ROWS = f"""
WITH {MARTS}
SELECT 'product_metrics' AS mart,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_published, COUNT(*) FILTER (WHERE bad) AS rows_set_aside
FROM (SELECT asin IS NULL OR total_reviews <= 0 OR COALESCE(avg_rating < 1 OR avg_rating > 5, false) AS bad
      FROM products)
UNION ALL
SELECT 'monthly_product_metrics', COUNT(*) FILTER (WHERE NOT bad), COUNT(*) FILTER (WHERE bad)
FROM (SELECT asin IS NULL OR review_year < 1990 OR review_month NOT BETWEEN 1 AND 12 AS bad FROM monthly)
UNION ALL
SELECT 'reviewer_metrics', COUNT(reviewerID), COUNT(*) - COUNT(reviewerID) FROM reviewers
"""


def _marts_of(name: str) -> str:
    """SQL for the rows of all marts over the Silver rows of one CTE, in one shape."""
    mean = round2("AVG(star_rating)")
    rate = round2("COUNT(*) FILTER (WHERE star_rating <= 2) / NULLIF(COUNT(star_rating), 0) * 100.0")
    dates = "MIN(review_date) AS first_date, MAX(review_date) AS last_date"
    return f"""
  SELECT 'product_metrics' AS mart, product_id AS id, NULL::INTEGER AS y, NULL::INTEGER AS m,
         COUNT(star_rating) AS n, {mean} AS mean, SUM(star_rating) AS total, {rate} AS rate, {dates}
  FROM {name} GROUP BY product_id
  UNION ALL
  SELECT 'monthly_product_metrics', product_id, year(review_date)::INTEGER, month(review_date)::INTEGER,
         COUNT(star_rating), {mean}, NULL, NULL, NULL, NULL
  FROM {name} WHERE review_date IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'reviewer_metrics', customer_id, NULL, NULL, COUNT(star_rating), {mean}, NULL, NULL, {dates}
  FROM {name} GROUP BY customer_id"""


CORRECTED_LOAD_CHANGES = f"""
WITH old_rows AS ({silver_of('raw_reviews')}),
load_rows AS ({silver_of('latest_reviews')}),
new_rows AS (
  SELECT * FROM load_rows
  UNION ALL SELECT * FROM old_rows WHERE review_id NOT IN (SELECT review_id FROM load_rows)
),
before AS ({_marts_of('old_rows')}),
after AS ({_marts_of('new_rows')})
SELECT COALESCE(b.mart, a.mart) AS mart, COALESCE(b.id, a.id) AS id, COALESCE(b.y, a.y) AS review_year,
       COALESCE(b.m, a.m) AS review_month,
       CASE WHEN b.mart IS NULL THEN 'added' WHEN a.mart IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.n AS reviews_before, a.n AS reviews_after, b.mean AS avg_before, a.mean AS avg_after
FROM before b FULL JOIN after a
  ON b.mart = a.mart AND b.id IS NOT DISTINCT FROM a.id AND b.y IS NOT DISTINCT FROM a.y
     AND b.m IS NOT DISTINCT FROM a.m
WHERE (b.mart, b.n, b.mean, b.total, b.rate, b.first_date, b.last_date)
  IS DISTINCT FROM (a.mart, a.n, a.mean, a.total, a.rate, a.first_date, a.last_date)
"""
