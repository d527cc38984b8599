"""Reference SQL (DuckDB) for the quality checks and duplicate reports."""

from bookpulse.plans.sql_fragments import LAYERS, MARTS

CHECK_PRODUCT_KEYS = f"""
WITH {MARTS}
SELECT 'product_keys' AS "check",
       COUNT(*) FILTER (WHERE asin IS NULL OR total_reviews <= 0) AS violations
FROM products
"""

CHECK_PERIODS = f"""
WITH {MARTS}
SELECT 'periods' AS "check",
       COUNT(*) FILTER (WHERE review_year < 1990 OR review_month NOT BETWEEN 1 AND 12) AS violations
FROM monthly
"""

CHECK_RATING_RANGE = f"""
WITH {MARTS}
SELECT 'rating_range' AS "check",
       COUNT(*) FILTER (WHERE avg_rating < 1.0 OR avg_rating > 5.0) AS violations
FROM products
"""

TABLE_ROW_COUNTS = f"""
WITH {MARTS}
SELECT 'raw_reviews' AS table_name, COUNT(*) AS row_count FROM raw_reviews
UNION ALL SELECT 'feed_lines', COUNT(*) FROM feed_lines
UNION ALL SELECT 'silver_reviews', COUNT(*) FROM silver
UNION ALL SELECT 'product_metrics', COUNT(*) FROM products
UNION ALL SELECT 'monthly_product_metrics', COUNT(*) FROM monthly
UNION ALL SELECT 'reviewer_metrics', COUNT(*) FROM reviewers
"""

SILVER_CONTRACT_REPORT = f"""
WITH {LAYERS},
ids AS (SELECT review_id, COUNT(*) AS n FROM silver WHERE review_id IS NOT NULL GROUP BY review_id),
c AS (
  SELECT
    COUNT(*) FILTER (WHERE review_id IS NULL) AS review_id_not_null,
    COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id_not_null,
    0 AS ingestion_timestamp_not_null,
    COUNT(*) FILTER (WHERE marketplace IS NOT NULL
                     AND NOT regexp_matches(marketplace, '^[A-Z]{{2}}$')) AS marketplace_code,
    COUNT(*) FILTER (WHERE customer_id IS NOT NULL
                     AND NOT regexp_matches(customer_id, '^[A-Za-z0-9]+$')) AS customer_id_alphanumeric,
    COUNT(*) FILTER (WHERE product_parent IS NOT NULL
                     AND NOT regexp_matches(product_parent, '^[A-Za-z0-9]+$')) AS product_parent_alphanumeric,
    COUNT(*) FILTER (WHERE product_category IS NOT NULL AND product_category <> 'Books') AS category_books,
    COUNT(*) FILTER (WHERE star_rating IS NOT NULL AND star_rating NOT BETWEEN 1 AND 5) AS rating_1_to_5,
    COUNT(*) FILTER (WHERE helpful_votes < 0) AS helpful_votes_non_negative,
    COUNT(*) FILTER (WHERE total_votes < helpful_votes) AS total_votes_at_least_helpful,
    COUNT(*) FILTER (WHERE vine IS NOT NULL AND vine NOT IN ('Y', 'N')) AS vine_y_n,
    COUNT(*) FILTER (WHERE verified_purchase IS NOT NULL
                     AND verified_purchase NOT IN ('Y', 'N')) AS verified_purchase_y_n,
    COUNT(*) FILTER (WHERE review_date IS NOT NULL
                     AND review_date NOT BETWEEN DATE '1995-01-01' AND DATE '2024-12-31')
      AS review_date_in_bounds
  FROM silver
),
u AS (SELECT COALESCE(SUM(n), 0) AS review_id_unique FROM ids WHERE n > 1)
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT * FROM c, u
) UNPIVOT (violations FOR rule IN (
  review_id_not_null, review_id_unique, product_id_not_null, ingestion_timestamp_not_null,
  marketplace_code, customer_id_alphanumeric, product_parent_alphanumeric, category_books,
  rating_1_to_5, helpful_votes_non_negative, total_votes_at_least_helpful, vine_y_n,
  verified_purchase_y_n, review_date_in_bounds))
"""

_CONTENT = (
    "marketplace, customer_id, review_id, product_id, product_parent, product_title, "
    "product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase, "
    "review_headline, review_body, review_date"
)

SILVER_EXACT_DEDUP = f"""
WITH {LAYERS}
SELECT {_CONTENT}, COUNT(*) AS copies FROM silver GROUP BY ALL
"""

DUPLICATE_REVIEW_REPORT = f"""
WITH {LAYERS},
v AS (SELECT {_CONTENT}, COUNT(*) AS n FROM silver WHERE review_id IS NOT NULL GROUP BY ALL)
SELECT review_id, SUM(n)::BIGINT AS rows, COUNT(*) AS versions,
       CASE WHEN COUNT(*) = 1 THEN 'exact_copies' ELSE 'conflicting' END AS kind
FROM v GROUP BY review_id HAVING SUM(n) > 1
"""

INVALID_MARKETPLACE_ROWS = f"""
WITH {LAYERS}
SELECT marketplace, COUNT(*) AS rows FROM silver
WHERE marketplace IS NULL OR marketplace NOT IN (SELECT code FROM marketplaces)
GROUP BY marketplace
"""

GOLD_CONTRACT_REPORT = f"""
WITH {MARTS},
dup_p AS (SELECT COALESCE(SUM(n), 0) AS v FROM (SELECT COUNT(*) AS n FROM products GROUP BY asin)
          WHERE n > 1),
dup_m AS (SELECT COALESCE(SUM(n), 0) AS v FROM (SELECT COUNT(*) AS n FROM monthly
          GROUP BY asin, review_year, review_month) WHERE n > 1),
dup_r AS (SELECT COALESCE(SUM(n), 0) AS v FROM (SELECT COUNT(*) AS n FROM reviewers
          GROUP BY reviewerID) WHERE n > 1)
SELECT 'product_metrics' AS mart, 'schema' AS "check", 0::BIGINT AS violations
UNION ALL SELECT 'product_metrics', 'key_unique', (SELECT v FROM dup_p)::BIGINT
UNION ALL SELECT 'monthly_product_metrics', 'schema', 0
UNION ALL SELECT 'monthly_product_metrics', 'key_unique', (SELECT v FROM dup_m)::BIGINT
UNION ALL SELECT 'reviewer_metrics', 'schema', 0
UNION ALL SELECT 'reviewer_metrics', 'key_unique', (SELECT v FROM dup_r)::BIGINT
UNION ALL SELECT 'product_metrics', 'pct_range',
  (SELECT COUNT(*) FROM products WHERE rejection_rate_pct NOT BETWEEN 0 AND 100)::BIGINT
"""
