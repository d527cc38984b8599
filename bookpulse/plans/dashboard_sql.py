"""Reference SQL (DuckDB) for the dashboard jobs."""

from bookpulse.plans.sql_fragments import MARTS, round2

GLOBAL_KPIS = f"""
WITH {MARTS}
SELECT (SELECT COUNT(asin) FROM products) AS products,
       (SELECT COALESCE(SUM(total_reviews), 0) FROM products)::BIGINT AS reviews,
       (SELECT COALESCE(SUM(CAST(ROUND(avg_rating * 100) AS BIGINT))::DOUBLE
                        / NULLIF(COUNT(avg_rating) * 100.0, 0), 0.0) FROM products) AS rating,
       (SELECT COUNT(asin) FROM monthly) AS monthly,
       (SELECT COUNT(reviewerID) FROM reviewers) AS reviewers
"""

MONTHLY_ROLLUP_TOP = f"""
WITH {MARTS},
rolled AS (
  SELECT asin, SUM(monthly_reviews)::BIGINT AS total_reviews,
         {round2('SUM(CAST(ROUND(monthly_avg_rating * 100) AS BIGINT))::DOUBLE / NULLIF(COUNT(monthly_avg_rating) * 100.0, 0)')}
           AS general_avg
  FROM monthly GROUP BY asin
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_reviews DESC, asin ASC NULLS LAST) AS INTEGER) AS rank,
       asin, total_reviews, general_avg
FROM rolled
ORDER BY total_reviews DESC, asin ASC NULLS LAST
LIMIT 100
"""

_P99_CAP = """cap AS (
  SELECT GREATEST(FLOOR(quantile_cont(total_reviews_written, 0.99)), 10)::BIGINT AS cap
  FROM reviewers
),
trimmed AS (
  SELECT reviewerID, total_reviews_written, avg_rating_given, cap
  FROM reviewers, cap WHERE total_reviews_written <= cap
)"""

REVIEWER_P99_TRIM = f"""
WITH {MARTS},
{_P99_CAP}
SELECT * FROM trimmed
"""

REVIEWER_VOLUME_HISTOGRAM = f"""
WITH {MARTS},
{_P99_CAP},
b AS (SELECT MIN(total_reviews_written) AS lo, MAX(total_reviews_written) AS hi FROM trimmed),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0
              ELSE LEAST(FLOOR((total_reviews_written - lo) * 30 / (hi - lo)), 29) END::INTEGER AS bin,
         lo, hi
  FROM trimmed, b
)
SELECT bin,
       lo + bin * (hi - lo)::DOUBLE / 30 AS bin_low,
       lo + (bin + 1) * (hi - lo)::DOUBLE / 30 AS bin_high,
       COUNT(*) AS reviewers
FROM binned GROUP BY bin, lo, hi
"""

REVIEWER_RATING_HISTOGRAM = f"""
WITH {MARTS},
h AS (SELECT CAST(ROUND(avg_rating_given * 100) AS BIGINT) AS x FROM reviewers
      WHERE avg_rating_given IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM h),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0
              ELSE LEAST(FLOOR((x - lo) * 20 / (hi - lo)), 19) END::INTEGER AS bin, lo, hi
  FROM h, b
)
SELECT bin,
       (lo + bin * (hi - lo)::DOUBLE / 20) / 100.0 AS bin_low,
       (lo + (bin + 1) * (hi - lo)::DOUBLE / 20) / 100.0 AS bin_high,
       COUNT(*) AS reviewers
FROM binned GROUP BY bin, lo, hi
"""

MIN_REVIEW_FILTER = f"""
WITH {MARTS}
SELECT * FROM products WHERE total_reviews >= 15
"""

TOP_REJECTED_PRODUCTS = f"""
WITH {MARTS}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rejection_rate_pct DESC NULLS LAST, asin ASC NULLS LAST)
            AS INTEGER) AS rank,
       asin, total_reviews, avg_rating, rejection_rate_pct
FROM products WHERE total_reviews >= 15
ORDER BY rejection_rate_pct DESC NULLS LAST, asin ASC NULLS LAST
LIMIT 20
"""

TOP_REVIEWED_PRODUCTS = f"""
WITH {MARTS}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_reviews DESC, asin ASC NULLS LAST) AS INTEGER) AS rank,
       asin, total_reviews
FROM products
ORDER BY total_reviews DESC, asin ASC NULLS LAST
LIMIT 30
"""

PRODUCT_MONTHLY_TREND = f"""
WITH {MARTS},
busiest AS (
  SELECT product_id FROM raw_reviews WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY COUNT(*) DESC, product_id LIMIT 1
)
SELECT printf('%d-%02d', review_year, review_month) AS periodo,
       monthly_reviews, monthly_avg_rating
FROM monthly WHERE asin = (SELECT product_id FROM busiest)
ORDER BY review_year, review_month
"""

TABLE_PREVIEW = f"""
WITH {MARTS}
SELECT * FROM products ORDER BY asin ASC NULLS LAST LIMIT 100
"""
