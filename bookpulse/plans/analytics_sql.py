"""Reference SQL (DuckDB) for the analytics and sketch jobs."""

from bookpulse.plans.feed_sql import LATEST_REVIEW_VERSIONS
from bookpulse.plans.sql_fragments import LAYERS, MARTS, round2, silver_of

RATING_DISTRIBUTION_BY_PRODUCT = f"""
WITH {LAYERS}
SELECT asin,
       COUNT(*) FILTER (WHERE star_rating = 1) AS stars_1,
       COUNT(*) FILTER (WHERE star_rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE star_rating = 3) AS stars_3,
       COUNT(*) FILTER (WHERE star_rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE star_rating = 5) AS stars_5,
       COUNT(*) FILTER (WHERE star_rating IS NOT NULL AND star_rating NOT BETWEEN 1 AND 5)
         AS other_ratings,
       COUNT(*) FILTER (WHERE star_rating IS NULL) AS unrated
FROM keyed GROUP BY asin
"""

MONTHLY_RATING_TREND = f"""
WITH {LAYERS}
SELECT review_year, review_month, COUNT(star_rating) AS reviews,
       {round2('AVG(star_rating)')} AS avg_rating,
       {round2('COUNT(*) FILTER (WHERE star_rating <= 2) / NULLIF(COUNT(star_rating), 0) * 100.0')}
         AS rejection_rate_pct
FROM dated GROUP BY review_year, review_month
"""

TOP_PRODUCTS_PER_MONTH = f"""
WITH {MARTS},
ranked AS (
  SELECT review_year, review_month,
         CAST(ROW_NUMBER() OVER (PARTITION BY review_year, review_month
                                 ORDER BY monthly_reviews DESC, asin ASC NULLS LAST) AS INTEGER) AS rank,
         asin, monthly_reviews, monthly_avg_rating
  FROM monthly
)
SELECT * FROM ranked WHERE rank <= 10
"""

PRODUCT_ROLLING_RATING = f"""
WITH {LAYERS},
m AS (
  SELECT asin, review_year, review_month, review_year * 12 + review_month - 1 AS idx,
         COUNT(star_rating) AS n, SUM(star_rating) AS s
  FROM dated GROUP BY asin, review_year, review_month
)
SELECT a.asin, a.review_year, a.review_month,
       SUM(b.n)::BIGINT AS rolling_reviews,
       {round2('SUM(b.s)::DOUBLE / NULLIF(SUM(b.n), 0)')} AS rolling_avg
FROM m a JOIN m b ON a.asin IS NOT DISTINCT FROM b.asin AND b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.asin, a.review_year, a.review_month
"""

REVIEWER_COHORT_RETENTION = f"""
WITH {LAYERS},
act AS (SELECT DISTINCT customer_id, review_year * 12 + review_month - 1 AS m
        FROM dated WHERE customer_id IS NOT NULL),
coh AS (SELECT customer_id, MIN(m) AS c FROM act GROUP BY customer_id),
cnt AS (SELECT c, m - c AS months_since, COUNT(*) AS active
        FROM act JOIN coh USING (customer_id) GROUP BY c, m - c)
SELECT printf('%d-%02d', c // 12, c % 12 + 1) AS cohort, months_since::INTEGER AS months_since,
       active, (SELECT active FROM cnt z WHERE z.c = cnt.c AND z.months_since = 0) AS cohort_size
FROM cnt
"""

HELPFULNESS_BY_RATING = f"""
WITH {LAYERS}
SELECT star_rating, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE total_votes > 0 AND helpful_votes >= 0
                        AND helpful_votes <= total_votes) AS voted,
       AVG(helpful_votes::DOUBLE / total_votes) FILTER (
         WHERE total_votes > 0 AND helpful_votes >= 0 AND helpful_votes <= total_votes)
         AS helpful_share
FROM silver WHERE star_rating BETWEEN 1 AND 5
GROUP BY star_rating
"""

VERIFIED_PURCHASE_RATING_GAP = f"""
WITH {LAYERS},
g AS (
  SELECT asin,
         COUNT(star_rating) FILTER (WHERE verified_purchase = 'Y') AS verified_reviews,
         COUNT(star_rating) FILTER (WHERE verified_purchase = 'N') AS unverified_reviews,
         AVG(star_rating) FILTER (WHERE verified_purchase = 'Y') AS verified_avg,
         AVG(star_rating) FILTER (WHERE verified_purchase = 'N') AS unverified_avg
  FROM keyed WHERE verified_purchase IN ('Y', 'N') GROUP BY asin
)
SELECT *, verified_avg - unverified_avg AS gap FROM g
WHERE verified_reviews + unverified_reviews >= 15
"""

MARKETPLACE_KPIS = f"""
WITH {LAYERS},
per AS (
  SELECT marketplace, COUNT(star_rating) AS reviews,
         {round2('AVG(star_rating)')} AS avg_rating,
         COUNT(DISTINCT customer_id) AS reviewers
  FROM silver GROUP BY marketplace
)
SELECT code, country, COALESCE(reviews, 0)::BIGINT AS reviews, avg_rating,
       COALESCE(reviewers, 0)::BIGINT AS reviewers
FROM marketplaces LEFT JOIN per ON per.marketplace = marketplaces.code
"""

PRODUCT_TITLE_VARIANTS = f"""
WITH {LAYERS},
t AS (SELECT DISTINCT product_id, product_title FROM silver
      WHERE product_id IS NOT NULL AND product_title IS NOT NULL)
SELECT product_id, COUNT(*) AS titles,
       COUNT(DISTINCT lower(regexp_replace(product_title, '^\\s+|\\s+$', '', 'g'))) AS normalized_titles
FROM t GROUP BY product_id HAVING COUNT(*) >= 2
"""

REVIEWER_REPEAT_PRODUCT_REVIEWS = f"""
WITH {LAYERS}
SELECT customer_id, product_id, COUNT(DISTINCT review_id) AS reviews,
       MIN(review_date) AS first_date, MAX(review_date) AS last_date
FROM silver WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id HAVING COUNT(DISTINCT review_id) >= 2
"""

REVIEW_LENGTH_BY_RATING = f"""
WITH {LAYERS}
SELECT star_rating, COUNT(*) AS reviews,
       AVG(len(list_filter(regexp_split_to_array(review_body, '[ \\t\\n\\r]+'), lambda w: w <> '')))
         AS avg_words,
       MAX(length(review_body))::INTEGER AS max_chars
FROM silver WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL
GROUP BY star_rating
"""

NEW_PRODUCTS_PER_MONTH = f"""
WITH {MARTS}
SELECT CAST(year(first_review_date) AS INTEGER) AS first_year,
       CAST(month(first_review_date) AS INTEGER) AS first_month,
       COUNT(*) AS new_products
FROM products WHERE asin IS NOT NULL AND first_review_date IS NOT NULL
GROUP BY ALL
"""

PRODUCT_RATING_BAYESIAN_AVERAGE = f"""
WITH {LAYERS},
m AS (SELECT AVG(star_rating) AS m FROM keyed)
SELECT asin, COUNT(star_rating) AS ratings,
       (10.0 * (SELECT m FROM m) + SUM(star_rating)) / (10.0 + COUNT(star_rating)) AS bayes_rating
FROM keyed GROUP BY asin HAVING COUNT(star_rating) >= 1
"""

APPROX_HEAVY_HITTER_PRODUCTS = f"""
WITH {LAYERS},
c AS (SELECT asin, COUNT(star_rating) AS count_est FROM keyed GROUP BY asin)
SELECT asin, count_est FROM c
WHERE count_est >= 0.01 * (SELECT COUNT(star_rating) FROM keyed)
"""

DISTINCT_REVIEWERS_PER_PRODUCT = f"""
WITH {LAYERS}
SELECT asin, COUNT(DISTINCT customer_id) AS reviewers_est FROM keyed GROUP BY asin
"""

RATING_CUBE = f"""
WITH {LAYERS},
rows AS (SELECT *, year(review_date)::INTEGER AS review_year FROM silver)
SELECT GROUPING(marketplace) = 0 AS by_marketplace, GROUPING(review_year) = 0 AS by_year,
       GROUPING(verified_purchase) = 0 AS by_verified, marketplace, review_year, verified_purchase,
       COUNT(star_rating) AS total_reviews, {round2('AVG(star_rating)')} AS avg_rating,
       {round2('COUNT(*) FILTER (WHERE star_rating <= 2) / NULLIF(COUNT(star_rating), 0) * 100.0')}
         AS rejection_rate_pct,
       COUNT(DISTINCT customer_id) AS reviewers
FROM rows GROUP BY CUBE (marketplace, review_year, verified_purchase)
"""

REJECTION_SURGES = f"""
WITH rejected AS (
  SELECT * FROM ({silver_of('raw_reviews')} UNION ALL {silver_of('latest_reviews')})
  WHERE star_rating <= 2 AND product_id IS NOT NULL AND review_date IS NOT NULL
),
weeks AS (
  SELECT product_id, date_trunc('week', review_date)::DATE AS week_start,
         COUNT(DISTINCT review_id) AS rejections, COUNT(DISTINCT customer_id) AS reviewers
  FROM rejected GROUP BY ALL
),
compared AS (
  SELECT w.*, COALESCE((SELECT SUM(b.rejections) FROM weeks b
                        WHERE b.product_id = w.product_id AND b.week_start < w.week_start
                          AND b.week_start >= w.week_start - 364), 0) AS before
  FROM weeks w
)
SELECT product_id, week_start, rejections, reviewers, before / 52 AS usual_per_week
FROM compared WHERE rejections >= 10 AND rejections * 52 >= 5 * before
"""

_LATEST = f"SELECT * FROM ({LATEST_REVIEW_VERSIONS})"

RATING_SHOWN_BEFORE = f"""
WITH latest AS ({_LATEST}), dump AS ({silver_of('raw_reviews')}),
ratings AS (
  SELECT asin, unixReviewTime AS t, NULL::DATE AS d, star_rating AS r FROM latest WHERE star_rating IS NOT NULL
  UNION ALL
  SELECT product_id, NULL, review_date, star_rating FROM dump
  WHERE star_rating IS NOT NULL AND review_date IS NOT NULL
)
SELECT f.asin, f.reviewerID, f.unixReviewTime, any_value(f.star_rating) AS star_rating,
       COUNT(b.r) AS earlier_ratings, {round2('AVG(b.r)')} AS avg_before
FROM latest f LEFT JOIN ratings b ON b.asin = f.asin
  AND (b.t < f.unixReviewTime OR b.d < (to_timestamp(f.unixReviewTime) AT TIME ZONE 'UTC')::DATE)
WHERE f.star_rating IS NOT NULL
GROUP BY f.asin, f.reviewerID, f.unixReviewTime
"""

REVIEW_BURSTS = f"""
WITH latest AS ({_LATEST}),
marked AS (
  SELECT *, COALESCE(unixReviewTime - LAG(unixReviewTime) OVER w > 3600, true)::INTEGER AS opens
  FROM latest WINDOW w AS (PARTITION BY asin ORDER BY unixReviewTime, reviewerID)
),
runs AS (
  SELECT *, SUM(opens) OVER (PARTITION BY asin ORDER BY unixReviewTime, reviewerID ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)
SELECT asin, timezone('UTC', to_timestamp(MIN(unixReviewTime))) AS started_at,
       timezone('UTC', to_timestamp(MAX(unixReviewTime))) AS ended_at,
       COUNT(*) AS reviews, COUNT(DISTINCT reviewerID) AS reviewers, {round2('AVG(star_rating)')} AS avg_rating
FROM runs GROUP BY asin, run HAVING COUNT(DISTINCT reviewerID) >= 3
"""

REJECTION_REASON_WORDS = f"""
WITH {LAYERS},
rows AS (
  SELECT row_number() OVER () AS id, product_id, star_rating <= 2 AS rejection,
         list_distinct(list_transform(list_concat(
           regexp_extract_all(COALESCE(review_headline, ''), '[\\p{{L}}\\p{{N}}]+'),
           regexp_extract_all(COALESCE(review_body, ''), '[\\p{{L}}\\p{{N}}]+')), lambda x: lower(x))) AS words
  FROM silver WHERE star_rating IS NOT NULL AND product_id IS NOT NULL
),
products AS (
  SELECT product_id, COUNT(*) FILTER (WHERE rejection) AS bad, COUNT(*) FILTER (WHERE NOT rejection) AS good
  FROM rows GROUP BY product_id HAVING COUNT(*) >= 15
),
words AS (
  SELECT product_id, word, COUNT(*) FILTER (WHERE rejection) AS b, COUNT(*) FILTER (WHERE NOT rejection) AS g
  FROM (SELECT product_id, rejection, unnest(words) AS word FROM rows) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY b * good - g * bad DESC, word) AS rank
  FROM words JOIN products USING (product_id) WHERE bad > 0 AND good > 0 AND b * good > g * bad
)
SELECT product_id, rank::INTEGER AS rank, word, b AS rejections_with_word, b / bad - g / good AS lift
FROM ranked WHERE rank <= 10
"""

REVIEWER_REACH = f"""
WITH {LAYERS},
questions AS (
  SELECT m AS marketplace, p.a || '-01' AS from_month, p.b || '-12' AS to_month
  FROM (SELECT code AS m FROM marketplaces UNION ALL SELECT 'all'),
       (SELECT unnest(list_concat(list_transform(range(2000, 2024), lambda y: {{'a': y, 'b': y}}),
                                  [{{'a': 2000, 'b': 2023}}])) AS p)
)
SELECT q.marketplace, from_month, to_month, COUNT(DISTINCT customer_id) AS reviewers_est
FROM questions q LEFT JOIN dated d
  ON (q.marketplace = 'all' OR q.marketplace = d.marketplace)
     AND strftime(review_date, '%Y-%m') BETWEEN from_month AND to_month
GROUP BY ALL
"""
