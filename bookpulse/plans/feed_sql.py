"""Reference SQL (DuckDB) for the feed jobs."""

from bookpulse.plans.sql_fragments import (FEED, LAYERS, RECORD_COLUMNS, int_part, round2,
                                           strict_date)

FEED_REJECTED_LINES = f"""
WITH {FEED}
SELECT line_id, file_name, line_no, received_at, line FROM lines WHERE kind = 'rejected'
"""

BATCH_RECORD_COUNTS = f"""
WITH {FEED}
SELECT CAST(1 + (n - 1) // 100000 AS INTEGER) AS batch_id, COUNT(*) AS records
FROM (SELECT ROW_NUMBER() OVER (ORDER BY received_at, line_id) AS n FROM records)
GROUP BY ALL
"""

FEED_ARRIVAL_LAG = f"""
WITH {FEED},
lag AS (
  SELECT CAST(received_at AS DATE) AS arrival_day,
         epoch_us(received_at) / 1e6 - unixReviewTime::DOUBLE AS lag_seconds
  FROM records WHERE unixReviewTime IS NOT NULL
)
SELECT arrival_day, COUNT(*) AS records,
       quantile_cont(lag_seconds, 0.5) AS p50_lag_seconds,
       quantile_cont(lag_seconds, 0.95) AS p95_lag_seconds
FROM lag GROUP BY arrival_day
"""

FEED_PRODUCT_MART = f"""
WITH {FEED},
r AS (SELECT asin, star_rating, {strict_date('review_date')} AS review_date FROM records)
SELECT asin, COUNT(star_rating) AS total_reviews,
       {round2('AVG(star_rating)')} AS avg_rating,
       SUM(star_rating) AS sum_rating,
       {round2('COUNT(*) FILTER (WHERE star_rating <= 2) / NULLIF(COUNT(star_rating), 0) * 100.0')}
         AS rejection_rate_pct,
       MIN(review_date) AS first_review_date, MAX(review_date) AS last_review_date
FROM r GROUP BY asin
"""

LATE_REVIEW_FLAGS = f"""
WITH {FEED}
SELECT line_id, make_timestamp(unixReviewTime * 1000000) AS event_time, received_at,
       COALESCE(epoch_us(received_at) - unixReviewTime * 1000000 > 30::BIGINT * 86400 * 1000000, TRUE)
         AS late
FROM records
"""

LATEST_REVIEW_VERSIONS = f"""
WITH {FEED},
k AS (SELECT * FROM records
      WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL)
SELECT asin, reviewerID, unixReviewTime,
       arg_max(star_rating, (received_at, line_id)) AS star_rating,
       arg_max(summary, (received_at, line_id)) AS summary,
       arg_max(reviewText, (received_at, line_id)) AS reviewText,
       MAX(received_at) AS received_at,
       arg_max(line_id, (received_at, line_id)) AS line_id,
       COUNT(*) AS versions
FROM k GROUP BY asin, reviewerID, unixReviewTime
"""

FIRST_ARRIVALS = f"""
WITH {FEED}
SELECT arg_min(line_id, (received_at, line_id)) AS line_id, MIN(received_at) AS received_at,
       COUNT(*) AS copies
FROM records GROUP BY t
"""

UNIFIED_REVIEW_SILVER = f"""
WITH {LAYERS}, {FEED}
SELECT 'tsv' AS source, product_id AS asin, customer_id AS reviewerID,
       star_rating::DOUBLE AS star_rating, review_date, helpful_votes, total_votes,
       CASE verified_purchase WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS verified,
       review_headline AS headline, review_body AS body
FROM silver
UNION ALL
SELECT 'feed', asin, reviewerID, star_rating, {strict_date('review_date')},
       CASE WHEN len(votes) = 2 THEN votes[1] ELSE {int_part('vote')} END,
       CASE WHEN len(votes) = 2 THEN votes[2] END,
       verified, summary, reviewText
FROM records
"""

FEED_SCHEMA_DRIFT = f"""
WITH {FEED},
kv AS (
  SELECT file_name, k AS key, json_type(j, '$."' || k || '"') AS jt,
         j->>('$."' || k || '"') AS raw
  FROM (SELECT file_name, j, unnest(json_keys(j)) AS k FROM parsed)
)
SELECT file_name, key,
       CASE jt WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
               ELSE CASE WHEN regexp_matches(raw, '^-?[0-9]+$') THEN 'integer' ELSE 'number' END
       END AS json_type,
       COUNT(*) AS records
FROM kv GROUP BY ALL
"""

JSONL_RECORDS = f"""
WITH {FEED}
SELECT line_id, {RECORD_COLUMNS} FROM records
"""

STREAMED_RECORDS = f"""
WITH {FEED}
SELECT line_id, received_at, {RECORD_COLUMNS} FROM records
"""

BATCHED_RECORDS = f"""
WITH {FEED}
SELECT line_id, CAST(1 + (ROW_NUMBER() OVER (ORDER BY received_at, line_id) - 1) // 100000
                     AS INTEGER) AS batch_id,
       {RECORD_COLUMNS}
FROM records
"""

BATCH_RANGE_1_TO_89 = f"""
SELECT * FROM ({BATCHED_RECORDS}) WHERE batch_id BETWEEN 1 AND 89
"""

PRODUCT_SOURCE_RATING_GAP = f"""
WITH u AS ({UNIFIED_REVIEW_SILVER}),
per AS (
  SELECT asin,
         COUNT(star_rating) FILTER (WHERE source = 'tsv') AS dump_ratings,
         AVG(star_rating) FILTER (WHERE source = 'tsv') AS dump_avg,
         COUNT(star_rating) FILTER (WHERE source = 'feed') AS feed_ratings,
         AVG(star_rating) FILTER (WHERE source = 'feed') AS feed_avg
  FROM u WHERE asin IS NOT NULL GROUP BY asin
)
SELECT *, dump_avg - feed_avg AS gap FROM per WHERE dump_ratings > 0 AND feed_ratings > 0
"""
