"""Shared pieces of the reference SQL that states what each job returns.

The reference queries are written for DuckDB over views named after the
input tables (``raw_reviews``, ``feed_lines``, ``marketplaces``); tests
run them next to the Spark jobs and compare the rows.  These fragments
spell out the Bronze landing, the Silver typing and the marts once.
"""

from __future__ import annotations

BRONZE_COLUMNS = (
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes",
    "total_votes", "vine", "verified_purchase", "review_headline",
    "review_body", "review_date",
)

INT_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *$"


def int_part(col: str) -> str:
    """SQL for the integer part of a count text (NULL when unreadable)."""
    return (f"CASE WHEN regexp_matches({col}, '{INT_TEXT}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{INT_TEXT}', 1) AS INTEGER) END")


def strict_date(col: str) -> str:
    """SQL for a strict yyyy-MM-dd date (NULL otherwise)."""
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST({col} AS DATE) END")


def round2(expr: str) -> str:
    """Half-up rounding to two decimals of a double's shortest decimal text."""
    return f"ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE"


LANDED_SELECT = ",\n       ".join(f"NULLIF({c}, '') AS {c}" for c in BRONZE_COLUMNS)

_TYPED = []
for _c in BRONZE_COLUMNS:
    if _c in ("star_rating", "helpful_votes", "total_votes"):
        _TYPED.append(f"{int_part(_c)} AS {_c}")
    elif _c == "review_date":
        _TYPED.append(f"{strict_date(_c)} AS {_c}")
    else:
        _TYPED.append(_c)
SILVER_SELECT = ",\n       ".join(_TYPED)


def silver_of(load: str) -> str:
    """SQL for the Silver rows of a raw load."""
    return f"""SELECT {SILVER_SELECT}
  FROM (SELECT {LANDED_SELECT} FROM {load}) AS landed
  WHERE review_id IS NOT NULL"""


# CTEs: landed (Bronze as read back), silver, keyed (mart key names),
# dated (rows with a review period).
LAYERS = f"""landed AS (
  SELECT {LANDED_SELECT}
  FROM raw_reviews
),
silver AS (
  SELECT {SILVER_SELECT}
  FROM landed
  WHERE review_id IS NOT NULL
),
keyed AS (
  SELECT *, product_id AS asin, customer_id AS reviewerID FROM silver
),
dated AS (
  SELECT *, CAST(year(review_date) AS INTEGER) AS review_year,
         CAST(month(review_date) AS INTEGER) AS review_month
  FROM keyed WHERE review_date IS NOT NULL
)"""

PRODUCT_MART = f"""products AS (
  SELECT asin,
         COUNT(star_rating) AS total_reviews,
         {round2('AVG(star_rating)')} AS avg_rating,
         CAST(SUM(star_rating) AS BIGINT) AS sum_rating,
         {round2('COUNT(*) FILTER (WHERE star_rating <= 2) / NULLIF(COUNT(star_rating), 0) * 100.0')}
           AS rejection_rate_pct,
         MIN(review_date) AS first_review_date,
         MAX(review_date) AS last_review_date
  FROM keyed GROUP BY asin
)"""

MONTHLY_MART = f"""monthly AS (
  SELECT asin, review_year, review_month,
         COUNT(star_rating) AS monthly_reviews,
         {round2('AVG(star_rating)')} AS monthly_avg_rating
  FROM dated GROUP BY asin, review_year, review_month
)"""

REVIEWER_MART = f"""reviewers AS (
  SELECT reviewerID,
         COUNT(star_rating) AS total_reviews_written,
         COUNT(star_rating) AS total_reviews_by_reviewer,
         {round2('AVG(star_rating)')} AS avg_rating_given,
         MIN(review_date) AS first_active_date,
         MAX(review_date) AS last_active_date
  FROM keyed GROUP BY reviewerID
)"""

MARTS = f"""{LAYERS},
{PRODUCT_MART},
{MONTHLY_MART},
{REVIEWER_MART}"""

_EDGE_WS = "' \t\r\n'"
FEED_TRIM = f"trim(line, {_EDGE_WS})"


def _only_texts(path: str) -> str:
    """SQL that tests whether all values at a JSON path are strings or null."""
    return f"len(list_filter(json_type(j, '{path}'), lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0"


def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(j, {path})"
    if kind == "string":
        return f"CASE WHEN {t} <> 'NULL' THEN j->>{path} END AS {name}"
    if kind == "double":
        return (f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
                f"THEN CAST(j->>{path} AS DOUBLE) END AS {name}")
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>{path} AS BIGINT) END AS {name}"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(j->>{path} AS BOOLEAN) END AS {name}"
    if kind == "int_array":
        return f"CASE WHEN {t} = 'ARRAY' THEN TRY_CAST(j->'$.{name}' AS INTEGER[]) END AS {name}"
    if kind == "string_array":
        return (f"CASE WHEN {t} = 'ARRAY' AND {_only_texts(f'$.{name}[*]')} "
                f"THEN TRY_CAST(j->'$.{name}' AS VARCHAR[]) END AS {name}")
    if kind == "string_map":
        return (f"CASE WHEN {t} = 'OBJECT' AND {_only_texts(f'$.{name}.*')} "
                f"THEN TRY_CAST(j->'$.{name}' AS MAP(VARCHAR, VARCHAR)) END AS {name}")
    raise ValueError(kind)


# CTEs: lines (trimmed text and kind), records (accepted lines' fields).
FEED = f"""lines AS (
  SELECT line_id, file_name, line_no, timezone('UTC', received_at) AS received_at, line,
         {FEED_TRIM} AS t,
         CASE WHEN {FEED_TRIM} = '' THEN 'blank'
              WHEN json_valid({FEED_TRIM}) AND starts_with({FEED_TRIM}, '{{')
                THEN 'record'
              ELSE 'rejected' END AS kind
  FROM feed_lines
),
parsed AS (
  SELECT line_id, file_name, received_at, t, CAST(t AS JSON) AS j FROM lines WHERE kind = 'record'
),
records AS (
  SELECT line_id, file_name, received_at, t,
         {_json_field('asin', 'string')},
         {_json_field('reviewerID', 'string')},
         {_json_field('reviewerName', 'string')},
         {_json_field('star_rating', 'double')},
         {_json_field('votes', 'int_array')},
         {_json_field('vote', 'string')},
         {_json_field('verified', 'boolean')},
         {_json_field('review_date', 'string')},
         {_json_field('unixReviewTime', 'bigint')},
         {_json_field('summary', 'string')},
         {_json_field('reviewText', 'string')},
         {_json_field('style', 'string_map')},
         {_json_field('image', 'string_array')},
         {_json_field('vine', 'string')}
  FROM parsed
)"""

RECORD_COLUMNS = (
    "asin, reviewerID, reviewerName, star_rating, votes, vote, verified, review_date, "
    "unixReviewTime, summary, reviewText, style, image, vine"
)
