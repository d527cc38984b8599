"""Bronze to Silver: typing and filtering of raw review rows.

Every step is a narrow projection or filter, so the whole Silver build is
one stage with no shuffle; Catalyst collapses the chain into a single
projection over the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import blank_to_null, int_part, strict_date
from bookpulse.schemas import BRONZE_COLUMNS, COUNT_COLUMNS


def as_landed(raw: DataFrame) -> DataFrame:
    """Raw string rows as a landed tab-separated file reads them: empty text is NULL."""
    return raw.select([blank_to_null(c).alias(c) for c in raw.columns])


def cast_counts(df: DataFrame) -> DataFrame:
    """``star_rating``, ``helpful_votes`` and ``total_votes`` as INT.

    The integer part of a numeric text is kept (``"4.7"`` is 4); anything
    unreadable, or outside the INT range, is NULL.  Values are not range
    checked: 0, 9 and -1 stay.
    """
    return df.withColumns({c: int_part(c) for c in COUNT_COLUMNS if c in df.columns})


def parse_review_date(df: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """``review_date`` as DATE; anything but an exact, real yyyy-MM-dd is NULL."""
    if fmt != "yyyy-MM-dd":
        return df.withColumn("review_date", F.try_to_date("review_date", fmt))
    return df.withColumn("review_date", strict_date("review_date"))


def stamp_ingestion(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: one instant shared by every row of the run.

    ``current_timestamp()`` is evaluated once per query, so all rows agree;
    pass ``at`` for repeatable runs.
    """
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_timestamp", stamp)


def require_review_id(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL ``review_id``; nothing is deduplicated."""
    return df.filter(F.col("review_id").isNotNull())


def conform_keys(df: DataFrame) -> DataFrame:
    """Add the mart key names ``asin`` and ``reviewerID`` where they are missing.

    ``asin`` copies ``product_id`` and ``reviewerID`` copies ``customer_id``,
    each only when the target is absent and the source is present; an
    existing column is left alone.
    """
    cols = set(df.columns)
    extra = {}
    if "asin" not in cols and "product_id" in cols:
        extra["asin"] = F.col("product_id")
    if "reviewerID" not in cols and "customer_id" in cols:
        extra["reviewerID"] = F.col("customer_id")
    return df.withColumns(extra) if extra else df


def add_review_period(df: DataFrame) -> DataFrame:
    """Add ``review_year`` and ``review_month`` (INT) of ``review_date``."""
    return df.withColumns({
        "review_year": F.year("review_date"),
        "review_month": F.month("review_date"),
    })


def require_period(df: DataFrame) -> DataFrame:
    """Keep rows that have both a review year and month."""
    return df.filter(F.col("review_year").isNotNull() & F.col("review_month").isNotNull())


def silver_reviews(landed: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver rows from landed Bronze rows: typed counts and date, stamped, with an id."""
    return (
        landed.select(*BRONZE_COLUMNS)
        .transform(cast_counts)
        .transform(parse_review_date)
        .transform(lambda d: stamp_ingestion(d, at))
        .transform(require_review_id)
    )
