"""Feed records: schema drift, arrival lag, the unified review table,
the latest-version merge and copy detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions import int_part, strict_date
from bookpulse.functions.jsonl import JSON_OPTIONS
from bookpulse.operators.ordering import exact_group_quantiles


def _json_type(variant_type: Column, raw: Column) -> Column:
    """JSON value type from a variant's type name and the value's own text."""
    t = variant_type
    return (
        F.when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(raw.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def _type_by_text(raw: Column) -> Column:
    """JSON value type judged by the value's text alone."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.startswith("{"), F.lit("object"))
        .when(raw.startswith("["), F.lit("array"))
        .when(raw.isin("true", "false"), F.lit("boolean"))
        .when(raw.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .when(raw.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), F.lit("number"))
        .otherwise(F.lit("string"))
    )


def feed_schema_drift(accepted: DataFrame) -> DataFrame:
    """Per feed file, key and JSON value type: how many records carry them.

    ``accepted`` holds ``file_name`` and the accepted record text as
    ``value``.  Each record is parsed twice, as variants (for the value
    type) and as text values (to tell integers from fractions, which a
    variant normalizes away).  Both list the keys in the order written, so
    a repeated key keeps all its values; it counts once per type.  A record
    with a nested object that repeats a key has no variants; its types are
    judged by the text, so there a quoted number counts as a number.
    """
    variants = F.map_entries(F.from_json("value", "map<string,variant>", JSON_OPTIONS))
    entries = accepted.select("file_name", F.arrays_zip(
        F.coalesce(variants, F.array()).alias("v"),
        F.map_entries(F.from_json("value", "map<string,string>", JSON_OPTIONS)).alias("s")).alias("e"))
    types = F.transform("e", lambda e: F.struct(
        e["s"]["key"].alias("key"),
        F.when(e["v"].isNull(), _type_by_text(e["s"]["value"])).otherwise(
            _json_type(F.schema_of_variant(e["v"]["value"]), e["s"]["value"])).alias("json_type")))
    return (
        entries.select("file_name", F.explode(F.array_distinct(types)).alias("t"))
        .select("file_name", "t.key", "t.json_type")
        .groupBy("file_name", "key", "json_type").agg(F.count(F.lit(1)).alias("records"))
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def event_lag(records: DataFrame) -> DataFrame:
    """``lag_seconds`` = arrival minus event time, as a double."""
    arrived = F.unix_micros("received_at").cast("double") / F.lit(1e6)
    return records.filter(F.col("unixReviewTime").isNotNull()).withColumn(
        "lag_seconds", arrived - F.col("unixReviewTime").cast("double"))


def feed_arrival_lag(records: DataFrame) -> DataFrame:
    """Per UTC arrival day: records, median and 95th-percentile lag (exact)."""
    lagged = event_lag(records).withColumn("arrival_day", utc_day(F.col("received_at")))
    return exact_group_quantiles(
        lagged, ["arrival_day"], "lag_seconds", [0.5, 0.95],
        ["p50_lag_seconds", "p95_lag_seconds"])


def unified_reviews(silver: DataFrame, feed_records: DataFrame) -> DataFrame:
    """One review table over the TSV path (source 'tsv') and the feed ('feed')."""
    vp = F.col("verified_purchase")
    tsv = silver.select(
        F.lit("tsv").alias("source"),
        F.col("product_id").alias("asin"),
        F.col("customer_id").alias("reviewerID"),
        F.col("star_rating").cast("double").alias("star_rating"),
        "review_date",
        "helpful_votes", "total_votes",
        F.when(vp == "Y", F.lit(True)).when(vp == "N", F.lit(False)).alias("verified"),
        F.col("review_headline").alias("headline"),
        F.col("review_body").alias("body"),
    )
    two = F.size("votes") == 2
    feed = feed_records.select(
        F.lit("feed").alias("source"),
        "asin", "reviewerID", "star_rating",
        strict_date("review_date").alias("review_date"),
        F.when(two, F.get(F.col("votes"), 0)).otherwise(int_part("vote")).alias("helpful_votes"),
        F.when(two, F.get(F.col("votes"), 1)).alias("total_votes"),
        "verified",
        F.col("summary").alias("headline"),
        F.col("reviewText").alias("body"),
    )
    return tsv.unionByName(feed)


UPSERT_KEY = ("asin", "reviewerID", "unixReviewTime")
UPSERT_VALUES = ("star_rating", "summary", "reviewText", "received_at", "line_id")


def null_key_condition() -> Column:
    """True when any part of the merge key is NULL."""
    cond = F.lit(False)
    for k in UPSERT_KEY:
        cond = cond | F.col(k).isNull()
    return cond


def null_key_records(records: DataFrame) -> DataFrame:
    """Records that cannot be merged because a key part is NULL."""
    return records.filter(null_key_condition())


def latest_versions_of(records: DataFrame, values: Sequence[str]) -> DataFrame:
    """The merge key and only these ``values`` of each review's latest version.

    Gives the rows of ``merge_latest(None, records)`` without carrying the
    review texts through the shuffle and its sorts.
    """
    latest = F.max_by(F.struct(*values), F.struct("received_at", "line_id"))
    return (records.filter(~null_key_condition()).groupBy(*UPSERT_KEY).agg(latest.alias("v"))
            .select(*UPSERT_KEY, "v.*"))


def merge_latest(table: DataFrame | None, records: DataFrame) -> DataFrame:
    """Merge records into the latest-version review table.

    One row per key: the fields of the version with the latest arrival
    (ties: larger ``line_id``), and ``versions`` counting every record seen.
    ``table`` is an earlier result of this function (or None); because the
    winner is a maximum under a total order and versions add up, any
    grouping or order of merges gives the same table.
    """
    seen = records.filter(~null_key_condition()).select(
        *UPSERT_KEY, *UPSERT_VALUES, F.lit(1).cast("long").alias("versions"))
    return _latest_versions(seen) if table is None else merge_latest_tables(table, seen)


def merge_latest_tables(table: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two latest-version review tables into one."""
    return _latest_versions(table.unionByName(other))


def _latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*UPSERT_VALUES), F.struct("received_at", "line_id"))
    return (
        versions.groupBy(*UPSERT_KEY)
        .agg(latest.alias("v"), F.sum("versions").alias("versions"))
        .select(*UPSERT_KEY, *[F.col("v")[c].alias(c) for c in UPSERT_VALUES], "versions")
    )


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per distinct trimmed line text: its first arrival and copies.

    ``accepted`` holds ``value`` (trimmed text), ``line_id`` and
    ``received_at``.  Lines are keyed by the SHA-256 of their text, so the
    shuffle carries 32 bytes per line rather than the line, and copies of
    one text fold together in the partial aggregation before it.
    """
    first = F.min_by(F.struct("received_at", "line_id"), F.struct("received_at", "line_id"))
    return (
        accepted.select(F.sha2("value", 256).alias("text_key"), "line_id", "received_at")
        .groupBy("text_key").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("f.line_id").alias("line_id"), F.col("f.received_at").alias("received_at"),
                "copies")
    )


def product_source_rating_gap(unified: DataFrame) -> DataFrame:
    """Per product rated in both the dump and the feed: ratings and mean rating of
    each source, and the gap between the means (dump minus feed).

    A consistency check between the two ingestion paths: one grouped
    aggregation over the unified review table, no join.
    """
    r = F.col("star_rating")
    tsv, feed = F.col("source") == "tsv", F.col("source") == "feed"
    per = unified.filter(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.when(tsv, r)).alias("dump_ratings"),
        F.avg(F.when(tsv, r)).alias("dump_avg"),
        F.count(F.when(feed, r)).alias("feed_ratings"),
        F.avg(F.when(feed, r)).alias("feed_avg"),
    )
    return (per.filter((F.col("dump_ratings") > 0) & (F.col("feed_ratings") > 0))
            .withColumn("gap", F.col("dump_avg") - F.col("feed_avg")))
