"""JSON-lines feed jobs: parsing, quarantine, batching, appending, drift,
lag, the unified review table, the feed mart and the latest-version merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from bookpulse import tables
from bookpulse.functions import strict_date
from bookpulse.operators import feed as feed_ops
from bookpulse.operators import marts
from bookpulse.plans import layers
from bookpulse.schemas import FEED_RECORD, FEED_RECORD_COLUMNS
from bookpulse.session import run_dir
from bookpulse.sources import batches, jsonl, keyed_table, parquet, union

BATCH_COLUMNS = ["line_id", "batch_id", *FEED_RECORD_COLUMNS]
FILE_BATCH_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                                *FEED_RECORD.fields, StructField("batch_id", IntegerType())])


def feed_records(spark: SparkSession, base: str,
                 keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Records of every accepted feed line, parsed against the declared schema."""
    return jsonl.jsonl_scan(tables.feed_lines(spark, base), keep=keep)


def jsonl_scan(spark: SparkSession, base: str) -> DataFrame:
    """Records of every accepted feed line, with their line id."""
    return feed_records(spark, base)


def feed_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are neither blank nor one JSON object, raw text kept."""
    return jsonl.rejected_lines(tables.feed_lines(spark, base)).select(
        "line_id", "file_name", "line_no", "received_at", "line")


def jsonl_infer(spark: SparkSession, base: str) -> DataFrame:
    """Accepted feed lines read with a schema inferred from every record."""
    text_path = run_dir(spark, "feed-text")
    jsonl.write_json_text(jsonl.accepted_text(tables.feed_lines(spark, base)), text_path)
    return jsonl.jsonl_infer(spark, text_path)


def quarantine_rejected(spark: SparkSession, base: str, path: str) -> None:
    """Append rejected lines (id and text) to a quarantine table."""
    rejected = jsonl.rejected_lines(tables.feed_lines(spark, base)).select(
        "line_id", "file_name", "line_no", "received_at", "line")
    parquet.parquet_append(rejected, path)


def write_feed_batches(spark: SparkSession, base: str, batches_path: str,
                       quarantine_path: str | None = None, max_rows: int = 100_000) -> None:
    """Parse the feed, quarantine rejected lines, write numbered record batches."""
    if quarantine_path is not None:
        quarantine_rejected(spark, base, quarantine_path)
    records = feed_records(spark, base, keep=("line_id", "received_at"))
    numbered = batches.number_batches(records, max_rows).drop("received_at")
    batches.write_batches(numbered, batches_path, max_rows)


def batch_split(spark: SparkSession, base: str, max_rows: int = 100_000) -> DataFrame:
    """Write the feed's records as numbered batches; report records per batch."""
    path = run_dir(spark, "feed-batches")
    write_feed_batches(spark, base, path, max_rows=max_rows)
    written = batches.batch_range_scan(spark, path, 1, 2 ** 31 - 1)
    return written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))


def feed_to_bronze_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batch the feed (rejected lines to a quarantine) and read every batch back."""
    path = run_dir(spark, "feed-batches")
    write_feed_batches(spark, base, path, quarantine_path=run_dir(spark, "feed-quarantine"))
    return batches.batch_range_scan(spark, path, 1, 2 ** 31 - 1).select(*BATCH_COLUMNS)


def batch_range_scan(spark: SparkSession, base: str, start: int = 1, end: int = 89) -> DataFrame:
    """Batch the feed, then read batches ``start``..``end`` as one table."""
    path = run_dir(spark, "feed-batches")
    write_feed_batches(spark, base, path)
    return batches.batch_range_scan(spark, path, start, end).select(*BATCH_COLUMNS)


def append_batch_range(spark: SparkSession, batches_path: str, union_path: str,
                       start: int = 1, end: int = 89) -> DataFrame:
    """Append batches ``start``..``end`` to the union table, duplicates kept.

    One scan of the range and one append; returns the appended rows.
    Batches whose column sets differ unite by name.
    """
    rows = batches.batch_range_scan(spark, batches_path, start, end).select(*BATCH_COLUMNS)
    parquet.parquet_append(rows, union_path)
    return rows


def batch_range_to_silver_union(spark: SparkSession, base: str, start: int = 1,
                                end: int = 89) -> DataFrame:
    """Batch the feed and append a batch range to a new union table; read it back."""
    batches_path = run_dir(spark, "feed-batches")
    union_path = run_dir(spark, "reviews-cleaned")
    write_feed_batches(spark, base, batches_path)
    append_batch_range(spark, batches_path, union_path, start, end)
    return parquet.parquet_scan(spark, union_path).select(*BATCH_COLUMNS)


def resume_batch_append(spark: SparkSession, batches_path: str, union_path: str,
                        log_path: str, start: int = 1, end: int = 89) -> DataFrame:
    """Land batches ``start``..``end`` in the union table exactly once, across restarts.

    Batches recorded in the progress log are skipped.  The remaining ones
    are written in one job that replaces their ``batch_id`` folders
    (dynamic partition overwrite), so a batch written partly before a stop
    is replaced rather than added to.  Only after that job commits are the
    batches recorded as landed.  Returns the union table.
    """
    done = batches.landed_batches(spark, log_path)
    pending = batches.batch_range_scan(spark, batches_path, start, end)
    if done is not None:
        pending = pending.join(done.distinct(), "batch_id", "left_anti")
    pending = pending.select(*BATCH_COLUMNS)
    parquet.partitions_overwrite(pending, union_path, ["batch_id"])
    newly = pending.select("batch_id").distinct()
    parquet.parquet_append(newly, log_path)
    return (spark.read.schema(batches.BATCH_SCHEMA).option("basePath", union_path)
            .parquet(union_path).select(*BATCH_COLUMNS))


def append_feed_lines(lines: DataFrame, table: str, max_rows: int = 100_000) -> DataFrame:
    """Append the records of feed lines to a table whose columns follow the records' keys; return the table.

    Accepted lines are numbered into batches and kept as JSON text in
    ``batch_id`` folders (the Bronze form of the feed).  Reading that folder
    infers one schema over every batch, which is the union of the batches'
    own schemas with each column at its widest type, so a single scan
    unites all batches by name.  Further appends may bring other columns and
    types; appending the same lines again doubles their rows.
    """
    spark = lines.sparkSession
    text_path = run_dir(spark, "feed-json-batches")
    accepted = jsonl.accepted_text(lines, keep=("line_id", "received_at"))
    numbered = batches.number_batches(accepted, max_rows).select("batch_id", "value")
    jsonl.write_json_text(numbered, text_path, partition_by=("batch_id",))
    united = jsonl.jsonl_infer(spark, text_path)
    ordered = united.select("batch_id", *[jsonl.quoted(c) for c in united.columns if c != "batch_id"])
    union.append_rows(ordered, table)
    return union.read_appended(united.sparkSession, table)


def batch_append(spark: SparkSession, base: str, max_rows: int = 100_000) -> DataFrame:
    """Append the feed's batches, whose inferred schemas drift, to one new table by column name."""
    return append_feed_lines(tables.feed_lines(spark, base), run_dir(spark, "feed-union"), max_rows)


def batch_feed_files(spark: SparkSession, files: str, batches_path: str, quarantine_path: str,
                     max_rows: int = 100_000) -> DataFrame:
    """Turn a folder of gzip JSON-lines files into numbered record batches; return the batches.

    Records are numbered by file name (in code-point order) and position in
    the file, so the batches don't depend on how the files were read.  Rejected
    lines go to the quarantine with file name, position and text.
    """
    records, rejected = jsonl.scan_feed_files(spark, files, run_dir(spark, "feed-parsed"))
    parquet.parquet_append(rejected, quarantine_path)
    numbered = batches.number_batches(records, max_rows, order=("file_name", "line_no"))
    batches.write_batches(numbered, batches_path, max_rows)
    return batches.batch_range_scan(spark, batches_path, 1, 2 ** 31 - 1, FILE_BATCH_SCHEMA).select(
        "file_name", "line_no", "batch_id", *FEED_RECORD_COLUMNS)


def feed_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file, top-level key and JSON value type: how many records carry them."""
    accepted = jsonl.accepted_text(tables.feed_lines(spark, base), keep=("file_name",))
    return feed_ops.feed_schema_drift(accepted)


def feed_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC arrival day: records and exact median and 95th-percentile lag."""
    records = feed_records(spark, base, keep=("line_id", "received_at"))
    return feed_ops.feed_arrival_lag(records)


def unified_review_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows of the dump and feed records in one review table."""
    return feed_ops.unified_reviews(layers.silver(spark, base), feed_records(spark, base))


def product_source_rating_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per product rated in both the dump and the feed: each source's ratings and mean, and the gap."""
    return feed_ops.product_source_rating_gap(
        feed_ops.unified_reviews(layers.silver(spark, base), feed_records(spark, base)))


def feed_product_mart(records: DataFrame) -> DataFrame:
    """Product mart of feed records (asin key, feed rating, strictly parsed date)."""
    return marts.feed_product_metrics(
        records.select("asin", "star_rating", strict_date("review_date").alias("review_date")))


def feed_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Write the feed's product mart as Parquet and read it back."""
    path = run_dir(spark, "feed-gold")
    parquet.parquet_overwrite(feed_product_mart(feed_records(spark, base)), path)
    return parquet.parquet_scan(spark, path)


def upsert_latest_reviews(records: DataFrame, table_path: str, quarantine_path: str,
                          load: str) -> DataFrame:
    """Merge a named load of feed records into the stored latest-version review table.

    Records with a NULL key part go to the load's folder of the quarantine
    instead.  Only hash buckets with keys of the load are rewritten; a load
    merged before changes nothing.  Returns the table.
    """
    unkeyed = feed_ops.null_key_records(records).withColumn("load", F.lit(load))
    parquet.partitions_overwrite(unkeyed, quarantine_path, ["load"])
    return keyed_table.merge_load(feed_ops.merge_latest(None, records), table_path,
                                  feed_ops.UPSERT_KEY, load, feed_ops.merge_latest_tables)


def feed_upsert_latest_review(spark: SparkSession, base: str) -> DataFrame:
    """Merge every feed record into a new latest-version review table; read it back."""
    records = feed_records(spark, base, keep=("line_id", "received_at"))
    return upsert_latest_reviews(records, run_dir(spark, "feed-latest"),
                                 run_dir(spark, "feed-key-quarantine"), "feed")


def latest_feed_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Key and rating of each feed review's latest version, computed without storing it."""
    return feed_ops.latest_versions_of(feed_records(spark, base, keep=("line_id", "received_at")), ["star_rating"])


def stream_feed_dedup_batch(spark: SparkSession, base: str) -> DataFrame:
    """First arrival and copies of each distinct accepted line (batch form)."""
    accepted = jsonl.accepted_text(tables.feed_lines(spark, base), keep=("line_id", "received_at"))
    return feed_ops.first_arrivals(accepted)
