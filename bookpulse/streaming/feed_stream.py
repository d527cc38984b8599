"""Streaming jobs over arriving feed lines.

Sinks are exactly-once: append-only results use Spark's file sink, whose
commit log hides files of unfinished batches; keyed results are written
by ``foreachBatch`` into an ``epoch=<batch id>`` folder with dynamic
partition overwrite, so a batch replayed after a restart replaces its own
output.  The current keyed table is the latest epoch's row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bookpulse.functions import epoch_seconds_to_timestamp, pct, round2, strict_date
from bookpulse.sources import jsonl
from bookpulse.schemas import FEED_RECORD_COLUMNS

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

RECORD_COLUMNS = ["line_id", "received_at", *FEED_RECORD_COLUMNS]


BATCH_BYTES = 16 << 30


def read_feed_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Feed line rows as a stream, oldest files first, about ``batch_bytes`` of files per batch.

    Files are picked up directly in ``landing`` or in ``key=value``
    sub-folders (for example ``arrived=2024-01``), as Spark's file source
    lists them.
    """
    return (
        spark.readStream.schema(FEED_LINES)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def stream_records(lines: DataFrame) -> DataFrame:
    """Records of accepted lines, with ``line_id`` and ``received_at``."""
    return jsonl.jsonl_scan(lines, keep=("line_id", "received_at")).select(*RECORD_COLUMNS)


def stream_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines of a line stream, with their id, file and text."""
    return jsonl.rejected_lines(lines).select("line_id", "file_name", "line_no", "received_at", "line")


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def _finish(queries: Sequence[StreamingQuery], available_now: bool) -> None:
    if available_now:
        for q in queries:
            q.awaitTermination()


def file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Exactly-once append of a stream to a Parquet folder."""
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    return _run(writer, checkpoint, available_now)


def epoch_sink(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch into its own ``epoch=<id>`` folder, replaceable on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch").parquet(path)
        )
    writer = df.writeStream.foreachBatch(write).outputMode(output_mode)
    return _run(writer, checkpoint, available_now)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   schema: T.StructType | None = None,
                   snapshot_path: str | None = None) -> DataFrame:
    """The newest epoch's row for every key of an epoch-folder table.

    With ``snapshot_path`` (written by ``snapshot_latest``), only epochs
    newer than the snapshot are read, a partition filter on the epoch
    folders, so reads stay proportional to recent changes.
    """
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    if snapshot_path is not None:
        snap = spark.read.parquet(snapshot_path)
        since = snap.agg(F.max("epoch")).first()[0]
        if since is not None:
            df = df.filter(F.col("epoch") > F.lit(since)).unionByName(snap.select(*df.columns))
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return df.groupBy(*keys).agg(latest.alias("v")).select(
        *keys, *[F.col("v")[c].alias(c) for c in values])


def snapshot_latest(spark: SparkSession, changes_path: str, keys: Sequence[str],
                    snapshot_path: str, previous_snapshot: str | None = None) -> int | None:
    """Write the current row of every key, tagged with the newest epoch, to ``snapshot_path``.

    ``snapshot_path`` must be a new folder (the previous snapshot, if any,
    is read to build it).  Returns the epoch the snapshot covers.  Epoch
    folders up to that epoch are no longer read by ``latest_per_key`` with
    this snapshot; retiring them is left to the table's retention policy.
    """
    changes = spark.read.parquet(changes_path)
    last = changes.agg(F.max("epoch")).first()[0]
    if last is None:
        return None
    current = latest_per_key(spark, changes_path, keys, snapshot_path=previous_snapshot)
    current.withColumn("epoch", F.lit(last).cast("long")).write.mode("errorifexists").parquet(
        snapshot_path)
    return last


# --- jobs ---------------------------------------------------------------

def feed_to_silver(spark: SparkSession, landing: str, silver_path: str, quarantine_path: str,
                   checkpoint: str, available_now: bool = True,
                   batch_bytes: int = BATCH_BYTES) -> list[StreamingQuery]:
    """Append arriving records to the Silver feed table; rejected lines to a quarantine."""
    lines = read_feed_stream(spark, landing, batch_bytes)
    queries = [
        file_sink(stream_records(lines), silver_path, f"{checkpoint}/records", available_now),
        file_sink(stream_rejects(lines), quarantine_path, f"{checkpoint}/rejects", available_now),
    ]
    _finish(queries, available_now)
    return queries


def _product_components(records: DataFrame) -> DataFrame:
    r = F.col("star_rating")
    return (
        records.select("asin", "star_rating", strict_date("review_date").alias("review_date"))
        .groupBy("asin").agg(
            F.count(r).alias("n"), F.sum(r).alias("s"), F.count_if(r <= 2).alias("rej"),
            F.min("review_date").alias("first_review_date"),
            F.max("review_date").alias("last_review_date"),
        )
    )


def product_mart_from_components(state: DataFrame) -> DataFrame:
    """The feed product mart from exact per-product counts and sums."""
    n = F.col("n")
    return state.select(
        "asin", n.cast("long").alias("total_reviews"),
        round2(F.try_divide(F.col("s"), n)).alias("avg_rating"),
        F.col("s").alias("sum_rating"),
        round2(pct(F.col("rej"), n)).alias("rejection_rate_pct"),
        "first_review_date", "last_review_date",
    )


def product_metrics_stream(spark: SparkSession, landing: str, changes_path: str,
                           checkpoint: str, available_now: bool = True,
                           batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Keep per-product running components in streaming state; log each batch's updates.

    No watermark: a record is never dropped for being late, and the state
    holds one row per product.  The mart is ``current_product_metrics``.
    """
    lines = read_feed_stream(spark, landing, batch_bytes)
    q = epoch_sink(_product_components(stream_records(lines)), changes_path,
                   checkpoint, "update", available_now)
    _finish([q], available_now)
    return q


def current_product_metrics(spark: SparkSession, changes_path: str,
                            snapshot_path: str | None = None) -> DataFrame:
    """The feed product mart as of the last committed batch."""
    return product_mart_from_components(
        latest_per_key(spark, changes_path, ["asin"], snapshot_path=snapshot_path))


def late_flag(records: DataFrame, lateness_days: int = 30) -> DataFrame:
    """``event_time`` from ``unixReviewTime`` and ``late`` against the arrival time.

    Late when the event time is unknown or the arrival is more than
    ``lateness_days`` after it; exactly that gap is on time.
    """
    event_time = epoch_seconds_to_timestamp("unixReviewTime")
    gap = F.unix_micros("received_at") - F.unix_micros(event_time)
    limit = F.lit(lateness_days * 86_400 * 1_000_000)
    return records.select(
        "line_id", event_time.alias("event_time"), "received_at",
        F.coalesce(gap > limit, F.lit(True)).alias("late"), *[c for c in FEED_RECORD_COLUMNS],
    )


def late_review_split(spark: SparkSession, landing: str, on_time_path: str, late_path: str,
                      checkpoint: str, lateness_days: int = 30,
                      available_now: bool = True,
                      batch_bytes: int = BATCH_BYTES) -> list[StreamingQuery]:
    """On-time records to the Silver feed table, late ones to a quarantine table."""
    flagged = late_flag(stream_records(read_feed_stream(spark, landing, batch_bytes)), lateness_days)
    queries = [
        file_sink(flagged.filter(~F.col("late")), on_time_path, f"{checkpoint}/on_time", available_now),
        file_sink(flagged.filter(F.col("late")), late_path, f"{checkpoint}/late", available_now),
    ]
    _finish(queries, available_now)
    return queries


def monthly_windows_stream(spark: SparkSession, landing: str, changes_path: str,
                           checkpoint: str, watermark: str = "30 days",
                           available_now: bool = True,
                           batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Per product and UTC day of event time: rating count and sum, behind a watermark.

    Records whose event time is older than the watermark (the latest event
    time seen minus the delay) are dropped, and day windows the watermark
    has passed leave the state.  Days roll up exactly into calendar months
    in ``current_monthly_windows``.
    """
    records = stream_records(read_feed_stream(spark, landing, batch_bytes)).withColumn(
        "event_time", epoch_seconds_to_timestamp("unixReviewTime"))
    r = F.col("star_rating")
    daily = (
        records.filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .groupBy("asin", F.window("event_time", "1 day").alias("day"))
        .agg(F.count(r).alias("n"), F.sum(r).alias("s"), F.count(F.lit(1)).alias("records"))
        .select("asin", F.col("day.start").alias("day_start"), "n", "s", "records")
    )
    q = epoch_sink(daily, changes_path, checkpoint, "update", available_now)
    _finish([q], available_now)
    return q


def current_monthly_windows(spark: SparkSession, changes_path: str) -> DataFrame:
    """Per product and calendar month of event time: reviews and mean rating."""
    days = latest_per_key(spark, changes_path, ["asin", "day_start"])
    micros = F.unix_micros("day_start")
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    return (
        days.groupBy("asin", F.year(day).alias("event_year"), F.month(day).alias("event_month"))
        .agg(F.sum("n").cast("long").alias("reviews"), F.sum("s").alias("s"),
             F.sum("records").cast("long").alias("records"))
        .select("asin", "event_year", "event_month", "reviews",
                round2(F.try_divide(F.col("s"), F.col("reviews"))).alias("avg_rating"), "records")
    )


def dedup_stream(spark: SparkSession, landing: str, changes_path: str, checkpoint: str,
                 available_now: bool = True,
                 batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Per distinct trimmed line: earliest arrival and copies, kept in streaming state.

    State is keyed by the SHA-256 of the trimmed text rather than the text
    itself, so it stays small however long the lines are.
    """
    accepted = jsonl.accepted_text(read_feed_stream(spark, landing, batch_bytes), keep=("line_id", "received_at"))
    first = F.min_by(F.struct("received_at", "line_id"), F.struct("received_at", "line_id"))
    grouped = (
        accepted.select(F.sha2("value", 256).alias("text_key"), "line_id", "received_at")
        .groupBy("text_key").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("text_key", F.col("f.line_id").alias("line_id"),
                F.col("f.received_at").alias("received_at"), "copies")
    )
    q = epoch_sink(grouped, changes_path, checkpoint, "update", available_now)
    _finish([q], available_now)
    return q


def current_first_arrivals(spark: SparkSession, changes_path: str) -> DataFrame:
    """First arrival and copy count of each distinct accepted line so far."""
    return latest_per_key(spark, changes_path, ["text_key"]).select("line_id", "received_at", "copies")
