"""Streaming jobs: final state equals the batch answer, across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from bookpulse.plans import feed as feed_plans
from bookpulse.sources import jsonl
from bookpulse.streaming import feed_stream as fs

T0 = dt.datetime(2024, 1, 1)


def _feed(spark, n=240):
    # Made-up feed: ratings cycle, one line in ten is re-sent, some are junk.
    rows = []
    for i in range(n):
        at = T0 + dt.timedelta(hours=5 * i)
        event = int((at - dt.timedelta(days=(i % 50))).replace(tzinfo=dt.timezone.utc).timestamp())
        body = (f'{{"asin":"P{i % 7}","reviewerID":"A{i % 11}","star_rating":{i % 5 + 1},'
                f'"review_date":"2023-12-{i % 28 + 1:02d}","unixReviewTime":{event}}}')
        if i % 10 == 9:
            body = rows[-3][4]
        if i % 17 == 0:
            body = "junk"
        rows.append((i + 1, f"incoming/{at:%Y-%m-%d}/f.jsonl.gz", i + 1, at, body))
    return spark.createDataFrame(rows, fs.FEED_LINES)


def _land(df, landing, lo, hi):
    part = df.filter((F.col("line_id") > lo) & (F.col("line_id") <= hi)).coalesce(1)
    part.write.mode("append").parquet(f"{landing}/part={lo}")


def _run_twice(spark, feed, job):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(feed, landing, 0, 100)
    job(landing)
    _land(feed, landing, 100, 10 ** 6)
    job(landing)


def test_stream_to_silver_lands_each_line_once(spark):
    feed = _feed(spark)
    out, quarantine, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("s-", "q-", "c-"))
    _run_twice(spark, feed, lambda landing: fs.feed_to_silver(spark, landing, out, quarantine, ckpt))
    got = Counter(r["line_id"] for r in spark.read.parquet(out).collect())
    want = Counter(r["line_id"] for r in jsonl.jsonl_scan(feed).collect())
    assert got == want
    assert spark.read.parquet(quarantine).count() == jsonl.rejected_lines(feed).count()


def test_stream_product_mart_equals_batch_mart(spark):
    feed = _feed(spark)
    changes, ckpt = tempfile.mkdtemp(prefix="ch-"), tempfile.mkdtemp(prefix="c-")
    _run_twice(spark, feed, lambda landing: fs.product_metrics_stream(spark, landing, changes, ckpt))
    streamed = {tuple(r) for r in fs.current_product_metrics(spark, changes).collect()}
    batch = {tuple(r) for r in feed_plans.feed_product_mart(jsonl.jsonl_scan(feed)).collect()}
    assert streamed == batch


def test_stream_dedup_keeps_first_arrival(spark):
    feed = _feed(spark)
    changes, ckpt = tempfile.mkdtemp(prefix="ch-"), tempfile.mkdtemp(prefix="c-")
    _run_twice(spark, feed, lambda landing: fs.dedup_stream(spark, landing, changes, ckpt))
    got = {(r["line_id"], r["copies"]) for r in fs.current_first_arrivals(spark, changes).collect()}
    accepted = jsonl.accepted_text(feed, keep=("line_id", "received_at"))
    from bookpulse.operators.feed import first_arrivals
    want = {(r["line_id"], r["copies"]) for r in first_arrivals(accepted).collect()}
    assert got == want and any(c > 1 for _, c in got)


def test_late_split_covers_every_record_once(spark):
    feed = _feed(spark)
    on_time, late, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("o-", "l-", "c-"))
    _run_twice(spark, feed, lambda landing: fs.late_review_split(spark, landing, on_time, late, ckpt))
    a = spark.read.parquet(on_time)
    b = spark.read.parquet(late)
    assert a.filter(F.col("late")).count() == 0 and b.filter(~F.col("late")).count() == 0
    assert a.count() + b.count() == jsonl.jsonl_scan(feed).count()
    assert b.count() > 0


def test_watermark_drops_records_too_late(spark):
    # Made-up feed: two on-time reviews, then one whose event time lies far
    # behind the latest event time seen in an earlier micro-batch.
    def line(i, asin, event_day, rating, arrival_day):
        event = int(dt.datetime(2024, 1, event_day, tzinfo=dt.timezone.utc).timestamp())
        body = f'{{"asin":"{asin}","star_rating":{rating},"unixReviewTime":{event}}}'
        return (i, "incoming/f.jsonl.gz", i, dt.datetime(2024, 1, arrival_day), body)
    first = [line(1, "P", 1, 5, 1), line(2, "P", 25, 4, 25)]
    second = [line(3, "P", 2, 1, 26), line(4, "Q", 26, 3, 26)]
    landing = tempfile.mkdtemp(prefix="landing-")
    changes, ckpt = tempfile.mkdtemp(prefix="ch-"), tempfile.mkdtemp(prefix="c-")
    spark.createDataFrame(first, fs.FEED_LINES).coalesce(1).write.parquet(f"{landing}/part=a")
    fs.monthly_windows_stream(spark, landing, changes, ckpt, watermark="7 days")
    spark.createDataFrame(second, fs.FEED_LINES).coalesce(1).write.parquet(f"{landing}/part=b")
    fs.monthly_windows_stream(spark, landing, changes, ckpt, watermark="7 days")
    got = {(r["asin"], r["event_month"]): (r["reviews"], r["avg_rating"])
           for r in fs.current_monthly_windows(spark, changes).collect()}
    assert got == {("P", 1): (2, 4.5), ("Q", 1): (1, 3.0)}


def test_snapshot_keeps_the_current_mart(spark):
    feed = _feed(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    changes, ckpt = tempfile.mkdtemp(prefix="ch-"), tempfile.mkdtemp(prefix="c-")
    snap = tempfile.mkdtemp(prefix="snap-") + "/s1"
    _land(feed, landing, 0, 100)
    fs.product_metrics_stream(spark, landing, changes, ckpt)
    assert fs.snapshot_latest(spark, changes, ["asin"], snap) is not None
    _land(feed, landing, 100, 10 ** 6)
    fs.product_metrics_stream(spark, landing, changes, ckpt)
    with_snapshot = {tuple(r) for r in fs.current_product_metrics(spark, changes, snap).collect()}
    without = {tuple(r) for r in fs.current_product_metrics(spark, changes).collect()}
    assert with_snapshot == without
