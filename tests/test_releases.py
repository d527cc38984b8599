"""Releases: marts switch together, and a run stopped at any write leaves the earlier state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from bookpulse.operators import clean
from bookpulse.plans import corrections, gold, publish
from bookpulse.schemas import MART_SCHEMAS
from bookpulse.sources import parquet, releases, views
from rows import DIRTY, raw


def silver(spark, rows):
    return clean.silver_reviews(clean.as_landed(raw(spark, rows)))


def contents(spark, folder):
    return {m: sorted(map(str, views.read_mart(spark, folder, m).collect())) for m in gold.MARTS}


def stop_at_write(monkeypatch, n):
    """Make the n-th Parquet write of the next run fail after it has written its files."""
    write, calls = DataFrameWriter.parquet, []

    def failing(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        calls.append(path)
        if len(calls) == n and not path.endswith("/log"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)


# Corrections made up for the test: another rating, another product, a new last date, and a new review.
CORRECTIONS = [
    dict(review_id="r2", product_id="A", customer_id="u2", star_rating="5", review_date="2023-01-20"),
    dict(review_id="r4", product_id="B", customer_id="u3", star_rating="4", review_date="2023-03-05"),
    dict(review_id="r7", product_id="A", customer_id=None, star_rating="3", review_date="2023-01-01"),
    dict(review_id="r9", product_id="D", customer_id="u9", star_rating="1", review_date="2024-01-01"),
    dict(review_id="r9", product_id="D", customer_id="u9", star_rating="1", review_date="2024-01-01"),
]


@pytest.mark.parametrize("n", range(1, 6))
def test_stopped_correction_is_invisible_and_can_be_rerun(spark, tmp_path, monkeypatch, n):
    store = str(tmp_path)
    first = corrections.merge_corrected_load(spark, store, silver(spark, DIRTY), "first")
    before = contents(spark, first)
    with monkeypatch.context() as patch:
        stop_at_write(patch, n)
        with pytest.raises(RuntimeError):
            corrections.merge_corrected_load(spark, store, silver(spark, CORRECTIONS), "second")
    assert contents(spark, releases.current(spark, store)) == before
    assert corrections.current_silver(spark, store).count() == len(DIRTY) - 1
    for _ in range(2):
        second = corrections.merge_corrected_load(spark, store, silver(spark, CORRECTIONS), "second")
        assert releases.current(spark, store) == second and len(releases.history(spark, store)) == 2
    ids = {r["review_id"] for r in CORRECTIONS}
    expected = silver(spark, CORRECTIONS + [r for r in DIRTY if r["review_id"] not in ids])
    kept = corrections.current_silver(spark, store).drop("ingestion_timestamp")
    assert kept.count() == expected.count()
    rebuilt = str(tmp_path / "rebuilt")
    parquet.parquet_overwrite(expected, f"{rebuilt}/silver")
    gold.write_gold(spark, f"{rebuilt}/silver", rebuilt)
    assert contents(spark, second) == contents(spark, rebuilt)


def test_third_load_replaces_rows_of_both_before(spark, tmp_path):
    store = str(tmp_path)
    for name, rating in (("a", "1"), ("b", "2"), ("c", "3")):
        rows = [dict(review_id="r", product_id="P", customer_id="u", star_rating=rating, review_date="2024-01-01"),
                dict(review_id=name, product_id="P", customer_id="u", star_rating="5", review_date="2024-02-01")]
        folder = corrections.merge_corrected_load(spark, store, silver(spark, rows), name)
    product = views.read_mart(spark, folder, "product_metrics").first()
    assert (product["total_reviews"], product["sum_rating"]) == (4, 18)


def test_plan_for_marts_reads_no_texts(spark, tmp_path):
    store = str(tmp_path)
    folder = corrections.merge_corrected_load(spark, store, silver(spark, DIRTY), "first")
    reviews = corrections._stored_silver(spark, [folder]).groupBy("product_id").agg(F.sum("star_rating"))
    assert "review_body" not in reviews._jdf.queryExecution().executedPlan().toString()


def test_unfit_mart_rows_are_set_aside_with_their_rules(spark, tmp_path, monkeypatch):
    built, store = str(tmp_path / "built"), str(tmp_path / "store")
    day = None
    data = {
        "product_metrics": [("A", 3, 4.0, 12, 0.0, day, day), (None, 0, None, None, None, day, day),
                            ("B", 0, None, None, None, day, day), ("C", 2, 5.5, 11, 0.0, day, day)],
        "monthly_product_metrics": [("A", 2020, 1, 3, 4.0), ("A", 1989, 13, 1, 4.0), (None, 2020, 2, 1, 1.0)],
        "reviewer_metrics": [("u", 1, 1, 4.0, day, day), (None, 1, 1, 4.0, day, day)],
    }
    for mart, rows in data.items():
        gold.write_mart(spark.createDataFrame(rows, MART_SCHEMAS[mart]), built, mart)
    got = publish.publish_marts(spark, built, store, "one").collect()
    assert {r["mart"]: (r["rows_published"], r["rows_set_aside"]) for r in got} == {
        "product_metrics": (1, 3), "monthly_product_metrics": (1, 2), "reviewer_metrics": (1, 1)}
    first = releases.current(spark, store)
    aside = spark.read.parquet(f"{first}/set_aside/product_metrics").collect()
    assert sorted((r["asin"] or "", r["broken_rules"]) for r in aside) == [
        ("", ["key_missing", "no_ratings"]), ("B", ["no_ratings"]), ("C", ["rating_out_of_range"])]
    for n in range(1, 7):
        with monkeypatch.context() as patch:
            stop_at_write(patch, n)
            with pytest.raises(RuntimeError):
                publish.publish_marts(spark, built, store, "two")
        assert releases.current(spark, store) == first


def test_a_store_without_releases(spark, tmp_path):
    with pytest.raises(LookupError):
        releases.current(spark, str(tmp_path))
