"""Raw loads that correct earlier reviews: Silver and all marts follow in one step.

Each load adds a release to a store.  A release holds the load's Silver rows,
the earlier rows that they replace, and the three marts as they are after the
load.  No stored row is rewritten: the current Silver table is made of the rows
of all loads without the replaced ones.

First and last dates cannot be taken back from a finished mart.  So the marts
of all products and reviewers that a load touches, by new or by replaced rows,
are computed again from their current reviews; all others are carried over.
Only keys, ratings and dates are read for that, never review texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookpulse.operators import clean, marts
from bookpulse.plans import gold, layers
from bookpulse.schemas import MART_KEYS, SILVER
from bookpulse.session import run_dir
from bookpulse.sources import parquet, releases, views

STORED = StructType([*SILVER.fields, StructField("load", LongType())])
REPLACED = "review_id string, product_id string, customer_id string, load long"

#: Rating count and mean of each mart.
FIGURES = {
    "product_metrics": ("total_reviews", "avg_rating"),
    "monthly_product_metrics": ("monthly_reviews", "monthly_avg_rating"),
    "reviewer_metrics": ("total_reviews_written", "avg_rating_given"),
}


def _stored_silver(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Silver rows of the loads in these release folders, without those that a later load replaces."""
    rows = spark.read.schema(STORED).parquet(*[f"{f}/silver" for f in folders])
    replaced = spark.read.schema(REPLACED).parquet(*[f"{f}/replaced" for f in folders])
    last = replaced.groupBy("review_id").agg(F.max("load").alias("replaced_by"))
    return (rows.join(last, "review_id", "left")
            .filter(F.col("replaced_by").isNull() | (F.col("load") >= F.col("replaced_by")))
            .select(*SILVER.fieldNames()))


def current_silver(spark: SparkSession, store: str) -> DataFrame:
    """The Silver table after all loads merged so far."""
    return _stored_silver(spark, [r["folder"] for r in releases.history(spark, store)])


def _of_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Rows whose key is (``left_semi``) or isn't (``left_anti``) among ``keys``; NULL is a key."""
    return df.join(keys.select(F.col(key).alias("_touched")), F.col(key).eqNullSafe(F.col("_touched")), how)


def merge_corrected_load(spark: SparkSession, store: str, new_silver: DataFrame, load: str) -> str:
    """Merge a named load of Silver rows into a store and return the folder of its release.

    The load's rows take the place of all earlier rows with the same
    ``review_id``; rows repeated within the load stay.  A load merged before
    changes nothing, and a merge that stopped can be run again.
    """
    past = releases.history(spark, store)
    merged = [r["folder"] for r in past if r["name"] == load]
    if merged:
        return merged[0]
    version = past[-1]["version"] + 1 if past else 1
    earlier = [r["folder"] for r in past]
    folder = releases.new_folder(store)
    new_silver.select(*SILVER.fieldNames(), F.lit(version).cast("long").alias("load")).write.parquet(f"{folder}/silver")
    added = spark.read.schema(STORED).parquet(f"{folder}/silver").select("review_id", "product_id", "customer_id", "load")

    replaced = spark.createDataFrame([], REPLACED)
    if earlier:
        ids = added.select("review_id").distinct()
        replaced = (_stored_silver(spark, earlier).join(ids, "review_id", "left_semi")
                    .select("review_id", "product_id", "customer_id", F.lit(version).cast("long").alias("load")).distinct())
    replaced.write.parquet(f"{folder}/replaced")
    touched = clean.conform_keys(added.unionByName(spark.read.schema(REPLACED).parquet(f"{folder}/replaced")))

    reviews = clean.conform_keys(_stored_silver(spark, [*earlier, folder]))
    build = {
        "product_metrics": marts.product_metrics,
        "monthly_product_metrics": lambda df: marts.monthly_product_metrics(
            clean.require_period(clean.add_review_period(df))),
        "reviewer_metrics": marts.reviewer_metrics,
    }
    for mart, rows_of in build.items():
        if earlier:
            key = MART_KEYS[mart][0]
            keys = touched.select(key).distinct()
            mart_rows = _of_keys(views.read_mart(spark, earlier[-1], mart), keys, key, "left_anti").unionByName(
                rows_of(_of_keys(reviews, keys, key, "left_semi")))
        else:
            mart_rows = rows_of(reviews)
        gold.write_mart(mart_rows, folder, mart)
    releases.release(spark, store, folder, load)
    return folder


def mart_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Mart rows that differ between two releases, with rating count and mean on both sides."""
    parts = []
    for mart, (count, mean) in FIGURES.items():
        keys = MART_KEYS[mart]

        def side(folder: str, name: str) -> DataFrame:
            df = views.read_mart(spark, folder, mart)
            return df.select(*keys, F.lit(name).alias("side"),
                             F.struct(*[c for c in df.columns if c not in keys]).alias("row"))

        both = side(before, "old").unionByName(side(after, "new")).groupBy(*keys).agg(*[
            F.max(F.when(F.col("side") == name, F.col("row"))).alias(name) for name in ("old", "new")])
        period = [F.col(c) if c in keys else F.lit(None).cast("int").alias(c) for c in ("review_year", "review_month")]
        parts.append(both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.lit(mart).alias("mart"), F.col(keys[0]).alias("id"), *period,
            F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
            .otherwise("changed").alias("change"),
            F.col(f"old.{count}").alias("reviews_before"), F.col(f"new.{count}").alias("reviews_after"),
            F.col(f"old.{mean}").alias("avg_before"), F.col(f"new.{mean}").alias("avg_after")))
    return reduce(DataFrame.unionByName, parts)


def corrected_load_to_gold(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Merge the raw dump and then the load that followed it; list the mart rows that the second one changed."""
    store = store or run_dir(spark, "reviews")
    before = merge_corrected_load(spark, store, layers.silver(spark, base), "raw_reviews")
    after = merge_corrected_load(spark, store, layers.silver(spark, base, "latest_reviews"), "latest_reviews")
    return mart_changes(spark, before, after)
