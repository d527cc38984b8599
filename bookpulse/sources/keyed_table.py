"""Stored tables with one row per key that take one load after another.

Rows lie in hash buckets of their key.  A merge reads and writes only the
buckets that a load touches, into a new folder, and then appends one file to
the table's ``manifest``, which says where each bucket's current rows are.
Readers see the load only once that file exists, so a stop at any point leaves
the earlier contents, and a rerun completes the merge.  Loads have names: one
that is already merged is skipped.  A table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookpulse.session import run_dir

MANIFEST = "version long, load string, buckets int, bucket int, folder string"
BUCKETS = 64


def _manifest(spark: SparkSession, path: str) -> list[Row]:
    """One entry per load and bucket that it wrote, oldest first; none for a new table."""
    try:
        return spark.read.schema(MANIFEST).parquet(f"{path}/manifest").orderBy("version").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _rows_of(spark: SparkSession, entries: list[Row], schema: StructType) -> DataFrame:
    newest = {e["bucket"]: e["folder"] for e in entries if e["bucket"] is not None}
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/bucket={b}" for b, folder in newest.items()])


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a keyed table; no rows when nothing has been merged yet."""
    return _rows_of(spark, _manifest(spark, path), schema)


def merge_load(update: DataFrame, path: str, keys: Sequence[str], load: str,
               combine: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge the rows of one named load into a keyed table and return the table.

    ``update`` has the table's columns.  ``combine(old, new)`` gets the stored
    rows of the touched buckets and the load, and returns their merged rows,
    without losing a key.  ``buckets`` counts when the table is new; size it so
    that a bucket fits a few tasks.
    """
    spark = update.sparkSession
    schema = update.schema
    entries = _manifest(spark, path)
    if any(e["load"] == load for e in entries):
        return _rows_of(spark, entries, schema)
    if entries:
        buckets = entries[0]["buckets"]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    loaded = run_dir(spark, "load")
    update.write.parquet(loaded)
    update = spark.read.schema(schema).parquet(loaded)
    touched = [r["bucket"] for r in update.select(bucket.alias("bucket")).distinct().collect()]
    version = entries[-1]["version"] + 1 if entries else 1
    folder = f"{path}/version={version}-{uuid.uuid4().hex[:8]}"
    if touched:
        old = _rows_of(spark, [e for e in entries if e["bucket"] in touched], schema)
        merged = combine(old, update).select(*schema.fieldNames(), bucket.alias("bucket"))
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    added = [(version, load, buckets, b, folder) for b in touched] or [(version, load, buckets, None, None)]
    spark.createDataFrame(added, MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return read_keyed(spark, path, schema)
