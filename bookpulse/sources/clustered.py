"""Tables that grow by small loads and are rewritten into few files sorted by key.

Every load is a folder that a row of the store's log names (see ``releases``).
``compact`` sorts all rows, cuts them into files of a fixed size and adds one
log row that stands for everything before it.  So readers switch in one step, a
run that fails changes nothing, and whoever still reads the old files can
finish.  The old folders are listed by ``replaced_folders``, for the store's
retention rule to delete.

A small table beside the files tells which keys each one holds, so that looking
up a key opens only the files that can have it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookpulse.operators.ordering import global_ordinal
from bookpulse.sources import releases

COMPACTED = "compacted"
MAX_ROWS = 10_000


def append_load(rows: DataFrame, table: str, name: str) -> None:
    """Add one load of rows to the table."""
    folder = releases.new_folder(table)
    rows.write.parquet(folder)
    releases.release(rows.sparkSession, table, folder, name)


def _live(spark: SparkSession, table: str) -> tuple[str | None, list[str], list[str]]:
    """The compacted folder, the loads after it, and the folders that compaction has replaced."""
    past = releases.history(spark, table)
    last = max((i for i, r in enumerate(past) if r["name"] == COMPACTED), default=-1)
    folders = [r["folder"] for r in past]
    return (folders[last] if last >= 0 else None), folders[last + 1:], folders[:max(last, 0)]


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that new readers don't need any more."""
    return _live(spark, table)[2]


def _files(spark: SparkSession, compacted: str, schema: StructType) -> DataFrame:
    path = f"{compacted}/rows"
    filed = StructType([*schema.fields, StructField("file", LongType())])
    return spark.read.schema(filed).option("basePath", path).parquet(path)


def read_clustered(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of the table."""
    compacted, loads, _ = _live(spark, table)
    rows = spark.read.schema(schema).parquet(*loads) if loads else spark.createDataFrame([], schema)
    if compacted is None:
        return rows
    return _files(spark, compacted, schema).select(*schema.fieldNames()).unionByName(rows)


def compact(spark: SparkSession, table: str, schema: StructType, by: Sequence[str],
            max_rows: int = MAX_ROWS) -> None:
    """Rewrite the table into files of ``max_rows`` rows (the last may have fewer), sorted by ``by``.

    Rows are neither changed nor dropped; repeated ones stay.
    """
    folder = releases.new_folder(table)
    order = [F.col(c).asc_nulls_first() for c in by]
    placed = global_ordinal(read_clustered(spark, table, schema), order, "_at")
    filed = placed.withColumn("file", F.floor((F.col("_at") - 1) / max_rows)).drop("_at")
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (filed.repartition(slots, "file").sortWithinPartitions("file", *order)
     .write.partitionBy("file").parquet(f"{folder}/rows"))
    written = _files(spark, folder, schema)
    written.groupBy("file").agg(F.min(by[0]).alias("first"), F.max(by[0]).alias("last"),
                                F.count_if(F.col(by[0]).isNull()).alias("nulls")).write.parquet(f"{folder}/keys")
    releases.release(spark, table, folder, COMPACTED)


def rows_of_key(spark: SparkSession, table: str, schema: StructType, key: str, value: str | None) -> DataFrame:
    """The rows with one value of the key that the table was compacted by, from the few files that can hold it."""
    same = F.col(key).eqNullSafe(F.lit(value))
    compacted, loads, _ = _live(spark, table)
    rows = spark.read.schema(schema).parquet(*loads) if loads else spark.createDataFrame([], schema)
    if compacted is None:
        return rows.filter(same)
    fits = F.col("nulls") > 0 if value is None else F.lit(value).between(F.col("first"), F.col("last"))
    files = [r["file"] for r in spark.read.parquet(f"{compacted}/keys").filter(fits).select("file").collect()]
    found = _files(spark, compacted, schema).filter(F.col("file").isin(files))
    return found.select(*schema.fieldNames()).unionByName(rows).filter(same)


def files_per_key(spark: SparkSession, table: str, schema: StructType, key: str) -> DataFrame:
    """Per key value of a freshly compacted table: its rows, and the number of files that hold them."""
    compacted = _live(spark, table)[0]
    held = _files(spark, compacted, schema).groupBy(key, F.col("_metadata.file_path")).agg(
        F.count(F.lit(1)).alias("n"))
    return held.groupBy(key).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"))
