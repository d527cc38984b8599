"""Numbered feed batches.

Feed records are numbered in arrival order and cut into batches of a
bounded size; each batch is a ``batch_id=N`` folder.  Numbering uses a
distributed global ordinal (no single-task window), and each writing task
holds a contiguous run of numbers, so it touches one or two batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from bookpulse.operators.ordering import global_ordinal
from bookpulse.schemas import FEED_RECORD


def number_batches(records: DataFrame, max_rows: int = 100_000,
                   order: tuple[str, ...] = ("received_at", "line_id")) -> DataFrame:
    """Add ``batch_id`` = 1 + (position - 1) div ``max_rows`` in arrival order."""
    numbered = global_ordinal(records, [F.col(c) for c in order], "_pos")
    return numbered.withColumn(
        "batch_id", (F.expr(f"(_pos - 1) div {int(max_rows)}") + 1).cast("int")
    ).drop("_pos")


def write_batches(numbered: DataFrame, path: str, max_rows: int = 100_000,
                  mode: str = "append") -> None:
    """Write one Parquet folder per ``batch_id``, no file above ``max_rows`` rows."""
    (
        numbered.write.mode(mode)
        .option("maxRecordsPerFile", max_rows)
        .option("compression", "snappy")
        .partitionBy("batch_id")
        .parquet(path)
    )


BATCH_SCHEMA = StructType(
    [StructField("line_id", LongType())]
    + list(FEED_RECORD.fields)
    + [StructField("batch_id", IntegerType())]
)


def batch_range_scan(spark: SparkSession, path: str, start: int = 1, end: int = 89,
                     schema: StructType = BATCH_SCHEMA) -> DataFrame:
    """Records of batches ``start``..``end`` inclusive, in one pruned scan.

    The range is a partition filter, so only the folders in range are
    listed and read.  Numbers past the last batch select nothing.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.filter(F.col("batch_id").between(start, end))


def landed_batches(spark: SparkSession, log_path: str) -> DataFrame | None:
    """Batch ids recorded as landed in a progress log folder; None before the first record."""
    try:
        log = spark.read.schema("batch_id int").parquet(log_path)
        log.limit(1).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return log
