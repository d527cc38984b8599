"""JSON-lines review feed.

The feed arrives as gzip JSON-lines files, which ``scan_feed_files`` reads, or
as line rows such as the ``feed_lines`` table.  Either way parsing runs in
parallel over lines rather than over unsplittable gzip files.

A trimmed line is blank, a record (exactly one JSON object) or rejected.
Records are parsed against a declared schema; a field whose JSON type does
not fit its column is NULL on its own.  Rejected lines are kept, with
their id and text, for a quarantine.  No line is ever evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bookpulse.functions.jsonl import JSON_OPTIONS, accepted, as_record_array, field_value, trim_ws
from bookpulse.schemas import FEED_RECORD

BLANK, RECORD, REJECTED = "blank", "record", "rejected"


def read_feed_files(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Lines of all JSON-lines files (gzip or plain) below a folder.

    ``file_name`` is the path below the folder.  ``place`` grows by one from
    line to line of a gzip file, which one task reads from start to end; see
    ``scan_feed_files`` for line numbers.  The lines are redistributed before
    any parsing, since a few large files would keep few tasks busy.
    """
    root = path.split("://", 1)[-1].rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(full, F.instr(full, root) + len(root), F.length(full))
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path).select(
        below.alias("file_name"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    return lines.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))


def scan_feed_files(spark: SparkSession, path: str, staged: str, schema: StructType = FEED_RECORD,
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Records and rejected lines of the gzip JSON-lines files below a folder.

    Both have ``file_name`` and ``line_no``, the 1-based position in the file
    with every line counted; records have the schema's columns and rejected
    lines their text.  Files are unpacked and parsed once, into the new folder
    ``staged``.  There, a line's distance from the first one of its file gives
    its number, however the files were dealt to tasks.
    """
    parsed = _parsed(read_feed_files(spark, path, partitions), schema, ("file_name", "place", "line"))
    parsed.select(
        "file_name", "place", "kind", F.when(F.col("kind") == REJECTED, F.col("line")).alias("line"),
        F.struct(*[field_value(F.col("record"), f).alias(f.name) for f in schema.fields]).alias("record"),
    ).write.parquet(staged)
    lines = spark.read.parquet(staged)
    firsts = lines.groupBy("file_name").agg(F.min("place").alias("first"))
    numbered = lines.join(firsts, "file_name").withColumn("line_no", F.col("place") - F.col("first") + 1)
    return (numbered.filter(F.col("kind") == RECORD).select("file_name", "line_no", "record.*"),
            numbered.filter(F.col("kind") == REJECTED).select("file_name", "line_no", "line"))


def _parsed(lines: DataFrame, schema: StructType | None, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns, ``trimmed`` text, ``kind`` and parsed ``record`` of each line.

    Exploding a one-element array holds the parsed record fast, so that
    filters and columns on it don't parse the line again.
    """
    def outcome(records: Column) -> Column:
        kind = (F.when(F.col("trimmed") == "", BLANK)
                .when(accepted(records, F.col("trimmed")), RECORD).otherwise(REJECTED))
        return F.struct(kind.alias("kind"), F.get(records, F.lit(0)).alias("record"))

    trimmed = lines.select("*", trim_ws(F.col("line")).alias("trimmed"))
    once = F.explode(F.transform(F.array(as_record_array(F.col("trimmed"), schema)), outcome))
    return trimmed.select(*keep, "trimmed", once.alias("parsed")).select(*keep, "trimmed", "parsed.*")


def jsonl_scan(lines: DataFrame, schema: StructType = FEED_RECORD,
               keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Records of accepted lines: the ``keep`` columns, then the schema's columns."""
    return _parsed(lines, schema, keep).filter(F.col("kind") == RECORD).select(
        *keep, *[field_value(F.col("record"), f).alias(f.name) for f in schema.fields])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object, with their raw text."""
    return _parsed(lines, None, tuple(lines.columns)).filter(F.col("kind") == REJECTED).select(lines.columns)


def accepted_text(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The trimmed text of accepted lines, as ``value``."""
    return _parsed(lines, None, keep).filter(F.col("kind") == RECORD).select(*keep, F.col("trimmed").alias("value"))


def jsonl_infer(spark: SparkSession, text_path: str) -> DataFrame:
    """Read JSON-lines text with the schema inferred from all records.

    Columns are the union of keys in name order; integers give bigint,
    integers mixed with fractions give double, objects give structs of
    their keys' union, and a mix that fits no single type gives string
    holding each value's JSON text.  A key whose values are all empty
    objects gives string too, since a struct needs a field.  Inference scans
    every record.

    Where keys differ only in case, the result belongs to a session of its own
    that tells such column names apart; read a table written from it with
    ``df.sparkSession``.
    """
    # One row per key, as many as the table has columns.
    found = spark.read.text(text_path).select(F.explode(F.map_keys(
        F.from_json("value", "map<string,string>", JSON_OPTIONS))).alias("key")).distinct()
    keys = {r["key"] for r in found.collect()}
    if len({k.lower() for k in keys}) < len(keys):
        spark = spark.newSession()
        spark.conf.set("spark.sql.caseSensitive", "true")
    reader = spark.read.options(samplingRatio="1.0", **JSON_OPTIONS)
    inferred = reader.json(text_path)
    fieldless = sorted(keys - set(inferred.columns))
    if fieldless:
        schema = StructType(list(inferred.schema.fields))
        for key in fieldless:
            schema = schema.add(key, StringType())
        inferred = reader.schema(schema).json(text_path)
    return inferred.select(*[quoted(c) for c in sorted(inferred.columns, key=name_order)])


def quoted(name: str) -> str:
    """A column name as written in SQL, so that dots are no field access."""
    return "`" + name.replace("`", "``") + "`"


def name_order(name: str) -> str:
    """Sort key of column names: code-point order with ``_`` before letters and digits."""
    return name.replace("_", "\x00")


def write_json_text(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a ``value`` text column as JSON-lines files (appending).

    Line breaks can only stand between the tokens of a record; they become
    spaces, so that a record stays on one line.
    """
    one_line = df.withColumn("value", F.translate("value", "\r\n", "  "))
    writer = one_line.write.mode("append").option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
