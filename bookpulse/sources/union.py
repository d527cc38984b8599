"""Union of tables whose schemas drift, by column name, at the widest types.

Batches written on their own infer their own types: a rating may be an
integer in one batch and a double or a string in another, and a nested
object may gain fields.  ``union_widened`` gives every column one type
(the widest of the inputs) and casts each input to it before a
``unionByName``; a column missing from an input is NULL there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse.sources import releases

_NUMERIC_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type both ``a`` and ``b`` fit: numbers widen to the larger,
    integers with fractions to double, structs unite their fields, arrays widen
    their elements, and anything else meets at string."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    num = [type(a) in _NUMERIC_ORDER, type(b) in _NUMERIC_ORDER]
    if all(num):
        return max(a, b, key=lambda t: _NUMERIC_ORDER.index(type(t)))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = wider_type(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(n, t) for n, t in sorted(fields.items())])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(wider_type(a.elementType, b.elementType))
    return T.StringType()


def _conform(c: Column, have: T.DataType, want: T.DataType) -> Column:
    if have == want:
        return c
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        names = {f.name: f.dataType for f in have.fields}
        return F.when(c.isNull(), F.lit(None).cast(want)).otherwise(F.struct(*[
            (_conform(c[f.name], names[f.name], f.dataType) if f.name in names
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]))
    if isinstance(want, T.StringType) and not isinstance(have, T.StringType):
        if isinstance(have, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(c)
        return c.cast("string")
    return c.cast(want)


def union_widened(dfs: Sequence[DataFrame]) -> DataFrame:
    """Unite DataFrames by column name, each column at its widest type."""
    types: dict[str, T.DataType] = {}
    for df in dfs:
        for f in df.schema.fields:
            types[f.name] = wider_type(types[f.name], f.dataType) if f.name in types else f.dataType
    order = list(types)
    out = None
    for df in dfs:
        have = {f.name: f.dataType for f in df.schema.fields}
        cols = [
            (_conform(F.col(f"`{n}`"), have[n], types[n]) if n in have
             else F.lit(None).cast(types[n])).alias(n)
            for n in order
        ]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def append_rows(rows: DataFrame, table: str) -> None:
    """Append rows to a table that keeps each append's own column types."""
    spark = rows.sparkSession
    folder = releases.new_folder(table)
    rows.write.option("compression", "snappy").parquet(folder)
    releases.release(spark, table, folder, "append")


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All appended rows, by column name at the widest types; appends of equal types share a scan."""
    alike: dict[str, list[str]] = {}
    for entry in releases.history(spark, table):
        alike.setdefault(spark.read.parquet(entry["folder"]).schema.json(), []).append(entry["folder"])
    return union_widened([spark.read.parquet(*folders) for folders in alike.values()])
