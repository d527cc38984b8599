"""Acceptance and parsing of JSON-lines text.

A line is a record when, once trimmed of spaces, tabs, CR and LF, it is
exactly one JSON object in standard syntax.  The check runs in the JVM
with two strict parses:

* the text wrapped as ``[text]`` and parsed as an array of objects: this
  fails on syntax errors, on non-objects and on most trailing text, and
  yields the record itself (a field whose JSON type does not fit its
  column is NULL on its own);
* the text wrapped as ``{"v": text}`` and parsed with an empty struct
  schema, which skips values without building them and fails when text
  after the object closes the array wrapper early (such as ``]``).

Accepted means the first parse gives exactly one element and the second
succeeds.  Line text is only ever parsed as data, never evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType, VariantType

# Standard JSON only: no single quotes, no NaN or Infinity, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

EDGE_WHITESPACE = " \t\r\n"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(c, F.lit(EDGE_WHITESPACE))


def _as_parsed(field: StructField) -> DataType:
    """The type to parse a column with: a variant where only the value's own JSON type tells if it fits."""
    texts = (StringType(), ArrayType(StringType()), MapType(StringType(), StringType()))
    return VariantType() if field.dataType in texts else field.dataType


def as_record_array(trimmed: Column, schema: StructType | None = None) -> Column:
    """Parse ``[trimmed]`` as an array of objects of ``schema`` (no fields if None).

    Columns that hold text come as variants; see ``field_value``.
    """
    element = "struct<>" if schema is None else StructType([
        StructField(f.name, _as_parsed(f)) for f in schema.fields]).simpleString()
    return F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), f"array<{element}>",
                       JSON_OPTIONS)


def field_value(record: Column, field: StructField) -> Column:
    """A field of a parsed record.

    Text columns, lists and maps of text are NULL unless all their values are
    JSON strings (or null inside a list or map).
    """
    value, kind = record[field.name], field.dataType.simpleString()
    if _as_parsed(field) != VariantType():
        return value
    if kind == "string":
        fits = F.schema_of_variant(value) == "STRING"
    elif kind == "array<string>":
        fits = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    else:
        entries = F.map_values(F.try_variant_get(value, "$", "map<string,variant>"))
        fits = F.forall(entries, lambda v: v.isNull() | F.schema_of_variant(v).isin("STRING", "VOID"))
    return F.when(fits, F.try_variant_get(value, "$", kind))


def closes_cleanly(trimmed: Column) -> Column:
    """True when ``{"v": trimmed}`` parses, skipping values without building them."""
    wrapped = F.from_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")),
                          "struct<v:struct<>>", JSON_OPTIONS)
    return wrapped["v"].isNotNull()


def accepted(records: Column, trimmed: Column) -> Column:
    """True when ``records`` (from ``as_record_array``) holds one object and it closes cleanly."""
    return F.coalesce((F.size(records) == 1) & closes_cleanly(trimmed), F.lit(False))


def is_single_json_object(trimmed: Column) -> Column:
    """True when ``trimmed`` is exactly one JSON object, else False."""
    return accepted(as_record_array(trimmed), trimmed)
