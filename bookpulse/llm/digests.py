"""Short digests of spans, for comparing results without shipping texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def by_start(spans: Column) -> Column:
    """Spans ordered by start; those that start together keep their order."""
    keyed = F.transform(spans, lambda s, i: F.struct(s["start"].alias("at"), i.alias("i"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda k: k["span"])
