"""Column expressions on text shared by the operators that stay in SQL functions.

White space is ASCII only: space, tab, line feed, vertical tab, form feed
and carriage return.  A word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
CONTEXT = 24     # characters kept on either side of a match
CHUNK = 256      # elements that a running combination copies at most
MATCH = "struct<kind:string,start:int,end:int,value:string,before:string,after:string>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda variable holds its value, so ``body`` may refer to it inside
    further lambdas without computing it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters untouched."""
    return F.translate(text, UPPER, LOWER)


def _running_within(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``start``, then its combination with each value in turn."""
    return F.aggregate(values, F.array(start), lambda done, value: F.array_append(
        done, combine(F.element_at(done, -1), value)))


def running(values: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running combination of an array, such as its running sum or maximum.

    ``combine`` is associative and leaves values alone when combined with
    ``start``.  Appending copies what came before, so the array is cut into
    chunks that are each combined on their own: long arrays cost little more
    per element than short ones.
    """
    def joined(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, start, lambda a, b: combine(a, b)))
        return bind(_running_within(totals, start, combine), lambda starts: F.flatten(F.transform(
            chunks, lambda chunk, i: F.slice(_running_within(chunk, F.get(starts, i), combine), 2, CHUNK))))

    def cut(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * CHUNK + 1, F.lit(CHUNK)))

    return bind(bind(values, cut), joined)


def matches_of(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, with their positions.

    An array of ``MATCH`` structs: ``kind``, ``start``, ``end`` (code points,
    end exclusive), ``value``, and up to ``CONTEXT`` characters ``before`` and
    ``after`` it that belong to no other match.  Splitting a text at the
    pattern gives what lies between the matches, so the running length of
    pieces and matches is each match's position.  ``pattern`` must not match
    the empty string.
    """
    def located(values: Column, gaps: Column) -> Column:
        lengths = F.transform(values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))
        return bind(running(lengths, F.lit(0), lambda a, b: a + b), lambda ends: F.transform(
            values, lambda value, i: F.struct(
                F.lit(kind).alias("kind"), (F.get(ends, i) - F.length(value)).alias("start"),
                F.get(ends, i).alias("end"), value.alias("value"),
                F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"))))

    return F.when(text.rlike(pattern), bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda values: bind(F.split(text, pattern, -1), lambda gaps: located(values, gaps)),
    )).otherwise(F.array().cast(f"array<{MATCH}>"))
