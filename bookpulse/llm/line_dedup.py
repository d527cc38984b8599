"""Exact removal of lines that repeat across documents.

Lines are compared by a key: the line without surrounding white space and
with A-Z lower-cased.  A key found in several documents stays only in the
one with the smallest id.

The key hashes are range-partitioned together with the document id and
sorted by hash, document and position.  Each task then streams its range
and sees every first occurrence before its repeats, holding one key at a
time.  Because the document id is part of the range, a line that stands in
a third of all documents spreads over many tasks; only the first key of a
range can have started in an earlier one, and one row per range settles
that.

The result is a compressed bitmap of kept lines for each document that
loses some, so texts travel once, when the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookpulse.session import run_dir

SPACE = b" \t\n\x0b\x0c\r"
MIN_CHARS = 10
NO_ID = 2 ** 63 - 1        # stands for a NULL doc_id, which sorts last


def _identity() -> list[Column]:
    """Columns that tell rows apart: the document id and a hash of the text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64("text").alias("text_hash")]


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Key of a line, or None if it is too short to be compared."""
    key = line.strip(SPACE)
    if len(key) < min_chars:
        return None
    if len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key.lower()     # bytes.lower() changes A-Z only


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], bytearray()
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                for place, line in enumerate((text or b"").split(b"\n")):
                    key = line_key(line, min_chars)
                    if key is not None:
                        rows.append(row)
                        places.append(place)
                        hashes += xxhash.xxh3_128_digest(key)
            both = np.frombuffer(bytes(hashes), ">i8").astype("i8").reshape(-1, 2)
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both[:, 0]), pa.array(both[:, 1].astype("i4")), batch["doc"].take(take),
                 batch["text_hash"].take(take), pa.array(places, pa.int32())],
                ["hash", "check", "doc", "text_hash", "place"])
    return run


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated lines of one sorted range.

    ``mark`` 0: dropped for certain.  1: first occurrence of the range's
    first key, dropped if an earlier range holds the key.  2: the range's
    last key and the first document that holds it here.
    """
    names = ["hash", "check", "doc", "text_hash", "place"]
    last = None            # (hash, check, first document) of the key being read
    first_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h, c, doc = (batch[n].to_numpy() for n in names[:3])
        new = np.empty(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
        new[0] = last is None or (h[0], c[0]) != last[:2]
        owner_row = np.maximum.accumulate(np.where(new, np.arange(len(h)), -1))
        owner = np.where(owner_row >= 0, doc[owner_row], doc[0] if last is None else last[2])
        if first_key is None:
            first_key = (h[0], c[0])
        repeat = doc != owner
        unsure = ~repeat & (h == first_key[0]) & (c == first_key[1])
        out = np.flatnonzero(repeat | unsure)
        yield pa.RecordBatch.from_arrays(
            [batch[n].take(pa.array(out)) for n in names]
            + [pa.array(unsure[out].astype("i4"))], [*names, "mark"])
        last = (h[-1], c[-1], owner[-1])
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([last[0]], pa.int64()), pa.array([last[1]], pa.int32()),
             pa.array([last[2]], pa.int64()), pa.array([0], pa.int64()),
             pa.array([0], pa.int32()), pa.array([2], pa.int32())], [*names, "mark"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for places in batch["places"].to_pylist():
            keep = np.ones(-(-(max(places) + 1) // 8) * 8, bool)     # whole bytes
            keep[places] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], batch["text_hash"], pa.array(packed, pa.binary())],
            ["doc", "text_hash", "keep"])


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Compressed bitmap of kept lines for each document that loses some.

    Returns ``doc`` (the document id), ``text_hash`` and ``keep``: the
    zlib-compressed bits of lines 0, 1, ... at least up to the last dropped
    one.  Lines after the bitmap's end, and documents without a row, are kept whole.

    Rows that share a ``doc_id`` count as one document.  Rows with a NULL
    ``doc_id`` also count as one, which comes after all others.  NULL texts
    have one empty line, which is never compared.
    """
    spark = documents.sparkSession
    lines_at, marks_at = run_dir(spark, "lines"), run_dir(spark, "line-marks")
    documents.select("text", *_identity()).mapInArrow(
        _hash_lines(min_chars), "hash long, check int, doc long, text_hash long, place int"
    ).write.parquet(lines_at)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        spark.read.parquet(lines_at)
        .repartitionByRange(ranges, "hash", "check", "doc")
        .sortWithinPartitions("hash", "check", "doc", "place")
        .mapInArrow(_stream_repeats,
                    "hash long, check int, doc long, text_hash long, place int, mark int")
        .write.parquet(marks_at)
    )
    marks = spark.read.parquet(marks_at)
    # One row per range, so the broadcast is bounded by the number of ranges.
    owners = marks.filter("mark = 2").groupBy("hash", "check").agg(F.min("doc").alias("owner"))
    settled = (
        marks.filter("mark = 1").join(F.broadcast(owners), ["hash", "check"])
        .filter("owner < doc")
    )
    columns = ["doc", "text_hash", "place"]
    return (
        marks.filter("mark = 0").select(columns).unionByName(settled.select(columns))
        .groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))
        .mapInArrow(_pack, "doc long, text_hash long, keep binary")
    )


def kept_lines(text: bytes, keep: bytes | None) -> list[bytes]:
    """Lines of a text that its bitmap keeps."""
    lines = text.split(b"\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns
    of these names; all others pass through.  A NULL or empty text has one
    empty line and becomes an empty text.
    """
    documents = documents.drop("n_lines", "n_dropped")
    schema = StructType([*documents.schema.fields, StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    names = documents.columns
    doc, text_hash = _identity()
    keyed = documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"), doc, text_hash)
    joined = keyed.join(keep_bitmaps(documents, min_chars), ["doc", "text_hash"], "left").select(
        "row.*", F.col("keep").alias("keep_bitmap"))
    at = names.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, keep in zip(batch.column(at).cast(pa.binary()).to_pylist(),
                                  batch.column(len(names)).to_pylist(), strict=True):
                lines = kept_lines(text or b"", keep)
                total = (text or b"").count(b"\n") + 1
                texts.append(b"\n".join(lines))
                totals.append(total)
                dropped.append(total - len(lines))
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                [*names, "n_lines", "n_dropped"])

    return joined.mapInArrow(apply, schema)
