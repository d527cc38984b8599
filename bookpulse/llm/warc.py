"""Write crawled pages to zstandard-compressed WARC archives and read them back.

An archive (``.warc.zst``) starts with a skippable frame that holds a
compression dictionary; every record follows in a frame of its own.  Spark's
text writer produces the files, so they reach any storage that Spark can write
and a lost task leaves nothing behind.  Its row separator is an empty skippable
frame, which readers of zstandard pass over.

A page whose payload an archived page already holds becomes a ``revisit``
record: the response headers and a reference instead of the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Skippable frames have magic numbers 0x184D2A50 to 0x184D2A5F, little-endian; the last of these is the dictionary's.
SKIPPABLE, DICTIONARY = 0x184D2A50, 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES, SAMPLE_BYTES = 500, 8 << 20
READ_BYTES = 16 << 10

VERSION = b"WARC/1.1"
URI_CHARACTERS = "".join(map(chr, range(33, 127)))
RECORDS = ("archive string, record_type string, record_id string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


# --- writing ---------------------------------------------------------------

def with_responses(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and the page that archives the payload.

    ``response_id`` is the largest id among pages with an equal payload of at
    least ``min_bytes``, and NULL for a payload that no other page has.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "key", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    repeated = rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    return rows.join(repeated.select("key", "response_id"), "key", "left").drop("key")


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """One WARC record; a revisit if another page's record holds the payload."""
    revisit = response_id is not None and response_id != page_id
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = "<urn:x-page:{}>".format
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", name("" if page_id is None else page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "urn:x-page:", safe=URI_CHARACTERS)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if revisit:
        fields += [("WARC-Refers-To", name(response_id)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{field}: {value}\r\n" for field, value in fields).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def _archive_frames(date: str):
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*row.values(), date) for batch in batches for row in _rows(batch))
        sample, size = [], 0
        for r in records:
            sample.append(r)
            size += len(r)
            if len(sample) >= SAMPLE_PAGES or size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        shared = train_dictionary(sample)
        compressor = zstandard.ZstdCompressor(dict_data=shared)
        if shared is not None:
            content = shared.as_bytes()
            yield _batch([struct.pack("<II", DICTIONARY, len(content)) + content])
        for r in chain(sample, records):
            yield _batch([compressor.compress(r)])

    return frames


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, so that few payloads are held as Python objects."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _batch(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record below ``path``.

    Each writing task makes one archive, with a dictionary learned from its
    first records.  A NULL ``html`` is an empty payload.  Rows without an id
    get records without one; repeated ids give repeated records, and all rows
    with the largest id of a payload keep it.  An empty table gives no record.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_responses(pages).select("page_id", "url", "payload", "response_id")
    frames = rows.mapInArrow(_archive_frames(stamp), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(path)


# --- reading ---------------------------------------------------------------

def split_archive(data: bytes) -> Iterator[bytes | None]:
    """The content of each frame; None for a damaged one, which ends the archive.

    A dictionary in the first frame applies to all others.
    """
    view, at = memoryview(data), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at >= 8:
            magic, size = struct.unpack_from("<II", view, at)
            if magic & 0xFFFFFFF0 == SKIPPABLE:
                if at == 0 and magic == DICTIONARY:
                    decompressor = zstandard.ZstdDecompressor(
                        dict_data=zstandard.ZstdCompressionDict(bytes(view[8:8 + size])))
                at += 8 + size
                continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof and at < len(view):
                piece = view[at:at + READ_BYTES]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError:
            yield None
            return
        yield b"".join(parts) if frame.eof else None


def parse_record(data: bytes | None) -> dict[str, str | int | bytes | None]:
    """Fields of one record, with the first ``problem`` that its headers, lengths or digest show."""
    if data is None:
        return {"problem": "damaged frame"}
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines)}
    length = fields.get("content-length", "")
    out: dict[str, str | int | bytes | None] = {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _hex_digest(fields.get("warc-payload-digest"))}
    if not version.startswith(b"WARC/1."):
        return out | {"problem": "no WARC version line"}
    if not (out["record_type"] and out["record_id"] and "warc-date" in fields):
        return out | {"problem": "a mandatory field is missing"}
    if not length.isascii() or not length.isdigit():
        return out | {"problem": "no valid Content-Length"}
    if len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "Content-Length does not match the record"}
    block = rest[:-4]
    if not fields.get("content-type", "").startswith("application/http"):
        return out | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = [line.partition(b":")[2].strip() for line in http.split(b"\r\n")
              if line.lower().startswith(b"content-length:")]
    size = int(stated[0]) if stated and stated[0].isdigit() else None
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": size}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if size is not None and size != len(payload):
        return out | {"problem": "the payload's length is not the stated one"}
    if out["payload_digest"] not in (None, hashlib.sha1(payload).hexdigest()):
        return out | {"problem": "the payload does not match its digest"}
    return out


def _hex_digest(labelled: str | None) -> str | None:
    """The hexadecimal form of a ``sha1:`` digest given in base 32 or 16; None for any other."""
    name, _, value = (labelled or "").partition(":")
    try:
        raw = bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value.upper())
    except ValueError:
        return None
    return raw.hex() if name.lower() == "sha1" and len(raw) == 20 else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``, one row each, with ``problem`` NULL for sound ones.

    A damaged frame gives a row with its ``problem``, and what follows it in
    that archive is not read.  ``payloads=False`` checks the payloads but
    leaves them out.  One task reads an archive, so each must fit in memory.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows: list[dict] = []
                held = 0
                for data in split_archive(content.as_buffer()):
                    row = {"archive": archive} | parse_record(data)
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) == 5000 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORDS)
