"""WARC archives: exact round trip, revisits, and damaged records."""

from __future__ import annotations

import glob
import hashlib

import pytest
import zstandard

from bookpulse.llm import jobs, warc

BIG, NEAR = "<p>page</p>" * 200, "<p>page</p>" * 199 + "<p>edge</p>"
PAGES = [
    (1, "http://a.example/x y", BIG, 5), (7, "http://a.example/é", BIG, 5), (3, None, BIG, 5), (4, "http://b", NEAR, 5),
    (5, "http://c", "small", 5), (6, "http://d", "small", 5), (8, "http://e", None, 5), (9, "http://f", "", 5),
    (10, "http://g\r\nX: y", "\r\n\r\n\u0000 é\U0001F600" * 3, 5), (None, "http://h", BIG, 5), (11, "http://i", "z" * 3_000_000, 5),
    (12, "http://j", "twice" * 300, 5), (12, "http://j", "twice" * 300, 5),
]
SCHEMA = "page_id long, url string, html string, payload int"


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).collect()
    assert [r["problem"] for r in got] == [None] * len(PAGES)
    for r in got:
        page = r["record_id"][len("<urn:x-page:"):-1]
        html = next((h or "").encode() for i, _, h, _ in PAGES if str("" if i is None else i) == page)
        revisit = page in ("1", "3", "")
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == ("<urn:x-page:7>" if revisit else None)
        assert r["payload"] == (None if revisit else html)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha1(html).hexdigest())


def test_archives_are_standard_zstandard(spark, tmp_path):
    """Any reader of the format gets one record per frame after the dictionary."""
    path = str(tmp_path / "archives")
    many = [(i, "http://a", f"<html><p>page number {i} of the archive</p></html>" * 5, 0) for i in range(300)]
    warc.write_archives(spark.createDataFrame(many, SCHEMA).coalesce(1), path)
    data = open(glob.glob(f"{path}/part-*")[0], "rb").read()
    assert data[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18])
    size = int.from_bytes(data[4:8], "little")
    shared = zstandard.ZstdCompressionDict(data[8:8 + size])
    stream = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data[8 + size:], read_across_frames=True)
    assert stream.read(1 << 30).count(b"WARC/1.1\r\n") == 300


def test_damage_is_reported():
    good = warc.record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good).get("problem") is None
    assert "digest" in warc.parse_record(good.replace(b"payload\r\n", b"pAyload\r\n"))["problem"]
    assert "Content-Length" in warc.parse_record(good[:-5])["problem"]
    assert "version" in warc.parse_record(b"HTTP" + good)["problem"]
    assert "mandatory" in warc.parse_record(good.replace(b"WARC-Date", b"X-Date"))["problem"]
    assert warc.parse_record(b"")["problem"]
    frames = zstandard.compress(good) + zstandard.compress(good)
    assert list(warc.split_archive(frames)) == [good, good]
    assert list(warc.split_archive(frames[:-3])) == [good, None]
    assert list(warc.split_archive(zstandard.compress(good) + b"junk that is no frame")) == [good, None]


@pytest.mark.parametrize("rows", [[], PAGES])
def test_page_list(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in got) == sorted(
        (i or 0, "revisit" if i in (1, 3, None) else "response", 7 if i in (1, 3, None) else None) for i, *_ in rows)
