"""Texts of a million characters and more that once made an operator fail or crawl."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
from made_up_text import SCHEMA, rows
from tokenizers import Tokenizer

from bookpulse.llm import packing, pii, secret_scan


def test_packing_takes_millions_of_blanks(spark):
    texts = ["begin" + " " * 2_000_000 + "end", "\n" * 300_000, " <|endoftext|>" + "\t " * 80_000 + "x"]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    found = packing.pack_documents(spark.createDataFrame(rows(*texts), SCHEMA), folder).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted((r["start"], r["length"], r["ids_crc32"]) for r in found if r["doc_id"] == i)
        assert pieces == [(s, n, zlib.crc32(ids[s:s + n].tobytes())) for s, n in packing.piece_bounds(len(ids))]


def test_secret_scan_is_linear_in_announcing_words():
    """A made-up key stands behind a million characters full of the words that announce one."""
    scanner = secret_scan.NoveltyScanner(secret_scan.CODE.encode())
    key = "".join(random.Random(3).choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789", k=40))
    text = "token of a word " * 65_000 + "credential " + key
    known = [("hex", i * 20, i * 20 + 4) for i in range(50_000)]
    start = time.monotonic()
    assert scanner.spans(text, known) == [(secret_scan.NOVEL, len(text) - 40, len(text))]
    assert scanner.spans(text, [("hex", len(text) - 41, len(text) - 39)]) == []
    assert time.monotonic() - start < 30


def test_fifty_thousand_addresses_in_one_text(spark):
    text = "".join(f"to user{i:05d}@example.org or 555 {i:07d}, " for i in range(50_000))
    step = len(text) // 50_000
    judge = pii.SpanJudge((1.0,), (1.0,), 0.5)
    start = time.monotonic()
    found = pii.find_pii(spark.createDataFrame(rows(text), SCHEMA), judge).first()
    assert [s["start"] for s in found["checked"]] == [i * step + 3 for i in range(50_000)]
    assert [s["start"] for s in found["added"]] == [i * step + 28 for i in range(50_000)]
    assert time.monotonic() - start < 60
