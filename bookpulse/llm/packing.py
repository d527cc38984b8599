"""Pack tokenized documents into training sequences by best-fit decreasing.

Best-fit decreasing places pieces from the longest to the shortest, each
into the fullest sequence that still has room.  A segment tree over the
remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, so the placement only needs to
know how many pieces of each length there are: at most as many numbers as a
sequence has tokens, whatever the size of the corpus.  ``plan_best_fit``
makes exactly the decisions of the one-by-one algorithm, a run of equal
pieces at a time.  Counting, numbering and placing the pieces are ordinary
Spark steps.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from bookpulse.session import run_dir

CAPACITY = 1024
END_ID = 2
VOCABULARY, FULL_VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: The fast encoder fails on much longer runs of white space.
LONGEST_BLANK = 100_000
#: How the vocabulary splits text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from the lines of a rank file (base64 token and rank)."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids of whole texts, from the fast encoder or, for very long blanks, the full one."""

    def __init__(self, rank_lines: bytes, vocabulary: str):
        self.fast, self.vocabulary = load_encoding(rank_lines), vocabulary

    @cached_property
    def full(self) -> Tokenizer:
        """The same vocabulary in the other library, which reads special tokens in a text as text, too."""
        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> list[int]:
        """The ids of a text."""
        if len(text) > LONGEST_BLANK and any(
                m.end() - m.start() > LONGEST_BLANK for m in re.finditer(r"\s+", text)):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def piece_bounds(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: full ones, after a shorter first."""
    first = n % capacity or capacity
    return [(0, min(n, first))] + [(s, capacity) for s in range(first, n, capacity)]


class OpenCapacities:
    """Segment tree over remaining capacities that have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = np.zeros(2 * self.size, np.int64)

    def change(self, capacity: int, by: int) -> None:
        """Add ``by`` to the number of entries at a capacity."""
        node = capacity + self.size
        while node:
            self.open[node] += by
            node //= 2

    def tightest(self, needed: int) -> int | None:
        """The smallest open capacity of at least ``needed``."""
        node = needed + self.size
        if self.open[node]:
            return needed
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit-decreasing placement of ``counts[length]`` pieces of each length.

    Returns rows (length, first piece, first sequence, pieces per sequence,
    offset): the pieces of that length from the first one on fill
    consecutive sequences from that offset, until the next row of the length.
    """
    tree, ranges, rows, sequences = OpenCapacities(capacity), {}, [], 0

    def put(room: int, start: int, n: int) -> None:
        if n and room:
            ranges.setdefault(room, []).append((start, n))
            tree.change(room, 1)

    for length in sorted(counts, reverse=True):
        piece, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, start = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            else:
                start, n = ranges[room].pop()
                tree.change(room, -1)
            each = room // length
            rows.append((length, piece, start, each, capacity - room))
            full = min(n, left // each)
            put(room - each * length, start, full)
            placed = full * each
            if full < n:
                rest = left - placed        # fewer than a whole sequence takes
                put(room - rest * length, start + full, 1)
                put(room, start + full + 1, n - full - 1)
                placed += rest
            piece += placed
            left -= placed
    return np.array(rows, np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, vocabulary_folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document's tokens, each document ending with ``END_ID``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``
    (of the ids as little-endian 32-bit numbers).
    """
    with open(os.path.join(vocabulary_folder, VOCABULARY), "rb") as f:
        rank_lines = f.read()               # a few megabytes with the next, sent along with the function
    with open(os.path.join(vocabulary_folder, FULL_VOCABULARY), encoding="utf-8") as f:
        vocabulary = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_lines, vocabulary)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*encoder.ids(text.as_py() or ""), END_ID], "<u4")
                rows += [(row, piece, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for piece, (start, n) in enumerate(piece_bounds(len(ids), capacity))]
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(table[:, 0])), pa.array(table[:, 1].astype("i4")),
                 *[pa.array(table[:, i]) for i in (2, 3, 4)]],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, vocabulary_folder: str,
                   capacity: int = CAPACITY) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Only longer documents are cut.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place
    there; a sequence has no gaps).

    A NULL or empty text is a piece of one token.  Repeated rows and rows
    with a NULL ``doc_id`` are packed like any other.  An empty table gives
    no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "pieces")
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The part splits the pieces of a frequent length over several tasks.
    token_pieces(documents, vocabulary_folder, capacity).withColumn(
        "part", F.pmod(F.hash("doc_id", "piece", "ids_crc32"), F.lit(parts))).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_best_fit(totals, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    key = plan[:, 0] * (1 << 50) + plan[:, 1]
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy(
        "doc_id", "piece", "ids_crc32"))
    numbered = pieces.withColumn("number", local - 1).join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("number") + F.col("before")).alias("number"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = StructType([*numbered.select(columns).schema.fields,
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            run = plan[np.searchsorted(key, length * (1 << 50) + number, "right") - 1]
            ahead = number - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in columns], pa.array(run[:, 2] + ahead // run[:, 3]),
                 pa.array(run[:, 4] + ahead % run[:, 3] * length)],
                [*columns, "sequence_id", "offset"])

    return numbered.mapInArrow(place, schema)
