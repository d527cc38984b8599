"""Find phrases whose words occur together far more often than by chance.

Counting follows the layout of external language-model estimation: streams of
phrases in sorted order, and no table of counts in memory.

1. Each task cuts its texts into windows of up to five words, one starting at
   every word, and sorts them.  Equal windows are counted together.
2. Spark sends each range of the sorted order to one task, as compressed
   blocks.  There, phrases with a common beginning lie together, so a single
   pass counts the phrases of all lengths.  A range can begin or end anywhere,
   so even a word that starts a third of all windows spreads over many tasks;
   counts of phrases cut by a border are added up afterwards.
3. The frequent phrases are read once in the order of their first words and
   once in the order of their last words.  In the first order the beginnings
   of a phrase come just before it, in the second its endings, so that each
   pass finds all their counts in step, and also shows which phrases occur
   only inside a longer one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.session import checkpoint_base

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

#: Bytes of text that a task sorts at once.
CHUNK = 12 << 20
#: Sampled windows for each border between ranges, and in all, as Spark's own range partitioning has it.
SAMPLE_PER_RANGE, MAX_SAMPLE = 20, 1_000_000
#: Of a sampled text every so many windows count; a word takes about so many bytes.
SAMPLE_STEP, WORD_BYTES = 40, 6

#: Lower-cases A-Z and turns whatever ends a piece into a line feed.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0B\x0C\x0D", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
#: Stands between pieces; no word, since words have no capitals.
BREAK = b"A"

BLOCK = "range int, lang string, windows int, words binary, codes binary, counts binary"
BLOCK_SCHEMA = pa.schema([("range", pa.int32()), ("lang", pa.string()), ("windows", pa.int32()),
                          ("words", pa.binary()), ("codes", pa.binary()), ("counts", pa.binary())])
COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])


# --- sorted windows --------------------------------------------------------

def ranked(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's place, from 1, among the sorted different words, and these words after an empty one."""
    coded = pa.array(words, pa.large_binary()).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    return place[coded.indices.to_numpy()], [b"", *coded.dictionary.take(pa.array(order)).to_pylist()]


def sort_windows(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different windows (one row of word numbers each) in order, with the sums of their counts."""
    bits = int(codes.max(initial=1)).bit_length()
    together = 63 // bits
    keys = []
    for first in range(0, MAX_WORDS, together):
        key = np.zeros(len(codes), np.int64)
        for column in range(first, min(first + together, MAX_WORDS)):
            key = (key << bits) | codes[:, column]
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    return codes[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def windows_of(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of a normalised text and its sorted windows; a window ends with its piece."""
    tokens = text.replace(b"\n", b" " + BREAK + b" ").split()
    places, words = ranked(tokens + [BREAK])
    stop = places[-1]
    padded = np.concatenate([places, np.full(MAX_WORDS, stop)])
    starts = np.flatnonzero(places != stop)
    codes = np.zeros((len(starts), MAX_WORDS), np.int64)
    inside = np.ones(len(starts), bool)
    for column in range(MAX_WORDS):
        word = padded[starts + column]
        inside &= word != stop
        codes[:, column] = np.where(inside, word, 0)
    return words, *sort_windows(codes, np.ones(len(codes), np.int64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Normalised texts by language, joined to chunks of bounded size that end with a piece."""
    held: dict[str, bytearray] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            part = (text.as_py() or "").encode().translate(NORMAL)
            for at, end in _cuts(part):
                joined = held.setdefault(lang.as_py(), bytearray())
                joined += part[at:end]
                joined += b"\n"
                size += end - at + 1
                if size >= CHUNK:
                    yield from ((k, bytes(v)) for k, v in held.items())
                    held, size = {}, 0
    yield from ((k, bytes(v)) for k, v in held.items())


def _cuts(text: bytes) -> Iterator[tuple[int, int]]:
    """Parts of a very long text, cut where a piece ends."""
    at = 0
    while at < len(text):
        end = text.find(b"\n", at + CHUNK)
        end = len(text) if end < 0 else end
        yield at, end
        at = end + 1


# --- ranges of the sorted order --------------------------------------------

def _window_key(lang: str, words: list[bytes], row: np.ndarray) -> tuple:
    return (lang, *[words[c] for c in row])


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some windows of the given texts, at even distances in their sorted order."""
    for lang, text in _chunks(batches):
        words, codes, _ = windows_of(text)
        keys = [_window_key(lang, words, row) for row in codes[::SAMPLE_STEP]]
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                          "words": pa.array([list(k[1:]) for k in keys], pa.list_(pa.binary()))})


def range_borders(docs: DataFrame, ranges: int) -> list[tuple]:
    """Windows that cut the sorted order into ranges of about equal size.

    They come from a sample of the texts, which affects only how evenly the
    work is spread.
    """
    wanted = min(SAMPLE_PER_RANGE * ranges, MAX_SAMPLE)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = min(1.0, 2 * wanted * SAMPLE_STEP * WORD_BYTES / max(size, 1))
    found = docs.sample(share, seed=1).mapInArrow(_sampled_windows, "lang string, words array<binary>")
    found = found.orderBy(F.xxhash64("lang", "words")).limit(wanted)
    keys = sorted((r["lang"], *map(bytes, r["words"])) for r in found.collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def _blocks(borders: list[tuple]):
    """Sorted windows of each chunk, cut at the borders; every block has its own word list."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for lang, text in _chunks(batches):
            words, codes, counts = windows_of(text)
            cuts = [bisect_left(range(len(codes)), border, key=lambda i: _window_key(lang, words, codes[i]))
                    for border in borders]
            place = np.zeros(len(words), np.int32)
            rows = []
            for number, (at, end) in enumerate(zip([0, *cuts], [*cuts, len(codes)])):
                if at == end:
                    continue
                part = codes[at:end]
                used = np.zeros(len(words), bool)
                used[part] = True
                used[0] = False
                own = np.flatnonzero(used)
                place[own] = np.arange(1, len(own) + 1)
                small = np.uint16 if len(own) < 1 << 16 else np.uint32
                rows.append({"range": number, "lang": lang, "windows": len(part),
                             "words": pack(b" ".join(words[i] for i in own)),
                             "codes": pack(place[part].T.astype(small).tobytes()),
                             "counts": pack(counts[at:end].astype(np.uint32).tobytes())})
            yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)

    return blocks


def _merged(blocks: list[dict]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The sorted windows of several blocks as one."""
    unpack = zstandard.ZstdDecompressor().decompress
    lists = [unpack(b["words"]).split(b" ") for b in blocks]
    places, words = ranked([w for part in lists for w in part])
    codes, first = [], 0
    for block, own in zip(blocks, lists):
        n = block["windows"]
        raw = unpack(block["codes"])
        small = np.frombuffer(raw, np.uint16 if len(raw) == 2 * MAX_WORDS * n else np.uint32)
        to = np.concatenate([[0], places[first:first + len(own)]])
        codes.append(to[small.reshape(MAX_WORDS, n).T])
        first += len(own)
    counts = np.concatenate([np.frombuffer(unpack(b["counts"]), np.uint32) for b in blocks]).astype(np.int64)
    return words, *sort_windows(np.concatenate(codes), counts)


def count_beginnings(words: list[bytes], codes: np.ndarray, counts: np.ndarray,
                     min_count: int) -> Iterator[tuple[bytes, int]]:
    """Phrases that windows of one range begin with, and how often.

    Those below ``min_count`` are left out, except at both ends of the range,
    where the neighbouring ranges may hold further windows of the phrase.
    """
    yield b"", int(counts.sum())
    new = np.zeros(len(codes), bool)
    new[:1] = True
    for length in range(1, MAX_WORDS + 1):
        column = codes[:, length - 1]
        new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(counts, starts)
        keep = sums >= min_count
        keep[[0, -1]] = True
        keep &= column[starts] > 0
        for row, f in zip(codes[starts[keep], :length].tolist(), sums[keep].tolist()):
            yield b" ".join([words[c] for c in row]), f


def _count_ranges(min_count: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, lang), blocks in groupby(rows, key=lambda r: (r["range"], r["lang"])):
            found = list(count_beginnings(*_merged(list(blocks)), min_count))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(found), pa.string()),
                pa.array([p.decode() for p, _ in found], pa.string()),
                pa.array([f for _, f in found], pa.int64())], schema=COUNTED)

    return counted


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and count ``f`` of all phrases of up to five words found ``min_count`` times or more.

    The empty phrase counts all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = texts.mapInArrow(_blocks(range_borders(texts, ranges)), BLOCK)
    together = blocks.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "lang")
    counted = together.mapInArrow(_count_ranges(min_count), "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(
        (F.col("f") >= min_count) | (F.col("phrase") == ""))


# --- counts of beginnings and endings --------------------------------------

def _add_inner_counts(phrases: DataFrame, counts: str, covered: str, from_end: bool) -> DataFrame:
    """Add the counts of each phrase's beginnings (or endings), from no word up to all.

    The rows are sorted so that the beginnings of a phrase precede it; a stack
    holds those of the current row.  A range starts with the beginnings of its
    first row, at most one per word.  ``covered`` is the one-word-shorter
    beginning if it occurs only in this phrase, else NULL.
    """
    checkpoint_base(phrases.sparkSession)
    words = F.split("phrase", " ")
    key = F.when(F.col("phrase") == "", "").otherwise(
        F.concat(F.array_join(F.reverse(words) if from_end else words, " "), F.lit(" ")))
    ordered = (phrases.withColumn("key", key).repartitionByRange("lang", "key")
               .sortWithinPartitions("lang", "key").withColumn("part", F.spark_partition_id()).checkpoint())
    firsts = ordered.groupBy("part").agg(F.min(F.struct("lang", "key")).alias("first")).select("part", "first.*")
    pieces = F.split("key", " ")
    beginnings = firsts.filter("key <> ''").select("part", "lang", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(pieces) - 2),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(pieces, 1, i), " "), F.lit(" "))))
    ).alias("key"))
    heads: dict[int, list[tuple]] = {}
    for r in beginnings.join(ordered.select("lang", "key", "f"), ["lang", "key"]).collect():
        heads.setdefault(r["part"], []).append((r["lang"], r["key"], r["f"]))

    def in_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple] | None = None
        for batch in batches:
            inner, inside = [], []
            for part, lang, key, f in zip(*(batch[c].to_pylist() for c in ("part", "lang", "key", "f"))):
                if stack is None:
                    stack = sorted(heads.get(part, []))
                while stack and not (stack[-1][0] == lang and key.startswith(stack[-1][1])):
                    stack.pop()
                shorter = stack[-1] if stack else None
                inside.append(shorter[1] if shorter and shorter[2] == f else None)
                stack.append((lang, key, f))
                inner.append([s[2] for s in stack])
            yield batch.append_column(counts, pa.array(inner, pa.list_(pa.int64()))).append_column(
                covered, pa.array(inside, pa.string()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema.fields)
    found = ordered.mapInArrow(in_step, f"{schema}, {counts} array<long>, {covered} string")
    inside = F.split(F.rtrim(F.col(covered)), " ")
    return found.withColumn(covered, F.array_join(F.reverse(inside) if from_end else inside, " ")).drop("key", "part")


def _score_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest-scoring cut of each phrase, in exact integers."""
    for batch in batches:
        best = []
        for begins, ends in zip(batch["begins"].to_pylist(), batch["ends"].to_pylist()):
            n, a, words = begins[0], begins[-1], len(begins) - 1
            score, cut = min((1000 * a * n // (begins[k] * ends[words - k]), k) for k in range(1, words))
            best.append((a, begins[cut], ends[words - cut], n, score))
        columns = [pa.array(c, pa.int64()) for c in zip(*best)] if best else [pa.array([], pa.int64())] * 5
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["phrase"], *columns],
                                         names=["lang", "phrase", "a", "l", "r", "n", "score"])


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Takes ``text`` and ``lang`` (NULL is ``und``).  A phrase has two to five
    words of one piece of text, which punctuation and line breaks end, and
    occurs ``min_count`` times or more.  Cut in two, it scores 1000 times its
    count ``a`` times all words ``n``, over the counts ``l`` and ``r`` of both
    parts; its lowest cut counts.  Phrases that occur only inside a longer one
    are left out.  NULL and empty texts have no words, repeated rows count each
    time, and an empty table gives no rows.
    """
    phrases = _add_inner_counts(count_phrases(docs, min_count), "begins", "first_words", from_end=False)
    phrases = _add_inner_counts(phrases, "ends", "last_words", from_end=True).checkpoint()
    scored = phrases.filter(F.size("begins") > 2).mapInArrow(
        _score_cuts, "lang string, phrase string, a long, l long, r long, n long, score long")
    covered = phrases.select("lang", F.explode(F.array("first_words", "last_words")).alias("phrase")).filter(
        "phrase IS NOT NULL").distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranks = scored.join(covered, ["lang", "phrase"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranks.filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
