"""Find benchmark items inside documents.

A document is compared with an item through windows as long as the item.
Windows and items are multisets of five-word shingles; their weighted
Jaccard similarity is the sum of smaller counts over the sum of larger ones.

1. A window can only reach the wanted similarity if that share of its
   shingles occurs in items of its size.  A running count over the document finds
   these windows, and all others are skipped without loss.
2. Each remaining window gets a 64-bit SimHash.  The fingerprints of the
   items are indexed by six blocks of up to 11 bits: two fingerprints within
   ``RADIUS`` 16 agree in at least one block up to two bits, and the index
   lists each item under every block value that close, so one lookup per
   block finds all items within the radius.
3. The exact similarity decides.  Texts at the threshold differ by ten bits
   on average, and about one in a hundred of them by more than the radius;
   verbatim copies always match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bookpulse.llm.shingles import WORDS, shingles, texts_word_hashes, word_hashes

SIMILARITY = 0.8
RADIUS = 16
ITEMS_PER_PASS = 2000      # bounds the index that each task holds
BLOCKS, BLOCK_BITS = 6, 11
_MASKS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                   for bits in combinations(range(BLOCK_BITS), n)], np.int64)


def simhash(hashes: np.ndarray) -> int:
    """64-bit SimHash of shingle hashes; repeated shingles weigh more."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view("<u8")[0])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two multisets of hashes."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    shared = sum((x & y).values())
    return shared / (len(a) + len(b) - shared)


class ItemIndex:
    """Benchmark items by the blocks of their fingerprints."""

    def __init__(self, texts: list[str]):
        self.shingles = [shingles(word_hashes(t.encode("utf-8", "replace"))) for t in texts]
        self.known = np.unique(np.concatenate(self.shingles))
        self.by_size = {size: np.unique(np.concatenate([s for s in self.shingles if len(s) == size]))
                        for size in sorted({len(s) for s in self.shingles})}
        self.prints = np.array([simhash(s) for s in self.shingles], np.uint64)
        keys = np.concatenate([
            (((self.prints >> np.uint64(BLOCK_BITS * b)) & np.uint64((1 << BLOCK_BITS) - 1))
             .astype(np.int64)[:, None] ^ _MASKS[None, :]) + (b << BLOCK_BITS) for b in range(BLOCKS)])
        order = np.argsort(keys, axis=None, kind="stable")
        self.items = (np.tile(np.arange(len(texts)), BLOCKS)[order // len(_MASKS)]).astype(np.int32)
        self.starts = np.searchsorted(keys.ravel()[order], np.arange((BLOCKS << BLOCK_BITS) + 1))

    def near(self, fingerprint: int) -> np.ndarray:
        """All items whose fingerprint lies within the radius."""
        keys = [(b << BLOCK_BITS) + (fingerprint >> BLOCK_BITS * b & (1 << BLOCK_BITS) - 1)
                for b in range(BLOCKS)]
        found = np.unique(np.concatenate(
            [self.items[self.starts[k]:self.starts[k + 1]] for k in keys]))
        return found[np.bitwise_count(self.prints[found] ^ np.uint64(fingerprint)) <= RADIUS]

    def matches(self, document: np.ndarray, similarity: float) -> dict[int, tuple[float, int]]:
        """Best similarity and window start for each item found in a document's shingles."""
        at = np.searchsorted(self.known, document)
        hit = self.known[np.minimum(at, len(self.known) - 1)] == document
        places = np.flatnonzero(hit)
        best: dict[int, tuple[float, int]] = {}
        for size, known in self.by_size.items():
            if len(places) < similarity * size:
                break
            own = places[np.isin(document[places], known)]
            if len(own) < similarity * size:
                continue
            width = min(size, len(document))
            total = np.zeros(len(document) + 1, np.int64)
            total[own + 1] = 1
            total = np.cumsum(total)
            inside = total[width:] - total[:-width]
            for start in np.flatnonzero(inside >= similarity * size).tolist():
                window = document[start:start + width]
                for item in self.near(simhash(window)).tolist():
                    found = (weighted_jaccard(window, self.shingles[item]), -start)
                    if found[0] >= similarity and found > best.get(item, (0.0, 0)):
                        best[item] = found
        return {item: (value, -start) for item, (value, start) in best.items()}


def find_leaks(documents: DataFrame, benchmark: DataFrame,
               similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents, over whole texts.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``similarity`` and ``first_word`` (where the best window starts).
    Documents without a match have no row.

    Items of fewer than five words are left out: such phrases turn up by
    chance.  NULL and empty texts match nothing.  Repeated rows give repeated
    results, and a NULL ``doc_id`` is passed on.  Benchmarks larger than
    ``ITEMS_PER_PASS`` take several passes over the documents, so a task
    never holds more than one part of the benchmark.
    """
    items = benchmark.select("item_id", "text").filter(
        F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")) >= WORDS)
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    item_arrow = to_arrow_type(items.schema["item_id"].dataType)
    schema = f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long"

    def search(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).collect()
        ids, texts = [r["item_id"] for r in rows], [r["text"] for r in rows]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = None
            for batch in batches if texts else ():
                index = index or ItemIndex(texts)
                found = []
                hashed = texts_word_hashes(batch["text"].cast(pa.binary()).to_pylist())
                for row, words in enumerate(hashed):
                    if len(words) >= WORDS:
                        found += [(row, ids[item], value, start) for item, (value, start)
                                  in index.matches(shingles(words), similarity).items()]
                row, item, value, start = zip(*found, strict=True) if found else ((),) * 4
                out = pa.schema([("doc_id", batch["doc_id"].type), ("item_id", item_arrow),
                                 ("similarity", pa.float64()), ("first_word", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(item, item_arrow),
                     pa.array(value, pa.float64()), pa.array(start, pa.int64())], schema=out)

        return documents.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, [search(part) for part in range(passes)])
