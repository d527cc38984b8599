"""Text quality from how well dictionaries of good and bad text compress it.

Two zstandard dictionaries are built from labelled text, one from good and
one from bad documents.  A document is cut into blocks, each block is
compressed with either dictionary, and the sizes are summed over the whole
text.  Text that shares phrases and habits with good documents comes out
smaller with the good dictionary.  The normalised size difference, together
with the plain compression ratio, goes through a logistic calibration that
turns it into the probability of the label 1.

Blocks keep the comparison fair for long texts: without them a compressor
soon learns a long text from itself and the dictionaries stop mattering.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BLOCK = 2048                  # bytes compressed at a time
LEVEL = 3
DICTIONARY_BYTES = 64 * 1024
TRAINING_ROWS = 3000          # labelled documents of each class used for fitting
PIECE_CHARS = 4096            # of each, characters that go into a dictionary
DEFAULT_THRESHOLD = 0.7


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the calibration of their sizes."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for rows of (difference, ratio, bytes)."""
        return 1 / (1 + np.exp(-np.clip(_terms(features) @ np.array(self.weights), -30, 30)))


def _terms(features: np.ndarray) -> np.ndarray:
    """Terms of the calibration.

    Short texts give little evidence, so their terms shrink toward zero and
    leave the share of good documents as the score.
    """
    difference, ratio, size = features.T
    evidence = np.minimum(1, np.sqrt(size / BLOCK))
    return np.column_stack([np.ones(len(features)), 10 * difference * evidence,
                            ratio * evidence, ratio ** 2 * evidence, evidence])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def size_features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """(size difference, size ratio, bytes) of each text, over all its blocks.

    The difference is (bad - good) / (bad + good); the ratio is the smaller
    compressed size over the text's own.  An empty text gives zeros.
    """
    compressors = [_compressor(good), _compressor(bad)]
    out = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        if text:
            blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
            with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
            out[row] = ((with_bad - with_good) / (with_bad + with_good),
                        min(with_good, with_bad) / len(text), len(text))
    return out


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _sample(documents: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, np.ndarray]:
    """Labelled documents with the smallest id hashes, at most ``rows`` of each class.

    Also returns how many labels each document stands for, by class.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", F.col("quality").alias("label"))
    picked = [known.filter(F.col("label") == q).orderBy(order).limit(rows) for q in (0, 1)]
    ids = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    stands_for = np.array([max(1.0, totals.get(q, 0) / rows) for q in (0, 1)])
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter("text <> ''"), stands_for


def _dictionary(pieces: list[bytes]) -> bytes:
    """Raw dictionary content: slices of all pieces, up to the dictionary's size."""
    share = max(64, DICTIONARY_BYTES // max(1, len(pieces)))
    return b"\n".join(p[:share] for p in pieces)[:DICTIONARY_BYTES]


def _fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights of a ridge-regularised logistic regression, by Newton's method.

    Each row counts as often as ``times`` says.
    """
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (times * p * (1 - p))) @ x + ridge * np.eye(len(w)),
                               x.T @ (times * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def fit_quality_model(documents: DataFrame, labels: DataFrame,
                      rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit dictionaries and calibration on at most ``rows`` labelled documents a class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  One half of
    the sample feeds the dictionaries, with a piece of bounded length from a
    pseudo-random place of each document; the other half, with whole texts,
    fits the calibration, so that it sees sizes as new documents have them.
    There each document counts for all labels of its class that it stands
    for, so scores keep the share of good documents among all labels.
    Without bad examples every text scores 1, and without good ones 0.
    """
    sample, stands_for = _sample(documents, labels, rows)
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    at = 1 + F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(
        F.length("text") - PIECE_CHARS, F.lit(0)) + 1)
    pieces: dict[int, list[bytes]] = {0: [], 1: []}
    for r in sample.filter(half == 0).orderBy("doc_id").select(
            "label", F.substring("text", at.cast("int"), F.lit(PIECE_CHARS)).alias("piece")).collect():
        pieces[r["label"]].append(r["piece"].encode("utf-8", "replace"))
    good, bad = _dictionary(pieces[1]), _dictionary(pieces[0])
    if not good or not bad:
        return QualityModel(b" " * 8, b" " * 8, (30.0 if not bad else -30.0, 0.0, 0.0, 0.0, 0.0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = size_features(_texts(batch["text"]), good, bad)
            yield pa.RecordBatch.from_arrays(
                [batch["label"], *[pa.array(f) for f in found.T]], ["label", "d", "r", "n"])

    measured = np.array([tuple(r) for r in sample.filter(half == 1).select("label", "text").mapInArrow(
        measure, "label int, d double, r double, n double").collect()], dtype=float).reshape(-1, 4)
    label = measured[:, 0]
    return QualityModel(good, bad, _fit_logistic(
        _terms(measured[:, 1:]), label, stands_for[label.astype(int)]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with a column ``quality_score`` (0 to 1, higher is better).

    An existing column of that name is replaced; all others pass through.
    NULL and empty texts have no blocks and get the score of size features
    zero.  Repeated rows and rows with a NULL ``doc_id`` are scored alike:
    only the text counts.
    """
    documents = documents.drop("quality_score")
    schema = StructType([*documents.schema.fields, StructField("quality_score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(size_features(_texts(batch["text"]), model.good, model.bad))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found)], [*batch.schema.names, "quality_score"])

    return documents.mapInArrow(score, schema)
