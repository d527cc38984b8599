"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over four characters,
counted over all training documents.  A text goes to the language with the
lowest cross-entropy per character.

The models are sorted arrays of packed n-grams with their statistics.
N-grams rarer than ``MIN_SHARE`` of a language's text are left out, so a
language has at most 1 / ``MIN_SHARE`` of them however large the corpus is,
and the models can be sent to every task.

The score is a calibrated confidence: the softmax of the cross-entropies,
scaled by the square root of the text's length and by a factor fitted on
all training documents.  ``reject_below`` is the score under which predictions
on these documents would miss the wanted precision.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
MIN_SHARE = 1e-6
UNKNOWN = "und"
PIECE_CHARS = 1 << 20          # characters worked on at a time
SHARPNESS = np.geomspace(0.01, 100, 41)     # factors tried by the calibration
PRECISION = 0.99
_CHAR = 16                     # bits of a packed character


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def text_grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Packed four-character windows of a text, empty if it has no letter.

    Letters are lower-cased and anything else between words is one space.
    The text starts after three zero characters.  A letter above U+FFFF
    takes the place of two characters, its UTF-16 units.
    """
    units = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    is_letter = letters[units]
    if not is_letter.any():
        return np.empty(0, np.uint64)
    units = np.where(is_letter, units, 32)
    units = units[is_letter | np.append(True, is_letter[:-1])]
    if units.max() >> _CHAR:
        units = np.frombuffer(units.astype("<u4").tobytes().decode("utf-32-le").encode("utf-16-le"), "<u2")
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), units.astype(np.uint64)])
    grams = np.zeros(len(units), np.uint64)
    for k in range(ORDER):
        grams = (grams << np.uint64(_CHAR)) | padded[k:len(units) + k]
    return grams


def batch_grams(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, grams) of the texts of a batch, about ``PIECE_CHARS`` at a time.

    Longer texts are cut into pieces that count for the same row.
    """
    rows, parts, size = [], [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        for at in range(0, len(text), PIECE_CHARS):
            grams = text_grams(text[at:at + PIECE_CHARS], letters)
            if len(grams):
                rows.append(np.full(len(grams), row))
                parts.append(grams)
                size += len(grams)
            if size >= PIECE_CHARS:
                yield np.concatenate(rows), np.concatenate(parts)
                rows, parts, size = [], [], 0
    if parts:
        yield np.concatenate(rows), np.concatenate(parts)


def count_grams(labelled: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``gram`` per ``lang``, over all texts given."""
    langs = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, held = _letters(), pd.Series(dtype="int64")

        def out(counts: pd.Series) -> pa.RecordBatch:
            lang, gram = counts.index.get_level_values(0), counts.index.get_level_values(1)
            return pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in lang], pa.string()),
                 pa.array(gram.to_numpy(np.int64)), pa.array(counts.to_numpy(np.int64))],
                ["lang", "gram", "n"])

        for batch in batches:
            of_row = np.searchsorted(langs, batch["lang"].to_pylist())
            for rows, grams in batch_grams(batch["text"], letters):
                codes, unique = pd.factorize(grams.astype(np.int64))
                table = np.bincount(of_row[rows] * len(unique) + codes, minlength=len(langs) * len(unique))
                some = np.flatnonzero(table)
                index = pd.MultiIndex.from_arrays([some // len(unique), unique[some % len(unique)]])
                new = pd.Series(table[some], index)
                held = new if held.empty else held.add(new, fill_value=0)
                if len(held) > 2_000_000:      # bounds a task's memory
                    yield out(held)
                    held = pd.Series(dtype="int64")
        if not held.empty:
            yield out(held)

    return labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))


class CharacterModel:
    """Interpolated Kneser-Ney model of one language.

    For each order it holds sorted n-grams with their discounted
    probability, and sorted contexts with the weight of the lower order.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER, 0, -1):
            at = np.argsort(grams)
            grams, counts = grams[at], counts[at]
            contexts, start = np.unique(grams >> np.uint64(_CHAR), return_index=True)
            totals = np.add.reduceat(counts, start)
            kinds = np.diff(np.append(start, len(grams)))
            total = np.repeat(totals, kinds)
            self.levels.append((grams, np.maximum(counts - DISCOUNT, 0) / total,
                                contexts, DISCOUNT * kinds / totals))
            # Lower orders count in how many different contexts an n-gram appears.
            shorter = grams & np.uint64((1 << _CHAR * (order - 1)) - 1)
            grams, counts = np.unique(shorter, return_counts=True)
        self.floor = 1.0 / (1 << _CHAR)

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of P(last character | the ones before) of each n-gram."""
        probability = np.full(len(grams), self.floor)
        for order, level in enumerate(reversed(self.levels), 1):
            keys, own, contexts, lower = level
            short = grams & np.uint64((1 << _CHAR * order) - 1)
            probability = self._find(keys, own, short, 0.0) + probability * self._find(
                contexts, lower, short >> np.uint64(_CHAR), 1.0)
        return np.log(probability)


class LanguageModels(NamedTuple):
    """Models of all languages, with the calibration of their scores."""

    langs: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]
    sharpness: float = 1.0
    reject_below: float = 0.0


def confidence(entropies: np.ndarray, chars: np.ndarray, sharpness: float) -> np.ndarray:
    """Calibrated probability that the lowest of each row's entropies is right."""
    lead = (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(chars)[:, None]
    return 1 / np.exp(-sharpness * lead).sum(axis=1)


def _entropies(models: LanguageModels):
    """Function that measures the cross-entropy of each text under each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        letters = _letters()
        fitted = [CharacterModel(*table) for table in models.tables]
        for batch in batches:
            total = np.zeros((batch.num_rows, len(fitted)))
            chars = np.zeros(batch.num_rows)
            for rows, grams in batch_grams(batch["text"], letters):
                codes, unique = pd.factorize(grams)
                chars += np.bincount(rows, minlength=batch.num_rows)
                for i, model in enumerate(fitted):
                    total[:, i] -= np.bincount(rows, model.log_probability(unique)[codes],
                                               minlength=batch.num_rows)
            yield batch, total / np.maximum(chars, 1)[:, None], chars
    return run


def _calibrated(models: LanguageModels, measured: DataFrame) -> LanguageModels:
    """``models`` with the sharpness of least loss and its threshold for the wanted precision.

    ``measured`` has ``right``, ``chars`` and ``entropies`` of every training
    document.  Losses are summed as whole millionths, so their order does not
    matter.  Scores are counted by hundredths of the logarithm of what they
    lack to 1, which bounds the table that is summed up.
    """
    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entropies = batch["entropies"].flatten().to_numpy().reshape(batch.num_rows, -1)
        return batch["right"].to_numpy(zero_copy_only=False), batch["chars"].to_numpy(), entropies

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(SHARPNESS), np.int64)
        for batch in filter(len, batches):
            right, chars, entropies = columns(batch)
            for i, sharpness in enumerate(SHARPNESS):
                p = np.clip(confidence(entropies, chars, sharpness), 1e-6, 1 - 1e-6)
                total[i] += np.rint(-1e6 * np.log(np.where(right, p, 1 - p))).astype(np.int64).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "loss"])

    summed = measured.mapInArrow(losses, "i long, loss long").groupBy("i").agg(F.sum("loss").alias("loss")).collect()
    if not summed:
        return models
    sharpness = float(SHARPNESS[min((r["loss"], r["i"]) for r in summed)[1]])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            right, chars, entropies = columns(batch)
            lacking = np.maximum(1 - confidence(entropies, chars, sharpness), 1e-16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.floor(-100 * np.log10(lacking)).astype(np.int64)), pa.array(right)], ["level", "right"])

    counted = sorted(measured.mapInArrow(levels, "level long, right boolean").groupBy("level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("right").alias("hits")).collect(), reverse=True)
    n, hits = (np.cumsum([r[c] for r in counted]) for c in ("n", "hits"))
    precise = np.flatnonzero(hits >= PRECISION * n)
    reject_below = 0.0
    if len(precise) and precise[-1] < len(counted) - 1:
        reject_below = float(1 - 10 ** (-counted[precise[-1]]["level"] / 100))
    return models._replace(sharpness=sharpness, reject_below=reject_below)


def fit_language_models(labelled: DataFrame) -> LanguageModels:
    """Models of every ``lang`` in ``labelled``, counted over all its texts.

    Rows without a language or text are skipped.  The scores are calibrated
    on the same texts.
    """
    labelled = labelled.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = count_grams(labelled).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(F.broadcast(totals), "lang").filter(F.col("n") >= MIN_SHARE * F.col("total")).select(
        "lang", "gram", "n").toPandas()
    langs = sorted(kept["lang"].unique())
    tables = [(part["gram"].to_numpy().astype(np.uint64), part["n"].to_numpy(np.float64))
              for _, part in kept.sort_values("gram").groupby("lang", sort=True)]
    models = LanguageModels(langs, tables)
    if not langs:
        return models

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, entropies, chars in _entropies(models)(batches):
            right = np.array(langs)[entropies.argmin(axis=1)] == np.array(batch["lang"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(right), pa.array(chars), pa.array(list(entropies), pa.list_(pa.float64()))],
                ["right", "chars", "entropies"])

    return _calibrated(models, labelled.mapInArrow(
        measure, "right boolean, chars double, entropies array<double>").filter("chars > 0").checkpoint())


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of every whole text.

    Returns ``doc_id``, ``lang_pred`` (the best language), ``score`` (0 to 1)
    and ``rejected`` (the score is too low to rely on).  A text that is NULL
    or has no letter is ``und`` with score 0 and rejected; so is every text
    if no language was learned.  Repeated rows and rows with a NULL
    ``doc_id`` are judged like any other; other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = np.array([*models.langs, UNKNOWN], dtype=object)
        for batch, entropies, chars in _entropies(models)(batches):
            known = (chars > 0) & bool(models.langs)
            best = np.full(batch.num_rows, len(models.langs))
            score = np.zeros(batch.num_rows)
            if models.langs:
                best = np.where(known, entropies.argmin(axis=1), best)
                score = np.where(known, confidence(entropies, chars, models.sharpness), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs[best], pa.string()), pa.array(score),
                 pa.array(~known | (score < models.reject_below))],
                ["doc_id", "lang_pred", "score", "rejected"])

    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
