"""Prepare a corpus of documents for language-model training.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables)``
and works on everything its predecessor kept; all but the last return the
columns of the documents.  ``run`` applies them to the documents of a
deployment folder, writing each result before the next step reads it, so a
lost executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import decontaminate, line_dedup, ngram_join, packing, quality_model
from bookpulse.session import run_dir
from bookpulse.tables import read_table

HAS_WORD = r"[^\x20\x09-\x0D]"


def _set_aside(docs: DataFrame, added: set[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns that are called like ``added`` ones renamed, and its own columns from there."""
    renamed = {name: f"input {name}" for name in docs.columns if name.lower() in added}
    return docs.withColumnsRenamed(renamed), [
        F.col(f"`{renamed.get(name, name)}`").alias(name) for name in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the compression classifier, learned from ``labels``, accepts."""
    model = quality_model.fit_quality_model(docs, read_table(spark, tables, "labels"))
    unscored, own = _set_aside(docs, {"quality_score"})
    return quality_model.score_quality(unscored, model).filter(
        F.col("quality_score") >= quality_model.DEFAULT_THRESHOLD).select(own)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that an earlier document holds; emptied ones go."""
    uncounted, own = _set_aside(docs, {"n_lines", "n_dropped"})
    kept = line_dedup.drop_repeated_lines(uncounted).filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(HAS_WORD))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return kept.select(own)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of repeated ids one row stays.  Documents without an id cannot be
    grouped and stay.
    """
    first = ngram_join.near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id IS NULL")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    key = F.xxhash64("doc_id", "text")
    leaks = decontaminate.find_leaks(docs.select(key.alias("doc_id"), "text"),
                                     read_table(spark, tables, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaking, key == F.col("leaking"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a deployment folder."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        path = run_dir(spark, "stage")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
