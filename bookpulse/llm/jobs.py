"""Jobs that apply each text operator to the tables of a deployment folder.

Every job takes ``(spark, tables)`` and runs over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import collocations as phrases
from bookpulse.llm import decontaminate, language_id, line_dedup, ngram_join, packing, pii, secret_scan, warc, whitening
from bookpulse.llm import quality_model as quality
from bookpulse.llm import quality_rules as rules
from bookpulse.llm import url_filter as urls
from bookpulse.llm.digests import by_start, count_kind, span_list
from bookpulse.session import run_dir
from bookpulse.tables import read_table


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a deployment folder."""
    return read_table(spark, tables, "documents")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Component of near copies that each document belongs to."""
    return ngram_join.near_duplicates(documents(spark, tables))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document: counts and digest of known formats, and all spans."""
    docs = documents(spark, tables)
    found = secret_scan.find_secrets(docs, secret_scan.ordinary_text(docs))
    return found.select(
        "doc_id", *[count_kind(F.col("known"), k).alias(f"n_{k}") for k in secret_scan.KINDS],
        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(by_start(F.concat("known", "novel"))).alias("spans"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, one row per piece."""
    return packing.pack_documents(documents(spark, tables), os.environ["TOKENIZER_DIR"])


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    return decontaminate.find_leaks(documents(spark, tables), read_table(spark, tables, "benchmark"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts and digest of checked spans, and all spans."""
    docs = documents(spark, tables)
    found = pii.find_pii(docs, pii.fit_span_judge(docs))
    return found.select(
        "doc_id", *[count_kind(F.col("checked"), k).alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(span_list(F.col("checked")), 256).alias("base_sha256"),
        span_list(F.concat("checked", "added")).alias("spans"))


def rule_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the heuristic quality rules per document."""
    return rules.quality_rules(documents(spark, tables))


def _remainder(n: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language per document, learned from labels outside the held-out third."""
    docs = documents(spark, tables)
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    models = language_id.fit_language_models(docs.filter(~held_out))
    return language_id.identify_language(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def learned_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score per document, learned from labels outside the held-out quarter."""
    docs = documents(spark, tables)
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = quality.fit_quality_model(docs, read_table(spark, tables, "labels").filter(~held_out))
    score = F.col("quality_score")
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, dropped lines and digest of the remaining text per document."""
    kept = line_dedup.drop_repeated_lines(documents(spark, tables).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow-or-block verdict per crawled page."""
    return urls.url_filter(read_table(spark, tables, "pages"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, tables))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to compressed WARC archives and list what the archives hold."""
    path = run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), path)
    page = "try_cast(regexp_extract({}, '<urn:x-page:([0-9-]+)>', 1) AS long)".format
    return warc.read_archives(spark, path, payloads=False).select(
        F.expr(page("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(page("refers_to")).alias("refers_to"), "problem")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings on their 32 leading components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))
