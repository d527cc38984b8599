"""Compacted tables: no row lost, few files per key, and lookups that open few files."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from bookpulse.sources import clustered, releases

SCHEMA = StructType([StructField("k", StringType()), StructField("d", IntegerType()), StructField("text", StringType())])


def table_of(spark, path, loads=4, rows=100):
    for n in range(loads):
        data = [(None if i % 10 == 0 else f"k{i * i % 23}" if i % 3 else "hot", i % 7, f"t{i % 50}") for i in range(rows)]
        clustered.append_load(spark.createDataFrame(data, SCHEMA), path, f"load {n}")


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_compaction_keeps_rows_and_gathers_keys(spark, tmp_path):
    path = str(tmp_path)
    table_of(spark, path)
    before = bag(clustered.read_clustered(spark, path, SCHEMA))
    for _ in range(2):
        clustered.compact(spark, path, SCHEMA, ["k", "d"], max_rows=20)
        assert bag(clustered.read_clustered(spark, path, SCHEMA)) == before
        files = clustered.files_per_key(spark, path, SCHEMA, "k").collect()
        assert all(r["row_count"] / 20 <= r["files"] <= 2 + r["row_count"] / 20 for r in files)
        assert sum(r["row_count"] for r in files) == 400
    assert len(clustered.replaced_folders(spark, path)) == 5
    table_of(spark, path, loads=1)
    assert clustered.read_clustered(spark, path, SCHEMA).count() == 500
    for key in ("hot", "k1", None, "absent"):
        got = bag(clustered.rows_of_key(spark, path, SCHEMA, "k", key))
        assert got == Counter({r: n for r, n in bag(clustered.read_clustered(spark, path, SCHEMA)).items() if r[0] == key})


def test_lookup_opens_few_files(spark, tmp_path):
    path = str(tmp_path)
    table_of(spark, path)
    clustered.compact(spark, path, SCHEMA, ["k"], max_rows=20)
    plan = clustered.rows_of_key(spark, path, SCHEMA, "k", "k1")._jdf.queryExecution().executedPlan().toString()
    chosen = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "file#" in chosen and len(re.findall(r"[ (,]\d+(?=[,)])", chosen)) <= 3


def test_failed_compaction_leaves_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    table_of(spark, path, loads=2)
    before = bag(clustered.read_clustered(spark, path, SCHEMA))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(releases, "release", stop)
        with pytest.raises(RuntimeError):
            clustered.compact(spark, path, SCHEMA, ["k"])
    assert bag(clustered.read_clustered(spark, path, SCHEMA)) == before
    assert clustered.replaced_folders(spark, path) == []


def test_empty_table(spark, tmp_path):
    clustered.append_load(spark.createDataFrame([], SCHEMA), str(tmp_path), "none")
    clustered.compact(spark, str(tmp_path), SCHEMA, ["k"])
    assert clustered.read_clustered(spark, str(tmp_path), SCHEMA).count() == 0
