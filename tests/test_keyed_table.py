"""Keyed tables: merges touch few buckets and survive a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bookpulse.sources import keyed_table

SCHEMA = "k string, n long"


def _add(old, new):
    return old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))


def _merge(spark, path, rows, load, combine=_add):
    return keyed_table.merge_load(spark.createDataFrame(rows, SCHEMA), path, ["k"], load, combine, buckets=8)


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    path = str(tmp_path)
    _merge(spark, path, [(f"k{i}", 1) for i in range(50)] + [(None, 1)], "a")
    got = _merge(spark, path, [("k3", 5), (None, 2)], "b")
    assert {r["k"]: r["n"] for r in got.collect()} == {f"k{i}": 1 for i in range(50)} | {"k3": 6, None: 3}
    second = next(d for d in os.listdir(path) if d.startswith("version=2"))
    assert len([d for d in os.listdir(f"{path}/{second}") if d.startswith("bucket=")]) <= 2


def test_a_stopped_merge_changes_nothing_and_can_be_rerun(spark, tmp_path):
    path = str(tmp_path)
    before = _merge(spark, path, [("x", 1), ("y", 1)], "a")

    def stop(old, new):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        _merge(spark, path, [("x", 1)], "b", stop)
    assert sorted(map(tuple, before.collect())) == [("x", 1), ("y", 1)]
    for _ in range(2):
        got = _merge(spark, path, [("x", 1)], "b")
        assert sorted(map(tuple, got.collect())) == [("x", 2), ("y", 1)]


def test_empty_loads(spark, tmp_path):
    assert _merge(spark, str(tmp_path), [], "a").count() == 0
    assert _merge(spark, str(tmp_path), [("x", 1)], "b").count() == 1
