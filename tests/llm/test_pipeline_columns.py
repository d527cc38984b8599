"""Stages keep input columns that are called like an operator's own."""

from __future__ import annotations

import corpus_pipeline
from made_up_text import prose


def test_stages_keep_clashing_columns(spark, tmp_path):
    repeated = "this line stands in two documents"
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 40)}\n{repeated}", 7, 8, 9.5), (2, f"{repeated}\n{prose(2, 40)}", 17, 18, None)],
        "doc_id long, text string, n_lines long, N_Dropped long, quality_score double")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert good.columns == docs.columns
    assert sorted(good.collect()) == sorted(docs.collect())
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert tuple(rows[1])[2:] == (7, 8, 9.5) and tuple(rows[2])[2:] == (17, 18, None)
    assert repeated in rows[1]["text"] and repeated not in rows[2]["text"]
