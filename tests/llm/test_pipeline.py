"""The corpus pipeline end to end: what its stages keep, and documents with odd rows."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary folder")
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_take_effect(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids
        assert i in (0, 1) or left == ids
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        ids = left
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
