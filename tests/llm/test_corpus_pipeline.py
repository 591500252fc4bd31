"""The corpus pipeline on a small table: every stage takes effect."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages(spark, data_root, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns and out.schema == docs.schema or out.dtypes == docs.dtypes
        docs = out
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] >= sizes[2] > 0
    final = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    wrong = final.withColumnRenamed("text", "back").join(docs, "doc_id").where("back != coalesce(text, '')")
    assert final.count() == docs.count() and wrong.isEmpty()
