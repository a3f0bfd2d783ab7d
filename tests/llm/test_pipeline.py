"""The corpus pipeline on small tables: each stage takes effect on what the one before it kept."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stages(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, base), f"test-{name}")
        counts.append(docs.count())
        assert name == "byte_bpe" or docs.columns == columns
    assert counts[0] >= counts[1] >= counts[2] == counts[3] > 0
    assert counts[4] == counts[5] > 0
