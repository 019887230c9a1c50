"""The corpus pipeline over a small table: every stage's decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == docs.count() and result.where("n_tokens <= 0").isEmpty()
