"""The corpus pipeline from raw documents to batches."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_some_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before or stage is corpus_pipeline.mix
    batches = corpus_pipeline.pack(spark, docs, small_dir)
    assert batches.count() == docs.count()


def test_run(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 50
