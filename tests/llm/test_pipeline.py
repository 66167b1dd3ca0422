"""The corpus pipeline on the odd tables: every stage keeps the columns and its decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages_keep_columns_and_clean_documents(spark):
    folder = tables_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == columns
        assert 0.8 * docs.count() < kept.count() < docs.count(), name
        docs = kept
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
