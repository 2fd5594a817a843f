"""The pipeline stages over odd rows: each takes what the one before kept."""

import corpus_pipeline
from cinelake.llm.texts import kept_once

EXTRA = ["quality", "label", "score", "text_id", "row_key"]


def test_stages_keep_columns_and_clean_documents(spark, odd_rows, no_rows):
    docs = odd_rows
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = kept_once(stage(spark, docs, ""))
        assert kept.columns == odd_rows.columns
        assert kept.count() <= docs.count()
        assert [tuple(r) for r in kept.select(EXTRA).distinct().collect()] == [(1, 2, 3, "x", "y")]
        docs = kept
    assert set(range(24)) <= {r.doc_id for r in docs.collect()}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark, no_rows):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_rows, "").count() == 0
