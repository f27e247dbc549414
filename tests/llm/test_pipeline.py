"""All stages on a small corpus with copies, benchmark texts and odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert kept.columns == docs.columns, name
        counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > 0
    tokens = corpus_pipeline.encode(spark, docs, sf0001)
    assert tokens.join(docs, ["doc_id", "text"]).count() == counts[-1]


def test_odd_and_empty_tables(spark, sf0001, odd_docs, no_docs):
    for docs in (odd_docs.selectExpr("*", "'x' as component", "1 as file", "2 as ranges"), no_docs):
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns[0] == "doc_id"
