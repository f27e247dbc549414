"""Language identification: accuracy on documents that training never saw, and odd rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from vitalake.llm import languages


def test_held_out_accuracy(spark, sf001):
    found = languages.language_id(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    unseen = found.join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    share, kept, n = unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                F.avg(F.col("accepted").cast("int")), F.count("*")).first()
    assert n > 150 and share >= 0.97 and kept >= 0.99


def test_untaught_language_goes_and_short_texts_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.train(docs.where("lang != 'es'"))
    untaught = languages.identify(docs.where("lang = 'es' and length(text) >= 40"), model)
    assert untaught.count() > 90 and untaught.where("accepted").count() <= 0.03 * untaught.count()
    unseen = docs.where((F.col("lang") != "es") & languages.held_out(F.col("doc_id")))
    for size in (12, 25, 50, 100):
        short = languages.identify(unseen.withColumn("text", F.substring("text", 1, size)), model)
        assert short.where("accepted").count() >= 0.97 * short.count()


def test_odd_rows(spark, sf001, odd_docs, no_docs):
    model = languages.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    got = languages.identify(odd_docs, model).collect()
    assert len(got) == odd_docs.count()
    assert {r.lang_pred for r in got if r.doc_id in (0, 1)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    assert languages.identify(no_docs, model).count() == 0
    kept = languages.in_known_languages(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.where("text is null").count() == 0


def test_without_labels_only_letters_count(spark, no_docs):
    model = languages.train(no_docs)
    assert languages.predict(model, pa.array(["word", "12", None]))[2].tolist() == [True, False, False]
    assert languages.predict(model, pa.array(["word"]))[0] == ["und"]
