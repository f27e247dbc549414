"""The note coder: held-out category accuracy and well-formed predictions."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vitalake.plans import coder
from vitalake.sources.raw import read_raw


def test_held_out_category_accuracy(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-coder-", dir="/tmp") + "/model"
    result = coder.train_note_coder(spark, sf001, folder).cache()
    assert result.where(F.col("consulta_id") % 5 != 0).count() == 0
    coded = read_raw(spark, sf001, "coded_notes")
    assert result.count() == coded.where(F.col("consulta_id") % 5 == 0).join(
        coder._coded_notes(spark, sf001).select("consulta_id"), "consulta_id", "left_semi").count()
    accuracy = result.agg(F.avg((F.substring("predicted_code", 1, 3) == F.substring("true_code", 1, 3))
                                .cast("double"))).first()[0]
    assert accuracy >= 0.8
    assert result.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0

    predictions = coder.predict_note_codes(spark, sf001, folder)
    catalog = read_raw(spark, sf001, "pathologies").select(F.col("code").alias("predicted_code"))
    assert predictions.where(F.col("predicted_code").isNull()).count() == 0
    assert predictions.join(catalog, "predicted_code", "left_anti").count() == 0
    assert predictions.join(coded, "consulta_id", "left_semi").count() == 0
    assert predictions.select("consulta_id").distinct().count() == predictions.count()


def test_held_out_labels_do_not_reach_the_model(spark, sf001):
    coded = coder._coded_notes(spark, sf001)
    train = coded.where(F.col("consulta_id") % 5 != 0)
    catalog = coder._catalog(spark, sf001)
    def rounded(gains):
        return gains.select("slot", "category", F.round("gain", 9).alias("gain"), F.round("idf", 9).alias("idf"))

    a = rounded(coder.fit(train, catalog)["gains"])
    relabelled = coded.withColumn("true_code", F.when(F.col("consulta_id") % 5 == 0, F.lit("Z99.9"))
                                  .otherwise(F.col("true_code"))).where(F.col("consulta_id") % 5 != 0)
    b = rounded(coder.fit(relabelled, catalog)["gains"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_categories_outside_the_catalog_and_notes_without_words(spark):
    """Made-up notes; a coder used a category that the catalog does not have."""
    notes = spark.createDataFrame([(1, "dolor de oido", "H60"), (2, "fiebre alta", "Q99"), (3, "tos seca", "J06.9")],
                                  "consulta_id bigint, closure_json string, true_code string")
    catalog = spark.createDataFrame([("H60", "Otitis", "H60"), ("H60.1", "Otitis de oido", "H60"), ("J06.9", None, "J06")],
                                    "cie10_code string, diagnosis_name string, category string")
    model = coder.fit(notes, catalog)
    ask = spark.createDataFrame([(7, "Oído: otitis de dolor"), (8, "fiebre"), (9, "..."), (10, None)], "consulta_id bigint, closure_json string")
    got = {r.consulta_id: (r.predicted_code, r.score > 0) for r in coder.predict(model, ask).collect()}
    assert got[7] == ("H60.1", True) and {got[i][1] for i in (8, 9, 10)} == {False}
    assert len({got[i] for i in (8, 9, 10)}) == 1
