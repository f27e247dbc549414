"""Prompts carry the specialty, the note byte for byte, the whole catalog context and the reply format."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitalake.plans import inference
from vitalake.plans.silver import silver_frame


def test_prompts(spark, sf0001):
    prompts = inference.build_prompts(spark, sf0001)
    visits = silver_frame(spark, sf0001, "consultations")
    context = inference.catalog_context(spark, sf0001).first().context
    assert context.count("\n") == 49
    assert prompts.count() == visits.where(F.col("closure_json").isNotNull()).count()
    joined = prompts.join(visits.select("consulta_id", "closure_json", F.col("specialty").alias("s")).dropDuplicates(
        ["consulta_id"]), "consulta_id")
    checks = joined.select(
        F.col("prompt").contains(F.col("closure_json")).alias("note"),
        F.col("prompt").contains(F.coalesce(F.col("s"), F.lit("null"))).alias("specialty"),
        F.col("prompt").contains(F.lit(context)).alias("context"),
        (F.col("prompt").contains('"diagnosis_text"') & F.col("prompt").contains('"cie10_code"')
         & F.col("prompt").contains('"confidence"') & F.col("prompt").contains("0 to 100")).alias("format"))
    failed = checks.where(~(F.col("note") & F.col("specialty") & F.col("context") & F.col("format"))).count()
    assert failed == 0
