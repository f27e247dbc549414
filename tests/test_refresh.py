"""Full rebuilds: empty target, idempotent rerun, quality gates, gold without model replies."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vitalake.plans import reference_sql as R
from vitalake.plans.bronze import EmptyInputError, load_bronze
from vitalake.plans.refresh import QualityGateError, refresh
from vitalake.sources.warehouse import Warehouse


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-", dir="/tmp") + "/wh")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_twice_gives_the_same_tables_and_report(spark, sf0001):
    wh = _warehouse(spark)
    first = refresh(spark, sf0001, wh).collect()
    assert len(first) == 36
    tables = {(layer, t): wh.read(layer, t).collect() for layer, t in
              [("bronze", "claims"), ("silver", "claims"), ("gold", "fact_clinical_interactions"),
               ("gold", "dim_diagnoses"), ("gold", "inferred_diagnoses")]}
    second = refresh(spark, sf0001, wh).collect()
    assert sorted(first) == sorted(second)
    fresh = Warehouse(spark, wh.root)
    for (layer, t), rows in tables.items():
        assert sorted(map(tuple, fresh.read(layer, t).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    assert_same(fresh.read("gold", "dim_diagnoses"), R.DIM_DIAGNOSES, sf0001)


def test_bronze_failure_stops_before_silver(spark, sf0001):
    wh = _warehouse(spark)
    with pytest.raises(QualityGateError):
        refresh(spark, sf0001, wh, enforce=True)
    assert wh.exists("bronze", "terms")
    assert not wh.exists("silver", "terms")


def test_gold_without_replies_uses_claims_alone(spark, sf0001):
    wh = _warehouse(spark)
    refresh(spark, sf0001, wh, use_replies=False)
    assert not wh.exists("gold", "inferred_diagnoses")
    dim = wh.read("gold", "dim_diagnoses")
    claims_only = R.DIM_DIAGNOSES.replace(
        f"""  UNION ALL
  SELECT i.extracted_cie10, i.member_id, m.age, i.consultation_date
  FROM ({R.INFER_DIAGNOSES}) i LEFT JOIN m ON i.member_id = m.member_id WHERE i.extracted_cie10 IS NOT NULL""", "")
    assert claims_only != R.DIM_DIAGNOSES
    assert_same(dim, claims_only, sf0001)


def test_empty_input_publishes_nothing(spark, sf0001):
    import os
    import shutil

    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    for name in ("certificates", "terms", "consultations", "claims", "pathologies"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    empty = spark.read.parquet(os.path.join(sf0001, "terms.parquet")).where(F.lit(False))
    os.remove(os.path.join(source, "terms.parquet"))
    empty.coalesce(1).write.parquet(os.path.join(source, "terms.parquet"))
    wh = _warehouse(spark)
    with pytest.raises(EmptyInputError):
        load_bronze(spark, source, wh)
    assert not any(wh.exists("bronze", t) for t in ("certificates", "terms", "claims"))


def test_gold_failure_leaves_gold_unpublished(spark, sf0001):
    import os

    from pyspark.sql import Window

    # Inputs made for the test: repeated keys removed so that bronze passes; the catalog keeps
    # its codes listed under two names, so the diagnosis dimension's code is not unique.
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    firsts = {"terms": "id", "consultations": "id", "claims": "SINIESTRO"}
    for name in ("certificates", "terms", "consultations", "claims", "pathologies", "model_replies"):
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name in firsts:
            key = firsts[name]
            df = df.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(*df.columns))).where(
                "_r = 1").drop("_r")
        df.write.parquet(os.path.join(source, f"{name}.parquet"))
    wh = _warehouse(spark)
    with pytest.raises(QualityGateError, match="gold"):
        refresh(spark, source, wh, enforce=True)
    assert wh.exists("silver", "claims")
    assert not wh.exists("gold", "dim_diagnoses")
    assert not wh.exists("gold", "fact_clinical_interactions")


class FixedCodeClient:
    """Made-up model for the test: every note gets the same code."""

    def complete(self, prompt: str) -> str:
        return '{"diagnosis_text": "Prueba", "cie10_code": "A00", "confidence": 88}'


def _fixed_client():
    return FixedCodeClient()


def test_refresh_with_a_live_client(spark, sf0001):
    wh = _warehouse(spark)
    report = refresh(spark, sf0001, wh, client_factory=_fixed_client, concurrency=2)
    assert report.count() == 36
    visits = wh.read("silver", "consultations")
    assert wh.read("silver", "model_replies").count() == visits.where(
        F.col("closure_json").isNotNull()).select("consulta_id").distinct().count()
    inferred = wh.read("gold", "inferred_diagnoses")
    assert inferred.count() == visits.where(F.col("closure_json").isNotNull()).count()
    assert inferred.where("extracted_cie10 = 'A00' and confidence_score = 88").count() == inferred.count()


def test_checks_subset_by_name(spark, sf0001):
    from vitalake.plans.quality import run_layer_checks, stored_tables

    wh = _warehouse(spark)
    refresh(spark, sf0001, wh, use_replies=False)
    subset = run_layer_checks(stored_tables(wh), names={"dim_members", "claims"}).collect()
    assert sorted((r.table_name, r.check_name) for r in subset) == [
        ("claims", "not_null"), ("claims", "unique"), ("dim_members", "not_null"), ("dim_members", "unique")]


def test_policy_writes_nothing_after_a_bronze_failure(spark, sf0001):
    import os

    from vitalake.plans.quality import enforce_quality_policy

    wh = _warehouse(spark)
    verdicts = {r.layer: r.verdict for r in enforce_quality_policy(spark, sf0001, wh).collect()}
    assert verdicts["bronze"] == "fail" and set(verdicts) == {"bronze", "silver", "gold"}
    assert os.listdir(wh.root) == ["bronze"]
