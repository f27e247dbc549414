"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from vitalake.plans import claims, coverage, gold, inference, members, quality, silver, timeline, visits

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_has_no_global_window_over_events(spark, sf0001):
    df = gold.clinical_interactions(*[silver.silver_frame(spark, sf0001, n)
                                      for n in ("consultations", "claims", "terms", "members")])
    text = plan(df)
    windows = [line for line in text.splitlines() if re.search(r"\bWindow\b", line)]
    assert windows, "expected the offsets window"
    assert all("_seq_" in line for line in windows)
    assert "rangepartitioning" in text.lower() or "Scan ExistingRDD" in text


@pytest.mark.parametrize("query", [
    gold.dim_diagnoses, inference.infer_diagnoses, inference.parse_replies, quality.check_not_null,
    claims.payment_lag_stats, claims.repeat_claims_30d, coverage.coverage_spells, members.member_360,
    visits.expand_closure_notes, visits.visit_to_claim_conversion, timeline.patient_journey,
])
def test_no_python_in_jvm_only_queries(spark, sf0001, query):
    text = plan(query(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(claims.payment_lag_stats(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text) or re.findall(r"ReadSchema: (struct<[^\]]*>)", text)
    text_all = " ".join(schemas) if schemas else text
    assert "PAGOS" not in text_all and "DIAGNOSIS" not in text_all


def test_stored_timeline_prunes_years(spark, sf0001):
    from pyspark.sql import functions as F

    stored = gold.fact_clinical_interactions(spark, sf0001)
    assert dict(stored.dtypes)["year"] == "bigint"
    assert stored.columns[-3:] == ["year", "month", "day_of_week"]
    text = plan(stored.where(F.col("year") == 2023))
    scans = [line for line in text.splitlines() if "PartitionFilters" in line]
    assert scans and all("PartitionFilters: []" not in line for line in scans)


def test_rebuild_joins_members_without_shuffling_bucketed_sides(spark, sf0001):
    import tempfile

    from vitalake.plans.refresh import refresh
    from vitalake.sources.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-", dir="/tmp") + "/wh")
    refresh(spark, sf0001, wh, use_replies=False)
    s = {n: wh.read("silver", n) for n in ("consultations", "terms", "members")}
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = s["consultations"].join(s["members"].select("member_id", "certificate_number"), "member_id", "left")
        text = plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text and "Exchange" not in text
