"""Invariants of the gold tables, and independence from how the inputs are partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitalake.plans import gold, inference
from vitalake.plans.params import resolve_run_ts
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw


def _silver(spark, sf, shuffle=None):
    frames = [silver_frame(spark, sf, n) for n in ("consultations", "claims", "terms", "members")]
    if shuffle:
        frames = [f.repartition(shuffle, F.rand(7)) for f in frames]
    return frames


def test_timeline_invariants(spark, sf001):
    visits, claims, terms, members = _silver(spark, sf001)
    fact = gold.clinical_interactions(visits, claims, terms, members).cache()
    n = fact.count()
    stats = fact.agg(F.min("interaction_key"), F.max("interaction_key"), F.count_distinct("interaction_key")).first()
    assert tuple(stats) == (1, n, n)
    claim_events = claims.join(members.select("certificate_number", "member_id"), "certificate_number", "left").count()
    assert n == visits.count() + terms.count() + claim_events


def test_keys_do_not_depend_on_input_partitioning(spark, sf001):
    a = gold.clinical_interactions(*_silver(spark, sf001))
    b = gold.clinical_interactions(*_silver(spark, sf001, shuffle=7))
    cols = ["interaction_key", "interaction_type", "interaction_id", "member_id", "interaction_date"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_diagnosis_and_inference_invariants(spark, sf001):
    visits, claims, _, members = _silver(spark, sf001)
    ts = resolve_run_ts(None)
    inferred = inference.infer_from_replies(visits, read_raw(spark, sf001, "model_replies"), ts).cache()
    assert inferred.count() == visits.where(F.col("closure_json").isNotNull()).count()
    dim = gold.diagnosis_dimension(silver_frame(spark, sf001, "diagnoses"), claims, inferred, members, ts)
    assert dim.where(F.col("total_patients") > F.col("total_occurrences")).count() == 0
    assert dim.where((F.col("total_occurrences") == 0) & F.col("avg_age_at_diagnosis").isNotNull()).count() == 0
