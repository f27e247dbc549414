"""Resuming and merging: only the right visits are asked again, and repeated merges change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitalake.plans import claims, inference
from vitalake.plans.params import resolve_run_ts
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_requests_only_missing_or_failed_visits(spark, sf001):
    replies = read_raw(spark, sf001, "model_replies")
    visits = silver_frame(spark, sf001, "consultations")
    cutoff = inference.first_pass_cutoff(replies)
    earlier = replies.where(F.col("replied_at") <= F.lit(cutoff))
    later = replies.where(F.col("replied_at") > F.lit(cutoff))
    asked = []

    def answer(pending):
        asked.append(pending)
        return later.join(pending, "consulta_id", "left_semi")

    final, pending = inference.resume_inference(visits, earlier, answer, resolve_run_ts(None))
    latest = inference.latest_replies(earlier)
    ok = latest.where(F.col("error").isNull() & F.col("reply").isNotNull()).select("consulta_id")
    noted = visits.where(F.col("closure_json").isNotNull()).select("consulta_id").distinct()
    assert _same(asked[0], noted.join(ok, "consulta_id", "left_anti"))
    assert asked[0].join(ok, "consulta_id", "left_semi").count() == 0
    full = inference.infer_from_replies(visits, replies, resolve_run_ts(None))
    assert _same(final, full)


def test_inferred_upsert_is_idempotent(spark, sf001):
    replies = read_raw(spark, sf001, "model_replies")
    visits = silver_frame(spark, sf001, "consultations")
    cutoff = inference.first_pass_cutoff(replies)
    ts = resolve_run_ts(None)
    first = inference.inferred_by_visit(visits, replies.where(F.col("replied_at") <= F.lit(cutoff)), ts)
    batch = replies.where(F.col("replied_at") > F.lit(cutoff))
    once = inference.merge_inferred(first, batch, ts.replace(day=2)).cache()
    twice = inference.merge_inferred(once, batch, ts.replace(day=3))
    assert _same(once, twice)
    assert once.select("consulta_id").distinct().count() == once.count()


def test_claims_merge_is_idempotent_and_equals_full_dedup(spark, sf001):
    raw = read_raw(spark, sf001, "claims")
    cutoff = claims.default_cutoff_month(raw)
    versions = claims.claim_versions(raw)
    existing = claims.claim_winners(raw.where(F.col("CVE_MES") <= F.lit(cutoff)))
    batch = versions.where((F.col("accounting_month") > F.lit(cutoff)) | F.col("accounting_month").isNull())
    once = claims.merge_claim_batch(existing, batch).cache()
    twice = claims.merge_claim_batch(once, batch)
    assert _same(once, twice)
    assert _same(once, claims.claim_winners(raw))


def test_dedup_report_counts(spark):
    from vitalake.sources.schemas import CLAIMS

    def row(claim_id):
        return (claim_id,) + (None,) * 12 + ("202001", "31/01/2020", "PAGO DIRECTO", "P", None)

    raw = spark.createDataFrame([row("A"), row("A"), row("A"), row("B"), row(None), row(None)], CLAIMS)
    report = claims.dedup_report(raw).first()
    assert (report.input_rows, report.kept_rows, report.dropped_rows, report.null_id_rows) == (6, 2, 4, 2)
    assert claims.claim_winners(raw).count() == report.kept_rows
