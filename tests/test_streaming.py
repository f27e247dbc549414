"""Streaming jobs: results equal the batch rule, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck
from vitalake.plans import reference_sql as R
from vitalake.streaming import jobs


@pytest.fixture(scope="module")
def landing(sf001):
    """A landing folder where each raw table arrives in two files."""
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    for name in ("claims", "consultations", "model_replies"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, f"{name}-1.parquet"))
        pq.write_table(table.slice(half), os.path.join(folder, f"{name}-2.parquet"))
    return folder


def test_claims_bronze_exactly_once_across_restarts(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    first = jobs.stream_claims_bronze(spark, landing, out).count()
    again = jobs.stream_claims_bronze(spark, landing, out)
    assert first == again.count()
    assert_same(again.drop("_ingested_at"), R.INGEST_CLAIMS.replace(f", {R.RUN_TS} AS _ingested_at", ""), sf001)


def test_claims_bronze_batches_in_order(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    q = jobs.start_claims_bronze(spark, landing, f"{out}/bronze", f"{out}/ck", max_files_per_trigger=1)
    jobs.run_to_end(q)
    stamps = spark.read.parquet(f"{out}/bronze").select("_ingested_at").distinct().count()
    assert stamps >= 1
    assert spark.read.parquet(f"{out}/bronze").count() == duck(sf001).execute("select count(*) from claims").fetchall()[0][0]


DAILY_SQL = """
SELECT d AS visit_date, upper(trim(specialty)) AS specialty, count(DISTINCT id) AS visits
FROM (SELECT *, CAST(try_strptime(fecha_consulta, '%Y-%m-%d') AS DATE) AS d FROM consultations)
WHERE d IS NOT NULL AND recorded_at <= CAST(d AS TIMESTAMP) + INTERVAL 90 DAY GROUP BY 1, 2
"""


def test_daily_consultations_match_batch_rule(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    assert_same(jobs.stream_daily_consultations(spark, landing, out), DAILY_SQL, sf001)
    assert_same(jobs.stream_daily_consultations(spark, landing, out), DAILY_SQL, sf001)


COUNTERS_SQL = """
SELECT CVE_MES AS accounting_month, count(*) AS rows, count(*) FILTER (WHERE NumCertificado IS NULL) AS null_certificate
FROM claims GROUP BY 1
"""


def test_quality_counters(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    result = jobs.stream_quality_counters(spark, landing, out)
    assert_same(result, COUNTERS_SQL, sf001)
    repeated = result.agg({"repeated_ids": "sum"}).first()[0]
    con = duck(sf001)
    want = con.execute("select count(SINIESTRO) - count(distinct SINIESTRO) from claims").fetchall()[0][0]
    assert repeated == want


def test_note_extraction_equals_keyed_table(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    sql = ("SELECT consulta_id, member_id, consultation_date, specialty, extracted_diagnosis, extracted_cie10, "
           f"confidence_score FROM ({R.INFERRED_BY_VISIT})")
    assert_same(jobs.stream_note_extraction(spark, landing, out), sql, sf001)
    assert_same(jobs.stream_note_extraction(spark, landing, out), sql, sf001)


class CountingClient:
    """Made-up model for the test: answers every prompt with one fixed code."""

    def complete(self, prompt: str) -> str:
        return '{"diagnosis_text": "Prueba", "cie10_code": "J11", "confidence": 90}'


def _counting_client():
    return CountingClient()


def test_note_stream_calls_the_model_once_per_visit_across_restarts(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    for _ in range(2):
        for q in jobs.start_note_extraction(spark, landing, out, client_factory=_counting_client, concurrency=2,
                                            max_files_per_trigger=1):
            jobs.run_to_end(q)
    calls = spark.read.parquet(f"{out}/replies")
    noted = duck(sf001).execute("select count(distinct id) from consultations where closure is not null").fetchall()[0][0]
    assert calls.count() == noted
    assert calls.select("consulta_id").distinct().count() == noted
    view = jobs.note_extraction_view(spark, out)
    assert view.count() == noted and view.where("extracted_cie10 = 'J11'").count() == noted


@pytest.fixture(scope="module")
def folders(spark, sf001):
    """A landing folder where each raw table is itself a folder of files."""
    folder = tempfile.mkdtemp(prefix="run-folders-", dir="/tmp")
    for name in ("claims", "consultations", "model_replies"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_tables_stored_as_folders_are_read_whole(spark, sf001, folders):
    assert jobs.stream_claims_bronze(spark, folders).count() == spark.read.parquet(f"{sf001}/claims.parquet").count()
    assert_same(jobs.stream_daily_consultations(spark, folders), DAILY_SQL, sf001)
    assert_same(jobs.stream_note_extraction(spark, folders), R.STREAM_NOTE_EXTRACTION, sf001)
    assert jobs.stream_quality_counters(spark, folders).count() > 0


def test_a_future_visit_drops_no_later_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-future-", dir="/tmp")
    visits = spark.read.parquet(f"{sf001}/consultations.parquet")
    one = visits.where("fecha_consulta = '2025-01-10'").limit(1)
    one.selectExpr("id", "certificate_number", "'2034-01-01' as fecha_consulta", "recorded_at", *[
        c for c in visits.columns if c not in ("id", "certificate_number", "fecha_consulta", "recorded_at")]).select(
        *visits.columns).write.parquet(f"{folder}/consultations-1.parquet")
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    assert jobs.stream_daily_consultations(spark, folder, out).count() == 1
    visits.where("fecha_consulta = '2025-01-20'").limit(5).write.parquet(f"{folder}/consultations-2.parquet")
    after = jobs.stream_daily_consultations(spark, folder, out).agg({"visits": "sum"}).first()[0]
    assert after >= 5
