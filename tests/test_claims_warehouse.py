"""Claims carried through the warehouse batch by batch against a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import rows
from vitalake.plans.gold import clinical_interactions, diagnosis_dimension
from vitalake.plans.inference import infer_from_replies
from vitalake.plans.silver import silver_frame
from vitalake.sources.growing import GrowingTables
from vitalake.sources.raw import read_raw
from vitalake.streaming import claims_warehouse as job

OTHERS = ["certificates", "terms", "consultations", "pathologies", "model_replies"]
LOADED = ["_ingested_at", "_created_at"]


def plain(df):
    return rows(df.drop(*LOADED).collect())


@pytest.fixture
def landing(spark, sf0001, tmp_path):
    """A folder in which claims arrive file by file, newest rows first."""
    for name in OTHERS:
        os.symlink(os.path.abspath(f"{sf0001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    claims = read_raw(spark, sf0001, "claims")
    parts = claims.repartitionByRange(3, claims.CVE_MES.desc()).selectExpr("*", "spark_partition_id() p").checkpoint()

    def arrive(number):
        parts.where(f"p = {number}").drop("p").coalesce(1).write.parquet(str(tmp_path / f"claims-{number}.parquet"))
    return str(tmp_path), arrive


def assert_equals_rebuild(spark, source_dir, tables):
    visits, claims, terms, members, catalog = (
        silver_frame(spark, source_dir, n) for n in ("consultations", "claims", "terms", "members", "diagnoses"))
    inferred = infer_from_replies(visits, read_raw(spark, source_dir, "model_replies"), dt.datetime(2025, 1, 1))
    assert plain(tables.read("silver_claims")) == plain(claims)
    assert plain(tables.read("bronze_claims").drop("_source_file")) == plain(read_raw(spark, source_dir, "claims"))
    assert plain(job.timeline(tables)) == plain(clinical_interactions(visits, claims, terms, members))
    assert plain(tables.read("dim_diagnoses")) == plain(
        diagnosis_dimension(catalog, claims, inferred, members, dt.datetime(2025, 1, 1)))


def test_arrivals_and_a_broken_batch_equal_a_rebuild(spark, sf0001, landing, monkeypatch):
    source_dir, arrive = landing
    out = f"{source_dir}/out"
    arrive(0)
    job.stream_claims_warehouse(spark, source_dir, out)
    arrive(1)
    # The second batch stops after most of its tables are written.
    monkeypatch.setattr(job, "presentation_order", lambda df: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError|division"):
        job.stream_claims_warehouse(spark, source_dir, out)
    monkeypatch.undo()
    arrive(2)
    events = job.stream_claims_warehouse(spark, source_dir, out)
    tables = GrowingTables(spark, out)
    assert len(tables.batches) >= 3
    assert_equals_rebuild(spark, sf0001, tables)
    assert events.count() == job.timeline(tables).where("interaction_type = 'SINIESTRO'").count()
    keys = [r[0] for r in job.timeline(tables).select("interaction_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_a_committed_batch_counts_once(spark, sf0001, tmp_path):
    job.stream_claims_warehouse(spark, sf0001, str(tmp_path))
    tables = GrowingTables(spark, str(tmp_path))
    before = tables.row_counts("timeline")
    job.add_claims(tables, read_raw(spark, sf0001, "claims"), 0, dt.datetime(2025, 1, 1))
    assert tables.row_counts("timeline") == before
    tables.compact("code_patients", 10**6)
    assert len(GrowingTables(spark, str(tmp_path)).parts["code_patients"][""]) == 1
    assert_equals_rebuild(spark, sf0001, tables)
