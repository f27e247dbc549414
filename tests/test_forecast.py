"""The cost forecast finds expensive members and knows nothing of the future."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import rows
from vitalake.plans import forecast
from vitalake.sources.raw import read_raw


def test_the_costliest_tenth_is_found(spark, sf001, tmp_path):
    got = forecast.member_cost_forecast(spark, sf001, model_dir=str(tmp_path / "model")).toPandas()
    assert len(got) == spark.read.parquet(f"{sf001}/certificates.parquet").count()
    assert got.expected_paid.notna().all() and (got.expected_paid >= 0).all()
    actual = got.actual_paid.astype(float)
    top = got.expected_paid.nlargest(len(got) // 10).index
    assert actual[top].sum() >= 0.17 * actual.sum()
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_later_rows_change_no_forecast(spark, sf0001, tmp_path):
    """Bookings, visits and terms after the cutoff are replaced by made-up ones."""
    os.symlink(os.path.abspath(f"{sf0001}/certificates.parquet"), tmp_path / "certificates.parquet")
    later = {"claims": F.col("CVE_MES") >= "202410", "consultations": F.col("recorded_at") >= "2024-10-01",
             "terms": F.col("fecha_inicio_vigencia") >= "2024-10-01"}
    for name, future in later.items():
        table = read_raw(spark, sf0001, name)
        new = table.where(future)
        if name == "claims":
            new = new.withColumns({"PAGOS": F.lit("999999"), "FECHA_OCURRIDO": F.lit("01/02/2023")})
        table.where(~future).unionByName(new).unionByName(new).write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = (forecast.member_cost_forecast(spark, d).select("member_id", F.round("expected_paid", 4)) for d in (sf0001, str(tmp_path)))
    assert rows(before.collect()) == rows(after.collect())


def test_no_members(spark, sf0001, tmp_path):
    for name in ("claims", "consultations", "terms"):
        os.symlink(os.path.abspath(f"{sf0001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    read_raw(spark, sf0001, "certificates").limit(0).write.parquet(f"{tmp_path}/certificates.parquet")
    assert forecast.member_cost_forecast(spark, str(tmp_path)).count() == 0
