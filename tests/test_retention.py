"""Removing members who left: every layer equals a rebuild without them, also after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import rows
from vitalake.plans import retention
from vitalake.plans.refresh import refresh
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import Warehouse

CUTOFF = dt.date(2024, 10, 1)


def test_expired_members(spark):
    old, new = dt.date(2020, 1, 1), dt.date(2025, 1, 1)
    members = spark.createDataFrame([(i, 100 + i) for i in range(1, 7)] + [(7, 106)], "member_id bigint, certificate_number bigint")
    terms = spark.createDataFrame(
        [(1, old, old), (2, old, None), (2, None, new), (3, old, CUTOFF), (4, None, None), (99, old, old)],
        "member_id bigint, start_date date, end_date date")
    visits = spark.createDataFrame([(5, old), (5, None), (None, new)], "member_id bigint, consultation_date date")
    claims = spark.createDataFrame([(105, old), (106, old), (None, new)], "certificate_number bigint, occurrence_date date")
    got = {r.member_id for r in retention.expired_members(members, terms, visits, claims, CUTOFF).collect()}
    assert got == {1, 5, 6, 7}


def test_layers_equal_a_rebuild_and_a_stopped_run_is_finished(spark, sf0001, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh(spark, sf0001, wh)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(retention, "write_gold", stop)
        with pytest.raises(RuntimeError):
            retention.purge_expired_members(spark, sf0001, wh)
    again = retention.purge_expired_members(spark, sf0001, Warehouse(spark, wh.root)).collect()
    assert len(again) == 6 and all(r.rows_removed == 0 and r.rows_before == r.rows_after for r in again)

    wh.reload()
    left = str(tmp_path / "left")
    for name in retention.MEMBER_TABLES:
        kept = wh.read("bronze", name)
        assert name == "coded_notes" or kept.count() < read_raw(spark, sf0001, name).count()
        kept.select(*read_raw(spark, sf0001, name).columns).write.parquet(f"{left}/{name}.parquet")
    read_raw(spark, sf0001, "pathologies").write.parquet(f"{left}/pathologies.parquet")
    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    refresh(spark, left, rebuilt)
    for layer in ("silver", "gold"):
        assert wh.current_versions(layer).keys() == rebuilt.current_versions(layer).keys()
        for name in wh.current_versions(layer):
            assert rows(wh.read(layer, name).collect()) == rows(rebuilt.read(layer, name).collect()), name

    replaced = wh.superseded("bronze")
    assert len(replaced) == 6 and all(spark.read.parquet(path).count() for path in replaced)
