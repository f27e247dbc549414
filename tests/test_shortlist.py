"""Shortlists of catalog codes: recall against human coders, order, ties and blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Row, functions as F

from vitalake.plans import shortlist

VISITS = "consulta_id bigint, closure_json string"
CATALOG = "cie10_code string, diagnosis_name string"


def test_lists_hold_the_codes_that_coders_chose(spark, sf001, tmp_path):
    found = shortlist.note_code_shortlist(spark, sf001, prompts_folder=str(tmp_path / "prompts"))
    notes = spark.read.parquet(f"{sf001}/consultations.parquet").where("closure is not null").select("id").distinct()
    assert found.count() == notes.count() == found.select("consulta_id").distinct().count()
    assert found.where("size(array_distinct(cie10_codes)) != 50").count() == 0
    coded = spark.read.parquet(f"{sf001}/coded_notes.parquet").join(found, "consulta_id")
    share, n = coded.agg(F.avg(F.expr("int(array_contains(cie10_codes, cie10_code))")), F.count("*")).first()
    assert n > 1000 and share >= 0.9
    prompts = spark.read.parquet(str(tmp_path / "prompts")).join(found, "consulta_id")
    missing = F.exists("cie10_codes", lambda code: ~F.contains("prompt", F.concat(F.lit("\n- "), code, F.lit(": "))))
    assert prompts.count() == notes.count() and prompts.where(missing).count() == 0


def test_order_ties_and_odd_rows(spark):
    """Made-up names and notes; blocks of any size give the same lists."""
    catalog = spark.createDataFrame(
        [("B1", "Dolor de ojo"), ("A2", "dolor de oído agudo"), ("A1", "DOLOR DE OIDO"), ("A1", "Otalgia"), ("C1", "Tumor"),
         ("C0", None), (None, "Dolor"), ("C1", "Tumor")], CATALOG)
    visits = spark.createDataFrame(
        [(1, "Dolor de OÍDO, agudo"), (2, "otalgia"), (3, ""), (4, None), (5, "tumor " * 20_000), (6, "otalgia")], VISITS)
    want = {1: ["A2", "A1", "B1"], 2: ["A1", "C0", "C1"], 3: ["C0", "C1", "B1"], 5: ["C1", "C0", "B1"], 6: ["A1", "C0", "C1"]}
    for block in (1, 2, 100):
        rows = shortlist.shortlists(visits, catalog, 3, block).collect()
        assert {r.consulta_id: r.cie10_codes for r in rows} == want
    context = {r.consulta_id: r.context for r in rows}
    assert context[2] == "- A1: DOLOR DE OIDO\n- A1: Otalgia\n- C0: \n- C1: Tumor"


def test_small_and_empty_catalogs(spark):
    visits = spark.createDataFrame([(1, "dolor")], VISITS)
    assert shortlist.shortlists(visits, spark.createDataFrame([("A", "x"), ("B", "Dolor")], CATALOG)).first().cie10_codes == ["B", "A"]
    assert shortlist.shortlists(visits, spark.createDataFrame([], CATALOG)).first().cie10_codes == []


def test_common_words_are_scored_once():
    """Made-up catalog and notes: equal to scoring every code, though a set of common words is scored a single time."""
    rng = np.random.default_rng(5)
    weight = {f"w{i}": 1.0 + i // 3 for i in range(60)}
    rows = [Row(cie10_code=f"C{i:04}", lines="", weights=[(w, weight[w]) for j, w in enumerate(weight) if rng.random() < 1 / (1 + j)])
            for i in range(400)]
    index = shortlist.CodeIndex(rows)
    notes = [list(rng.choice([*weight, "other"], rng.integers(0, 9), replace=False)) for _ in range(300)]
    for note, found in zip(notes, index.fits(notes, 7).to_pylist()):
        want = sorted((-sum(v for w, v in r.weights if w in note), len(r.weights), r.cie10_code) for r in rows)[:7]
        assert [(f["miss"], f["size"], f["code"]) for f in found] == want
    assert 0 < len(index.wide) < len(weight) and 0 < len(index.known) <= index.KEPT
