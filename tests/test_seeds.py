"""The delimited seed readers keep quoted notes intact and fail on values that do not fit."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from vitalake.sources.raw import read_seed


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-seed-", dir="/tmp")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_semicolon_seed_keeps_quoted_note_with_separator_quotes_and_newline(spark):
    # Made-up visit rows; the second note holds a semicolon, doubled quotes and a newline.
    path = _write('id;certificate_number;closure\n1;7;"simple"\n2;8;"{""motivo"": ""dolor; fiebre""\nPLAN: reposo}"\n')
    rows = read_seed(spark, path, sep=";").orderBy("id").collect()
    assert len(rows) == 2
    assert rows[1].closure == '{"motivo": "dolor; fiebre"\nPLAN: reposo}'


def test_comma_seed_keeps_quotes_separators_and_newlines(spark):
    path = _write('code,name\nA00,"DOLOR ""AGUDO"", LEVE"\nA01,"two\nlines"\n')
    rows = read_seed(spark, path).orderBy("code").collect()
    assert [r.name for r in rows] == ['DOLOR "AGUDO", LEVE', "two\nlines"]


def test_comma_seed_infers_types(spark):
    path = _write("id,edad,fecha_nacimiento\n1,70,1955-01-01\n2,,1960-02-03\n")
    df = read_seed(spark, path)
    assert dict(df.dtypes)["id"] == "int" and df.count() == 2


def test_typed_seed_fails_on_values_that_do_not_fit(spark):
    path = _write("id,amount\n1,10\nx,20\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.StringType())])
    with pytest.raises(Exception, match="x"):
        read_seed(spark, path, schema).collect()


def test_visit_notes_round_trip_through_semicolon_seed(spark, sf0001):
    from pyspark.sql import functions as F

    from vitalake.sources.schemas import CONSULTATIONS

    visits = spark.read.schema(CONSULTATIONS).parquet(f"{sf0001}/consultations.parquet").drop("recorded_at")
    folder = tempfile.mkdtemp(prefix="run-seed-", dir="/tmp") + "/visits"
    (visits.write.option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
     .option("quoteAll", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    schema = T.StructType([f for f in CONSULTATIONS.fields if f.name != "recorded_at"])
    back = read_seed(spark, folder, schema, sep=";")
    assert back.count() == visits.count()
    assert back.exceptAll(visits).count() == 0 and visits.exceptAll(back).count() == 0
    assert back.where(F.length("closure") > 10000).count() == visits.where(F.length("closure") > 10000).count()


def test_bronze_from_delimited_files_equals_bronze_from_parquet(spark, sf0001):
    from vitalake.plans.bronze import load_bronze
    from vitalake.sources.raw import read_raw
    from vitalake.sources.warehouse import Warehouse

    folder = tempfile.mkdtemp(prefix="run-seed-", dir="/tmp")
    separators = {"certificates": ",", "terms": ",", "consultations": ";", "claims": ",", "pathologies": ","}
    for name, sep in separators.items():
        (read_raw(spark, sf0001, name).write.option("header", True).option("sep", sep).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{folder}/{name}.csv"))
    warehouse = Warehouse.scratch(spark)
    report = load_bronze(spark, folder, warehouse, separators=separators).collect()
    assert {r.source_file for r in report} == {f"{name}.csv" for name in separators}
    for name in separators:
        # A delimited file has no empty text: an empty field is null.
        raw = read_raw(spark, sf0001, name).replace("", None)
        back = warehouse.read("bronze", name).select(*raw.columns)
        assert back.count() == raw.count()
        assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty(), name


def test_every_text_survives_a_seed_file(spark, tmp_path):
    """Made-up values that delimited files often damage."""
    from vitalake.sources.raw import write_seed

    texts = ['"', '""', '"a', 'a"', "\\", '\\"', 'x\\', "\\n", "a\nb", "a\r\nb", "\r", "\n", " x ", "\t", ",", ";", ",;,", "NULL", "null", "#c",
             "'", "Ã‘ é 🙂", "007", "1e5", " ", "﻿x", "a b", '","', '";"\n"', "true", None, "x" * 100_000]
    rows = [(i, t, None if i % 2 else t) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "id bigint, name string, other string")
    for sep in (",", ";"):
        path = str(tmp_path / f"seed{ord(sep)}")
        write_seed(df, path, sep, rows_per_file=7)
        assert sorted(map(repr, read_seed(spark, path, df.schema, sep).collect())) == sorted(map(repr, df.collect()))


def test_rows_that_do_not_fit_stop_the_load(spark, sf0001):
    from vitalake.plans.bronze import SEED_SEPARATORS, load_bronze
    from vitalake.sources.raw import read_raw, write_seed
    from vitalake.sources.warehouse import Warehouse

    for damage in ("x1;7;2024-01-01;A;MED-1;note;\n", "1;7;2024-01-01\n", "1;7;2024-01-01;A;MED-1;note;;more\n"):
        folder = tempfile.mkdtemp(prefix="run-seed-", dir="/tmp")
        for name, sep in SEED_SEPARATORS.items():
            write_seed(read_raw(spark, sf0001, name).limit(20), f"{folder}/{name}.csv", sep)
        with open(f"{folder}/consultations.csv/part-damaged.csv", "w", encoding="utf-8") as fh:
            fh.write("id;certificate_number;fecha_consulta;specialty;placed_by;closure;recorded_at\n" + damage)
        warehouse = Warehouse.scratch(spark)
        with pytest.raises(Exception):
            load_bronze(spark, folder, warehouse, separators=SEED_SEPARATORS)
        assert not warehouse.current_versions("bronze")


def test_refresh_from_seed_files_equals_refresh_from_parquet(spark, sf0001):
    import os

    from vitalake.plans.bronze import SEED_SEPARATORS, load_seed_files
    from vitalake.plans.refresh import refresh
    from vitalake.sources.warehouse import Warehouse

    folder = tempfile.mkdtemp(prefix="run-seed-", dir="/tmp")
    load_seed_files(spark, sf0001, seed_dir=folder)
    os.symlink(os.path.abspath(f"{sf0001}/model_replies.parquet"), f"{folder}/model_replies.parquet")
    seeds, tables = Warehouse.scratch(spark), Warehouse.scratch(spark)
    assert sorted(refresh(spark, folder, seeds, separators=SEED_SEPARATORS).collect()) == sorted(refresh(spark, sf0001, tables).collect())
    for name in ("fact_clinical_interactions", "dim_diagnoses", "inferred_diagnoses"):
        a, b = seeds.read("gold", name), tables.read("gold", name)
        # Empty text is null in a seed file.
        assert a.exceptAll(b.replace("", None, ["diagnosis_name" if name == "dim_diagnoses" else "specialty"])).isEmpty() and a.count() == b.count(), name
