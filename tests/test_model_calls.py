"""A stopped extraction goes on where it stopped."""

from __future__ import annotations

import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vitalake.plans import model_calls
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counting_client(folder: str, stop_after: int | None = None, crash: bool = False):
    """A made-up model that notes every call in a file, and stops or dies after some calls."""
    class Client:
        def __init__(self):
            self.calls = 0

        def complete(self, prompt: str) -> str:
            if stop_after is not None and self.calls >= stop_after:
                if crash:
                    os._exit(1)
                raise model_calls.StopCalling
            self.calls += 1
            with open(f"{folder}/{os.getpid()}", "a") as calls:
                calls.write(prompt.split("Visit note:\n")[1].split("\nCatalog")[0].replace("\n", " ") + "\n")
            return '{"cie10_code": "Z00"}'
    return Client


def calls_in(folder) -> Counter:
    return Counter(line for name in os.listdir(folder) for line in open(f"{folder}/{name}"))


@pytest.fixture
def open_visits(spark, sf0001, tmp_path):
    """The tables with most recorded replies taken away; notes are made distinct to count calls."""
    for name in ("pathologies", "certificates"):
        os.symlink(os.path.abspath(f"{sf0001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    read_raw(spark, sf0001, "model_replies").where("consulta_id % 3 = 0").write.parquet(f"{tmp_path}/model_replies.parquet")
    visits = read_raw(spark, sf0001, "consultations")
    visits.withColumn("closure", F.when(F.col("closure").isNotNull(), F.concat(F.lit("visit "), F.col("id").cast("string")))).write.parquet(
        f"{tmp_path}/consultations.parquet")
    (tmp_path / "calls").mkdir()
    return str(tmp_path)


@pytest.mark.parametrize("crash", [False, True])
def test_answered_visits_are_not_asked_again(spark, open_visits, crash):
    calls, log = f"{open_visits}/calls", f"{open_visits}/log"
    notes = {r[0] for r in spark.read.parquet(f"{open_visits}/consultations.parquet").where("closure is not null").select("id").collect()}
    good = {r[0] for r in model_calls.good_answers(read_raw(spark, open_visits, "model_replies")).collect()}
    size = {"log": log, "concurrency": 2, "calls_per_task": 20}
    if crash:
        # Every worker dies at its 16th call: full tasks fail, after shorter ones have stored their answers.
        with pytest.raises(Exception):
            model_calls.resume_model_calls(spark, open_visits, counting_client(calls, 16, True), **size)
    else:
        model_calls.resume_model_calls(spark, open_visits, counting_client(calls, 7), **size)
    stored = {r[0] for r in model_calls.stored_answers(spark, log).select("consulta_id").collect()}
    first = calls_in(calls)
    assert len(stored) < len(notes - good)
    if not crash:
        assert sum(first.values()) == len(stored) > 0

    warehouse = Warehouse.scratch(spark)
    result = model_calls.resume_model_calls(spark, open_visits, counting_client(calls), warehouse=warehouse, **size).collect()
    again = calls_in(calls) - first
    assert {r.consulta_id for r in result} == notes and len(result) == len(notes)
    asked = {r.consulta_id for r in result if r.model_calls}
    assert asked == notes - good - stored
    assert again == Counter(f"visit {i}\n" for i in asked)
    assert warehouse.read("gold", "inferred_diagnoses").where("extracted_cie10 is null and confidence_score = 0").count() == 0

    third = model_calls.resume_model_calls(spark, open_visits, counting_client(calls), **size)
    assert third.where("model_calls > 0").count() == 0 and third.count() == len(notes)


def test_rounds_grow_while_the_model_is_quick(spark, tmp_path):
    """A thousand made-up notes, one call per task at first: rounds do not grow in number with the visits."""
    visits = spark.range(1000).selectExpr("id as consulta_id", "'x' as specialty", "concat('note ', id) as closure_json")
    (tmp_path / "calls").mkdir()
    answers = model_calls.call_pending(visits, spark.createDataFrame([], model_calls.MODEL_REPLIES), "", counting_client(
        str(tmp_path / "calls")), str(tmp_path / "log"), concurrency=2, calls_per_task=1)
    assert answers.count() == answers.select("consulta_id").distinct().count() == 1000
    assert sum(calls_in(tmp_path / "calls").values()) == 1000
    assert len(answers.inputFiles()) < 100
