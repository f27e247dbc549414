"""The layered table store: invisible until committed, newest version wins, types kept."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from vitalake.sources.warehouse import Warehouse, new_run_id


def test_versions_and_visibility(spark):
    root = tempfile.mkdtemp(prefix="run-wh-", dir="/tmp") + "/wh"
    wh = Warehouse(spark, root)
    first = spark.range(3).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    run = new_run_id()
    wh.write("silver", "t", first, run)
    assert not wh.exists("silver", "t")
    wh.commit("silver", run, ["t"])
    assert sorted(r.k for r in wh.read("silver", "t").collect()) == [0, 1, 2]

    other = Warehouse(spark, root)
    other.publish("silver", {"t": spark.range(5).select(F.col("id").alias("k"), F.lit("b").alias("v"))})
    assert wh.read("silver", "t").count() == 3
    wh.reload()
    assert wh.read("silver", "t").count() == 5


def test_partitioned_table_keeps_types_and_order(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-", dir="/tmp") + "/wh")
    df = spark.range(10).select(F.col("id").alias("k"), (F.col("id") % 3).alias("year"), F.lit("x").alias("v"))
    run = new_run_id()
    wh.write("gold", "p", df, run, partition_by=["year"])
    commit = wh.commit("gold", run, ["p"]).first()
    assert commit.row_count == 10
    back = Warehouse(spark, wh.root).read("gold", "p")
    assert back.dtypes == df.dtypes
    assert back.where("year = 1").count() == 3
