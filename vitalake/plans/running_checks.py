"""Quality checks that stay current as data arrives, without reading old rows again.

What a check must remember is kept in growing tables:

* ``values``: every different value of a key column, once;
* ``repeats``: the values of a first column that came in more than one row;
* ``orphans``: child keys that no parent row has yet, with their rows;
* ``totals``: rows and null keys of each load.

A load is counted per value first, so a value repeated in millions of rows is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.quality import union_all
from vitalake.plans.quality import RELATIONSHIPS
from vitalake.sources.growing import GrowingTables
from vitalake.sources.schemas import RAW_SCHEMAS
from vitalake.sources.warehouse import stored

FIRST_COLUMNS = {table: schema.names[0] for table, schema in RAW_SCHEMAS.items()}


def key_columns(table: str) -> list[str]:
    """The columns of a table that some check is about."""
    children = [column for child, column, _, _ in RELATIONSHIPS if child == table]
    parents = [key for _, _, parent, key in RELATIONSHIPS if parent == table]
    return list(dict.fromkeys([FIRST_COLUMNS[table], *children, *parents]))


def value_counts(load: dict[str, DataFrame]) -> DataFrame:
    """(field, value, n) for the key columns of all arriving tables; a field is named table.column."""
    return union_all([
        rows.select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("field"), F.col(c).cast("string").alias("value")) for c in key_columns(table)
        ])).alias("k")).groupBy("k.field", "k.value").agg(F.count(F.lit(1)).alias("n"))
        for table, rows in load.items()])


def among(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """The known (field, value) pairs that are wanted. ``known`` is large and only scanned where ``wanted`` fits a broadcast."""
    return known.select("field", "value").join(wanted.select("field", "value"), ["field", "value"], "left_semi")


def seen(state: GrowingTables, table: str) -> DataFrame:
    return state.read(table) if table in state.parts else state.spark.createDataFrame([], "field string, value string")


def check_load(state: GrowingTables, load: dict[str, DataFrame], load_id: int) -> None:
    """Take the new rows of any of the raw tables into account; a load that was taken before changes nothing."""
    if not load or not state.begin(load_id):
        return
    counts = stored(value_counts(load), "load-values")
    firsts = [f"{table}.{column}" for table, column in FIRST_COLUMNS.items()]
    is_first = F.col("field").isin(firsts)
    state.stage("totals", counts.where(is_first).groupBy("field").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows")))

    given = counts.where("value is not null")
    known = stored(among(seen(state, "values"), given), "known-values")
    new = state.stage("values", given.join(known, ["field", "value"], "left_anti").select("field", "value"))
    again = given.where(is_first & (F.col("n") > 1)).select("field", "value").unionByName(known.where(is_first)).distinct()
    state.stage("repeats", again.join(among(seen(state, "repeats"), again), ["field", "value"], "left_anti"))

    parent_of = F.create_map(*[F.lit(x) for child, column, parent, key in RELATIONSHIPS for x in (f"{child}.{column}", f"{parent}.{key}")])
    waiting = given.select(F.col("field").alias("child"), "value", "n").where(parent_of[F.col("child")].isNotNull())
    if "orphans" in state.parts:
        waiting = waiting.unionByName(state.read("orphans"))
    waiting = stored(waiting.groupBy("child", "value").agg(F.sum("n").alias("n")).withColumn("field", parent_of[F.col("child")]), "waiting-keys")
    found = among(seen(state, "values").unionByName(new), waiting)
    state.stage("orphans", waiting.join(found, ["field", "value"], "left_anti").select("child", "value", "n"), replaces=True)
    state.commit(load_id)


def running_report(state: GrowingTables) -> DataFrame:
    """One row per check over everything that has arrived."""
    spark = state.spark
    # One row per field comes to the driver.
    totals = {r.field.split(".")[0]: (r.n, r.nulls) for r in state.read("totals").groupBy("field").agg(
        F.sum("rows").alias("n"), F.sum("null_rows").alias("nulls")).collect()}
    repeats = {r.field: r.n for r in state.read("repeats").groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    orphans = {r.child: r.n for r in state.read("orphans").groupBy("child").agg(F.sum("n").alias("n")).collect()}
    rows = []
    for table, column in FIRST_COLUMNS.items():
        n, nulls = totals.get(table, (0, 0))
        rows += [(table, column, "not_null", n, nulls), (table, column, "unique", n, repeats.get(f"{table}.{column}", 0))]
    rows += [(child, column, "relationships", totals.get(child, (0, 0))[0], orphans.get(f"{child}.{column}", 0))
             for child, column, _, _ in RELATIONSHIPS]
    return spark.createDataFrame(
        [(*row, row[-1] == 0) for row in rows],
        "table_name string, column_name string, check_name string, checked_rows bigint, failures bigint, passed boolean")
