"""Data retention: members who left long ago disappear from every layer of the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.plans.bronze import load_bronze
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.refresh import write_gold, write_silver
from vitalake.plans.silver import build_silver
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import Warehouse, new_run_id, stored

DEFAULT_CUTOFF = dt.date(2024, 10, 1)
MEMBER_TABLES = ["certificates", "terms", "consultations", "claims", "model_replies", "coded_notes"]


def expired_members(members: DataFrame, terms: DataFrame, visits: DataFrame, claims: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ids of the members whose latest term, visit or claim date lies before ``cutoff``.

    Members without any date are not among them. Dates are reduced to one per member or
    certificate before they meet, so busy members cost no more than others.
    """
    by_certificate = claims.groupBy("certificate_number").agg(F.max("occurrence_date").alias("day"))
    days = terms.select("member_id", F.greatest("start_date", "end_date").alias("day")).unionByName(
        visits.select("member_id", F.col("consultation_date").alias("day"))).groupBy("member_id").agg(F.max("day").alias("day")).unionByName(
        by_certificate.join(members.select("member_id", "certificate_number"), "certificate_number").select("member_id", "day"))
    return days.groupBy("member_id").agg(F.max("day").alias("day")).where(F.col("day") < F.lit(cutoff)).select("member_id").join(
        members.select("member_id"), "member_id", "left_semi")


def without_members(tables: dict[str, DataFrame], expired: DataFrame) -> dict[str, DataFrame]:
    """The stored tables without the rows of the expired members.

    A claim goes when nobody else holds its certificate; replies and codes go with their visits.
    Rows that belong to no member stay.
    """
    def keep(name: str, key: str, gone: DataFrame) -> DataFrame:
        return tables[name].join(gone.toDF("_gone"), F.col(key) == F.col("_gone"), "left_anti")

    holders = tables["certificates"].select("numero_certificado", F.col("id").alias("member_id")).join(
        expired.withColumn("expired", F.lit(True)), "member_id", "left")
    certificates = holders.groupBy("numero_certificado").agg(F.bool_and(F.coalesce("expired", F.lit(False))).alias("expired")).where(
        "expired").select("numero_certificado")
    visits = tables["consultations"].join(expired, F.col("certificate_number") == F.col("member_id"), "left_semi").select("id").distinct()
    return {
        "certificates": keep("certificates", "id", expired),
        "terms": keep("terms", "certificate_number", expired),
        "consultations": keep("consultations", "certificate_number", expired),
        "claims": keep("claims", "NumCertificado", certificates),
        "model_replies": keep("model_replies", "consulta_id", visits),
        "coded_notes": keep("coded_notes", "consulta_id", visits),
    }


def outdated(warehouse: Warehouse, layer: str, source: str) -> bool:
    """Whether a layer was built before the newest table of the layer below it, or never."""
    built = warehouse.current_versions(layer)
    return not built or max(built.values()) < max(warehouse.current_versions(source).values())


def purge(warehouse: Warehouse, cutoff: dt.date = DEFAULT_CUTOFF, as_of: dt.date = DEFAULT_AS_OF,
          run_ts: dt.datetime | None = None) -> DataFrame:
    """Remove expired members from the stored bronze tables, then rebuild what is derived from them.

    All bronze tables change in one commit. A run that stopped before it leaves the warehouse as it
    was; after one that stopped later, the next run finds silver or gold older than bronze and
    rebuilds them. Returns the rows of each table before and after.

    Readers no longer see the removed rows, but the replaced table versions still hold them:
    ``Warehouse.superseded`` lists the folders for the operator to delete.
    """
    spark = warehouse.spark
    tables = {name: warehouse.read("bronze", name) for name in MEMBER_TABLES}
    before = {name: rows.count() for name, rows in tables.items()}
    after = before
    silver = [build_silver(name, tables[raw], as_of) for name, raw in
              (("members", "certificates"), ("terms", "terms"), ("consultations", "consultations"), ("claims", "claims"))]
    expired = stored(expired_members(*silver, cutoff), "expired-members")
    if not expired.isEmpty():
        run_id = new_run_id()
        for name, rows in without_members(tables, expired).items():
            warehouse.write("bronze", name, rows, run_id)
        after = warehouse.row_counts("bronze", run_id, MEMBER_TABLES)
        warehouse.commit("bronze", run_id, MEMBER_TABLES, after)
    if outdated(warehouse, "silver", "bronze"):
        write_silver(warehouse, as_of)
    if outdated(warehouse, "gold", "silver"):
        write_gold(warehouse, warehouse.read("bronze", "model_replies"), resolve_run_ts(run_ts, as_of))
    return spark.createDataFrame(
        [(name, before[name], before[name] - after[name], after[name]) for name in MEMBER_TABLES],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def purge_expired_members(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                          cutoff: dt.date = DEFAULT_CUTOFF, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Apply the retention policy to a warehouse; tables that it lacks are loaded from the raw inputs first."""
    wh = warehouse or Warehouse.scratch(spark)
    if not wh.exists("bronze", "certificates"):
        load_bronze(spark, source_dir, wh, resolve_run_ts(None, as_of))
    lacking = [name for name in MEMBER_TABLES if not wh.exists("bronze", name)]
    if lacking:
        wh.publish("bronze", {name: read_raw(spark, source_dir, name) for name in lacking})
    return purge(wh, cutoff, as_of)
