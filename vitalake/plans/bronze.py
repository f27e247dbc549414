"""Bronze layer: raw inputs kept unchanged, stamped with lineage columns."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.lineage import LINEAGE_COLUMNS, stamp_lineage
from vitalake.operators.profile import column_profile
from vitalake.operators.quality import union_all
from vitalake.plans.params import resolve_run_ts
from vitalake.sources.raw import raw_path, read_raw, read_raw_seed, write_seed
from vitalake.sources.schemas import BRONZE_SOURCES
from vitalake.sources.warehouse import Warehouse, new_run_id, run_folder

log = logging.getLogger(__name__)

LAYER = "bronze"


class MissingKeyError(RuntimeError):
    """A raw input has rows without a key; the load publishes nothing."""


class EmptyInputError(RuntimeError):
    """A raw input has no rows; the load publishes nothing."""


def bronze_table(spark: SparkSession, source_dir: str, name: str, run_ts: dt.datetime,
                 separator: str | None = None) -> DataFrame:
    """Raw table read with its declared schema, every column kept, lineage added.

    With a ``separator`` the table is a delimited file instead of a Parquet table.
    """
    if separator:
        return stamp_lineage(read_raw_seed(spark, source_dir, name, separator), f"{name}.csv", run_ts)
    return stamp_lineage(read_raw(spark, source_dir, name), f"{name}.parquet", run_ts)


def first_column_report(df: DataFrame) -> DataFrame:
    """One row: null values and repeated values of the table's first column."""
    key = df.columns[0]
    per_value = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_values"),
    )


def ingest(
    spark: SparkSession,
    source_dir: str,
    name: str,
    warehouse: Warehouse | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Load one raw table into bronze and return the stored table.

    The first column is the table's key: the table is published only if it is never null.
    Repeated keys are logged, since extracts repeat rows.
    """
    wh = warehouse or Warehouse.scratch(spark)
    run_id = new_run_id()
    wh.write(LAYER, name, bronze_table(spark, source_dir, name, resolve_run_ts(run_ts)), run_id)
    stored = wh.read_version(LAYER, run_id, name)
    report = first_column_report(stored).first()
    key = stored.columns[0]
    if report.null_rows:
        raise MissingKeyError(f"{report.null_rows} rows of {name} have no {key}; nothing was published")
    if report.repeated_values:
        log.warning("bronze %s: %s repeated values in %s", name, report.repeated_values, key)
    wh.commit(LAYER, run_id, [name])
    return wh.read(LAYER, name)


def ingest_certificates(spark, source_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Members with certificates, unchanged, into bronze."""
    return ingest(spark, source_dir, "certificates", warehouse, run_ts)


def ingest_terms(spark, source_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Coverage terms, unchanged (duplicates kept), into bronze."""
    return ingest(spark, source_dir, "terms", warehouse, run_ts)


def ingest_consultations(spark, source_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Doctor visits with their notes byte for byte, into bronze."""
    return ingest(spark, source_dir, "consultations", warehouse, run_ts)


def ingest_claims(spark, source_dir, warehouse=None, run_ts=None) -> DataFrame:
    """Claims with every text column as received, into bronze."""
    return ingest(spark, source_dir, "claims", warehouse, run_ts)


def ingest_pathologies(spark, source_dir, warehouse=None, run_ts=None) -> DataFrame:
    """The diagnosis-code catalog, unchanged, into bronze."""
    return ingest(spark, source_dir, "pathologies", warehouse, run_ts)


def load_bronze(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_ts: dt.datetime | None = None,
    separators: dict[str, str] | None = None,
) -> DataFrame:
    """Load the five inputs in one run with one timestamp; one row count per table.

    The five tables are written as one uncommitted run; only when every one has rows are
    they committed together, so a missing or empty input leaves no partly written layer.
    ``separators`` names the inputs that arrive as delimited files, with their separators.
    """
    separators = separators or {}
    wh = warehouse or Warehouse.scratch(spark)
    ts = resolve_run_ts(run_ts)
    run_id = new_run_id()
    for name in BRONZE_SOURCES:
        wh.write(LAYER, name, bronze_table(spark, source_dir, name, ts, separators.get(name)), run_id)
    counts = wh.row_counts(LAYER, run_id, BRONZE_SOURCES)
    empty = [name for name in BRONZE_SOURCES if counts[name] == 0]
    if empty:
        raise EmptyInputError(f"raw inputs without rows: {', '.join(empty)}; nothing was published")
    commit = wh.commit(LAYER, run_id, BRONZE_SOURCES, counts)
    return commit.select(
        "table_name",
        F.concat("table_name", F.when(F.col("table_name").isin(*separators), ".csv").otherwise(".parquet")).alias("source_file"),
        "row_count",
        F.lit(ts).cast("timestamp").alias("ingested_at"),
    )


def reconcile_deliveries(claims: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per accounting month: announced files and rows against the rows received."""
    announced = manifest.groupBy("accounting_month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("announced_rows"))
    received = claims.groupBy(F.col("CVE_MES").alias("accounting_month")).agg(F.count(F.lit(1)).alias("received_rows"))
    counts = announced.join(received, "accounting_month", "full").na.fill(0, ["files", "announced_rows", "received_rows"])
    missing = F.col("announced_rows") - F.col("received_rows")
    return counts.select("accounting_month", "files", "announced_rows", "received_rows", missing.alias("missing_rows"),
                         ((F.col("files") > 0) & (missing == 0)).alias("is_complete"))


def claims_ingest_reconciliation(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the claims into bronze and compare the stored rows with what the sender announced."""
    return reconcile_deliveries(ingest_claims(spark, source_dir, warehouse),
                                spark.read.parquet(raw_path(source_dir, "claims_manifest")))


# How the inputs arrive as delimited files.
SEED_SEPARATORS = {"certificates": ",", "terms": ",", "consultations": ";", "claims": ",", "pathologies": ","}


def load_seed_files(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, seed_dir: str | None = None) -> DataFrame:
    """Deliver the five inputs as delimited files, load these into bronze, and profile what arrived.

    The profile has one row per table and column, so that a lost quote, blank or line break shows as
    a changed count of values or characters.
    """
    folder = seed_dir or run_folder(spark, "seed-files")
    for name, separator in SEED_SEPARATORS.items():
        write_seed(read_raw(spark, source_dir, name), f"{folder}/{name}.csv", separator)
    wh = warehouse or Warehouse.scratch(spark)
    load_bronze(spark, folder, wh, separators=SEED_SEPARATORS)
    profiles = [column_profile(wh.read(LAYER, name).drop(*LINEAGE_COLUMNS)).select(F.lit(name).alias("table_name"), "*")
                for name in SEED_SEPARATORS]
    return union_all(profiles)
