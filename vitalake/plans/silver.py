"""Silver layer: renamed, typed and repaired tables. Rows are never dropped or deduplicated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.dates import calendar_age, claim_date, iso_date
from vitalake.operators.lineage import LINEAGE_COLUMNS
from vitalake.plans.bronze import bronze_table
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.sources.warehouse import Warehouse

LAYER = "silver"


def clean_members(certificates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members: renamed columns, strict ISO birth date, age recomputed as calendar years."""
    birth = iso_date("fecha_nacimiento")
    return certificates.select(
        F.col("id").alias("member_id"),
        F.col("nombre").alias("full_name"),
        "email",
        calendar_age(birth, F.lit(as_of)).alias("age"),
        F.col("ciudad").alias("city"),
        birth.alias("birth_date"),
        F.col("numero_certificado").alias("certificate_number"),
        F.col("sexo").alias("gender"),
        *LINEAGE_COLUMNS,
    )


def clean_terms(terms: DataFrame) -> DataFrame:
    """Coverage terms: the member id (delivered as ``certificate_number``), typed dates, duration."""
    start, end = iso_date("fecha_inicio_vigencia"), iso_date("fecha_fin_periodo")
    return terms.select(
        F.col("id").alias("term_id"),
        F.col("certificate_number").alias("member_id"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.datediff(end, start).cast("bigint").alias("duration_days"),
        *LINEAGE_COLUMNS,
    )


def clean_consultations(consultations: DataFrame) -> DataFrame:
    """Visits: the member id, a typed visit date, the note passed through byte for byte."""
    return consultations.select(
        F.col("id").alias("consulta_id"),
        F.col("certificate_number").alias("member_id"),
        iso_date("fecha_consulta").alias("consultation_date"),
        "specialty",
        F.col("placed_by").alias("doctor_id"),
        F.col("closure").alias("closure_json"),
        *LINEAGE_COLUMNS,
    )


def claim_columns(claims: DataFrame) -> list:
    """The ten silver claim columns, with both mixed-format dates repaired."""
    return [
        F.col("SINIESTRO").alias("claim_id"),
        F.col("STATE").alias("state"),
        F.col("CIE10").alias("cie10_code"),
        F.col("DIAGNOSIS").alias("diagnosis"),
        claim_date("FECHA_OCURRIDO").alias("occurrence_date"),
        claim_date("FECHA_PAGO").alias("payment_date"),
        F.col("CAUSA").alias("cause"),
        F.col("TIPO_PAGO").alias("payment_type"),
        F.col("CLASF_PROV").alias("provider_classification"),
        F.col("NumCertificado").alias("certificate_number"),
    ]


def clean_claims(claims: DataFrame) -> DataFrame:
    """Claims: ten columns kept, dates repaired; amounts and accounting columns dropped."""
    return claims.select(*claim_columns(claims), *LINEAGE_COLUMNS)


def clean_catalog(pathologies: DataFrame) -> DataFrame:
    """Catalog: renamed only; duplicates, nulls and trailing blanks stay."""
    return pathologies.select(
        F.col("id").alias("diagnosis_id"),
        F.col("code").alias("cie10_code"),
        F.col("name").alias("diagnosis_name"),
        *LINEAGE_COLUMNS,
    )


# silver table name -> (raw input, builder)
SILVER_TABLES = {
    "members": ("certificates", clean_members),
    "terms": ("terms", clean_terms),
    "consultations": ("consultations", clean_consultations),
    "claims": ("claims", clean_claims),
    "diagnoses": ("pathologies", clean_catalog),
}


def build_silver(name: str, bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    builder = SILVER_TABLES[name][1]
    return builder(bronze, as_of) if name == "members" else builder(bronze)


def silver_frame(
    spark: SparkSession,
    source_dir: str,
    name: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """A silver table built lazily from the raw input (no write)."""
    raw_name = SILVER_TABLES[name][0]
    return build_silver(name, bronze_table(spark, source_dir, raw_name, resolve_run_ts(run_ts, as_of)), as_of)


def _publish(spark, source_dir, name, warehouse, as_of, run_ts) -> DataFrame:
    wh = warehouse or Warehouse.scratch(spark)
    wh.publish(LAYER, {name: silver_frame(spark, source_dir, name, as_of, run_ts)})
    return wh.read(LAYER, name)


def silver_members(spark, source_dir, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Clean members and store them in silver; a non-date birth date fails the job."""
    return _publish(spark, source_dir, "members", warehouse, as_of, run_ts)


def silver_terms(spark, source_dir, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Clean coverage terms and store them in silver."""
    return _publish(spark, source_dir, "terms", warehouse, as_of, run_ts)


def silver_consultations(spark, source_dir, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Clean visits and store them in silver."""
    return _publish(spark, source_dir, "consultations", warehouse, as_of, run_ts)


def silver_claims(spark, source_dir, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Clean claims and store them in silver."""
    return _publish(spark, source_dir, "claims", warehouse, as_of, run_ts)


def silver_diagnoses(spark, source_dir, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Clean the code catalog and store it in silver."""
    return _publish(spark, source_dir, "diagnoses", warehouse, as_of, run_ts)
