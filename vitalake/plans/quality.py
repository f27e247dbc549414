"""Quality jobs: input profiles, the warehouse's 36 layer checks, policies and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.dates import claim_date
from vitalake.operators.quality import (
    accepted_value_failures, null_profile, orphan_keys, repeated_value_count, repeated_values,
    rule_failures, union_all,
)
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw
from vitalake.sources.schemas import RAW_SCHEMAS
from vitalake.sources.warehouse import Warehouse

RAW_TABLES = list(RAW_SCHEMAS)

# The warehouse's layer checks: (layer, table, column, check). "relationships" checks the
# column against dim_members.member_id.
LAYER_CHECKS = [
    *[("bronze", t, "id", c) for t in ("certificates", "terms", "consultations", "pathologies")
      for c in ("not_null", "unique")],
    ("bronze", "claims", "SINIESTRO", "not_null"), ("bronze", "claims", "SINIESTRO", "unique"),
    ("silver", "silver_members", "member_id", "not_null"), ("silver", "silver_members", "member_id", "unique"),
    ("silver", "silver_members", "certificate_number", "not_null"),
    ("silver", "silver_terms", "term_id", "not_null"), ("silver", "silver_terms", "term_id", "unique"),
    ("silver", "silver_consultations", "consulta_id", "not_null"),
    ("silver", "silver_consultations", "consulta_id", "unique"),
    ("silver", "silver_claims", "claim_id", "not_null"), ("silver", "silver_claims", "claim_id", "unique"),
    ("silver", "silver_diagnoses", "diagnosis_id", "not_null"),
    ("silver", "silver_diagnoses", "diagnosis_id", "unique"),
    ("silver", "silver_diagnoses", "cie10_code", "not_null"),
    ("gold", "fact_clinical_interactions", "interaction_key", "not_null"),
    ("gold", "fact_clinical_interactions", "interaction_key", "unique"),
    ("gold", "fact_clinical_interactions", "member_id", "relationships"),
    ("gold", "dim_members", "member_id", "not_null"), ("gold", "dim_members", "member_id", "unique"),
    ("gold", "dim_diagnoses", "diagnosis_key", "not_null"), ("gold", "dim_diagnoses", "diagnosis_key", "unique"),
    ("gold", "dim_diagnoses", "cie10_code", "not_null"), ("gold", "dim_diagnoses", "cie10_code", "unique"),
    *[("gold", "dim_diagnoses", c, "not_null")
      for c in ("diagnosis_name", "cie10_category", "total_patients", "total_occurrences", "_created_at")],
]

# Report table name -> (layer, stored table name).
TABLE_LOCATIONS = {
    **{t: ("bronze", t) for t in ("certificates", "terms", "consultations", "claims", "pathologies")},
    "silver_members": ("silver", "members"), "silver_terms": ("silver", "terms"),
    "silver_consultations": ("silver", "consultations"), "silver_claims": ("silver", "claims"),
    "silver_diagnoses": ("silver", "diagnoses"),
    "fact_clinical_interactions": ("gold", "fact_clinical_interactions"),
    "dim_members": ("gold", "dim_members"), "dim_diagnoses": ("gold", "dim_diagnoses"),
}

SEVERITY = {"bronze": "error", "silver": "warn", "gold": "error"}

REPORT_SCHEMA = "layer string, table_name string, column_name string, check_name string, failures bigint, passed boolean"


def run_layer_checks(tables: dict[str, DataFrame], layers: tuple[str, ...] = ("bronze", "silver", "gold"),
                     names: set[str] | None = None) -> DataFrame:
    """Run the layer checks over the given tables (keyed by report table name), optionally
    only those of some layers or some table names.

    The not-null checks of one table share one scan; each unique check is one grouped
    count; the relationship check is one anti join of pre-counted keys.
    """
    parts = []
    for table in dict.fromkeys(t for layer, t, _, _ in LAYER_CHECKS
                               if layer in layers and (names is None or t in names)):
        df = tables[table]
        checks = [(layer, col, chk) for layer, t, col, chk in LAYER_CHECKS if t == table]
        layer = checks[0][0]
        not_null = [col for _, col, chk in checks if chk == "not_null"]
        failures: dict[tuple[str, str], DataFrame] = {}
        if not_null:
            prof = null_profile(df, table, not_null)
            for col in not_null:
                failures[(col, "not_null")] = prof.where(F.col("column_name") == col).select(
                    F.col("null_rows").alias("failures"))
        for _, col, chk in checks:
            if chk == "unique":
                failures[(col, chk)] = repeated_value_count(df, col)
            elif chk == "relationships":
                failures[(col, chk)] = orphan_keys(df, col, tables["dim_members"], "member_id").agg(
                    F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
        for _, col, chk in checks:
            parts.append(failures[(col, chk)].select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(chk).alias("check_name"), F.col("failures").cast("bigint").alias("failures"),
            ))
    return union_all(parts).withColumn("passed", F.col("failures") == 0)


def stored_tables(warehouse: Warehouse, run_ids: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The checked tables from a warehouse (optionally an uncommitted run of a layer)."""
    out = {}
    for name, (layer, stored) in TABLE_LOCATIONS.items():
        if run_ids and layer in run_ids:
            out[name] = warehouse.read_version(layer, run_ids[layer], stored)
        elif warehouse.exists(layer, stored):
            out[name] = warehouse.read(layer, stored)
    return out


def policy_verdicts(report: DataFrame) -> DataFrame:
    """Per layer present: failed checks, severity, and 'fail' / 'warn' / 'pass'."""
    severity = F.when(F.col("layer") == "silver", "warn").otherwise("error")
    per_layer = report.groupBy("layer").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    return per_layer.select(
        "layer", "failed_checks", severity.alias("severity"),
        F.when(F.col("failed_checks") == 0, "pass").when(severity == "error", "fail").otherwise("warn").alias("verdict"),
    )


# ---- job functions over the raw inputs ------------------------------------------------------


def _raw(spark, source_dir) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in RAW_TABLES}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every column of every raw table (one scan per table)."""
    return union_all([null_profile(df, t) for t, df in _raw(spark, source_dir).items()])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-column values seen in more than one row, per raw table."""
    parts = []
    for t, df in _raw(spark, source_dir).items():
        key = df.columns[0]
        parts.append(repeated_values(df, key).select(
            F.lit(t).alias("table_name"), F.col(key).cast("string").alias("value"), "occurrences"))
    return union_all(parts)


RELATIONSHIPS = [
    ("terms", "certificate_number", "certificates", "id"),
    ("consultations", "certificate_number", "certificates", "id"),
    ("claims", "NumCertificado", "certificates", "numero_certificado"),
    ("model_replies", "consulta_id", "consultations", "id"),
    ("coded_notes", "consulta_id", "consultations", "id"),
]


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child keys with no parent row, per declared relationship."""
    raw = _raw(spark, source_dir)
    return union_all([
        orphan_keys(raw[child], col, raw[parent], key).select(
            F.lit(f"{child}.{col}").alias("relationship"), F.col("key_value").cast("bigint"), "child_rows")
        for child, col, parent, key in RELATIONSHIPS
    ])


def check_non_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw input and whether it has any rows."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        for t, df in _raw(spark, source_dir).items()
    ])


# Enumerated columns and their accepted values (exact text).
ACCEPTED_VALUES = [
    ("certificates", "sexo", ["M", "F"]),
    ("claims", "CAUSA", ["ENFERMEDAD", "ACCIDENTE"]),
    ("claims", "TIPO_PAGO", ["PAGO DIRECTO", "REEMBOLSO"]),
]


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the accepted sets of the enumerated columns."""
    return union_all([
        accepted_value_failures(read_raw(spark, source_dir, t), t, c, vals) for t, c, vals in ACCEPTED_VALUES
    ])


def check_business_rules(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows breaking 'term start before end' and 'member age at least 65' (null passes)."""
    terms = silver_frame(spark, source_dir, "terms", as_of)
    members = silver_frame(spark, source_dir, "members", as_of)
    return rule_failures(terms, "term_start_before_end", F.col("start_date") < F.col("end_date")).unionByName(
        rule_failures(members, "member_age_at_least_65", F.col("age") >= 65))


def quality_report(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                   as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime | None = None) -> DataFrame:
    """The 36 layer checks over a built warehouse; without one, the layers are built first."""
    if warehouse is not None and warehouse.exists("gold", "dim_diagnoses"):
        return run_layer_checks(stored_tables(warehouse))
    from vitalake.plans.refresh import full_refresh

    return full_refresh(spark, source_dir, warehouse, as_of, run_ts)


def enforce_quality_policy(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                           as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the layers, each only if the one before may be used, and return one verdict per layer.

    A bronze failure keeps silver and gold from being written; a gold failure keeps gold unpublished.
    """
    from vitalake.plans.refresh import refresh_under_policy

    return policy_verdicts(refresh_under_policy(spark, source_dir, warehouse or Warehouse.scratch(spark), as_of, run_ts))


# ---- join coverage and reconciliation -------------------------------------------------------


def join_coverage(name: str, left: DataFrame, key: str, members: DataFrame, member_key: str) -> DataFrame:
    """Left rows, rows whose key finds no member, rows whose key finds several.

    Both sides are counted per key first, so the join moves one row per key.
    """
    left_keys = left.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    member_keys = members.where(F.col(member_key).isNotNull()).groupBy(F.col(member_key).alias("k")).agg(
        F.count(F.lit(1)).alias("matches"))
    joined = left_keys.join(member_keys, "k", "left")
    return joined.agg(
        F.sum("rows").alias("left_rows"),
        F.coalesce(F.sum(F.when(F.col("matches").isNull(), F.col("rows"))), F.lit(0)).alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(F.col("matches") >= 2, F.col("rows"))), F.lit(0)).alias("multi_matched_rows"),
    ).select(F.lit(name).alias("join_name"), F.coalesce("left_rows", F.lit(0)).cast("bigint").alias("left_rows"),
             F.col("unmatched_rows").cast("bigint"), F.col("multi_matched_rows").cast("bigint"))


def key_coverage(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Unmatched and multiply matched keys for each left join of the warehouse."""
    from vitalake.plans.inference import infer_from_replies

    s = {n: silver_frame(spark, source_dir, n, as_of, run_ts) for n in ("members", "consultations", "claims", "terms")}
    inferred = infer_from_replies(s["consultations"], read_raw(spark, source_dir, "model_replies"),
                                  resolve_run_ts(run_ts, as_of))
    m = s["members"]
    return union_all([
        join_coverage("visits_members", s["consultations"], "member_id", m, "member_id"),
        join_coverage("claims_members", s["claims"], "certificate_number", m, "certificate_number"),
        join_coverage("terms_members", s["terms"], "member_id", m, "member_id"),
        join_coverage("inferred_members", inferred, "member_id", m, "member_id"),
    ])


def reconcile_counts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                     as_of: dt.date = DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Stored gold interactions per type against their silver sources, and claim codes found in the catalog.

    Without a warehouse that has the timeline, it is built and stored first.
    """
    from vitalake.plans.gold import VISIT, CLAIM, TERM, fact_clinical_interactions

    s = {n: silver_frame(spark, source_dir, n, as_of, run_ts)
         for n in ("members", "consultations", "claims", "terms", "diagnoses")}
    if warehouse is not None and warehouse.exists("gold", "fact_clinical_interactions"):
        fact = warehouse.read("gold", "fact_clinical_interactions")
    else:
        fact = fact_clinical_interactions(spark, source_dir, warehouse, as_of, run_ts)
    targets = fact.groupBy("interaction_type").agg(F.count(F.lit(1)).alias("target_rows"))
    sources = union_all([
        s[src].agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(kind).alias("interaction_type"), "source_rows")
        for kind, src in ((VISIT, "consultations"), (TERM, "terms"), (CLAIM, "claims"))
    ])
    per_type = sources.join(targets, "interaction_type", "left").select(
        F.concat(F.lit("interactions_"), "interaction_type").alias("check_name"), "source_rows",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"))
    codes = s["diagnoses"].where(F.col("cie10_code").isNotNull()).select("cie10_code").distinct().withColumn(
        "_in", F.lit(True))
    coded = s["claims"].where(F.col("cie10_code").isNotNull()).groupBy("cie10_code").agg(F.count(F.lit(1)).alias("n"))
    catalog = coded.join(codes, "cie10_code", "left").agg(
        F.sum("n").alias("source_rows"), F.sum(F.when(F.col("_in"), F.col("n"))).alias("target_rows")
    ).select(F.lit("claim_codes_in_catalog").alias("check_name"),
             F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
             F.coalesce("target_rows", F.lit(0)).alias("target_rows"))
    return per_type.unionByName(catalog).select(
        "check_name", F.col("source_rows").cast("bigint"), F.col("target_rows").cast("bigint"),
        (F.col("target_rows") - F.col("source_rows")).cast("bigint").alias("difference"))


# ---- claim quarantine -----------------------------------------------------------------------


def quarantine_rows(claims: DataFrame, certificates: DataFrame) -> DataFrame:
    """One row per claim row and failed rule (claim_id, reason, raw_value); rows are not removed."""
    known = certificates.where(F.col("numero_certificado").isNotNull()).select(
        F.col("numero_certificado").alias("NumCertificado")).distinct().withColumn("_known", F.lit(True))
    occurred, paid = claim_date("FECHA_OCURRIDO"), claim_date("FECHA_PAGO")
    rules = [
        ("bad_occurrence_date", occurred.isNull(), F.col("FECHA_OCURRIDO")),
        ("bad_payment_date", paid.isNull(), F.col("FECHA_PAGO")),
        ("missing_code", F.col("CIE10").isNull() | (F.trim("CIE10") == ""), F.col("CIE10")),
        ("unknown_certificate", F.col("_known").isNull(), F.col("NumCertificado").cast("string")),
        ("paid_before_occurred", occurred.isNotNull() & paid.isNotNull() & (paid < occurred), F.col("FECHA_PAGO")),
    ]
    failed = F.filter(
        F.array(*[F.struct(F.when(cond, F.lit(reason)).alias("reason"), raw.alias("raw_value"))
                  for reason, cond, raw in rules]),
        lambda r: r["reason"].isNotNull(),
    )
    return (
        claims.join(known, "NumCertificado", "left")
        .select(F.col("SINIESTRO").alias("claim_id"), F.explode(failed).alias("f"))
        .select("claim_id", "f.reason", "f.raw_value")
    )


def quarantine_claims(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Failed validation rules per claim row, stored as the claims quarantine table."""
    wh = warehouse or Warehouse.scratch(spark)
    rows = quarantine_rows(read_raw(spark, source_dir, "claims"), read_raw(spark, source_dir, "certificates"))
    wh.publish("silver", {"claims_quarantine": rows})
    return wh.read("silver", "claims_quarantine")


def has_input(spark: SparkSession, source_dir: str, name: str) -> bool:
    try:
        read_raw(spark, source_dir, name).schema
        return True
    except AnalysisException:
        return False
