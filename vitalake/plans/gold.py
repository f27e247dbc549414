"""Gold layer: member dimension, clinical-interaction timeline and diagnosis dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.bands import age_band
from vitalake.functions.dates import completed_age, day_of_week_sunday0
from vitalake.operators.keys import sequence_key
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.silver import silver_frame
from vitalake.sources.warehouse import Warehouse, new_run_id

LAYER = "gold"

VISIT, CLAIM, TERM = "CONSULTA", "SINIESTRO", "INICIO_MEMBRESIA"

# The timeline is stored one folder per event year, so year-filtered reads prune the rest.
TIMELINE_PARTITIONS = ["year"]

INTERACTION_COLUMNS = [
    "interaction_key", "interaction_type", "interaction_id", "member_id", "certificate_number",
    "interaction_date", "specialty", "doctor_id", "cie10_code", "claim_id", "closure_json",
    "_ingested_at", "year", "month", "day_of_week",
]


def member_dimension(members: DataFrame, unknown_age: str | None = None) -> DataFrame:
    """Silver members with a surrogate key and a four-way age band; narrow, no shuffle.

    A member without a birth date is in '85+' unless ``unknown_age`` gives a label for it.
    """
    return members.select(
        F.col("member_id").alias("member_key"),
        "member_id", "certificate_number", "full_name", "email", "age",
        age_band(F.col("age"), unknown_age).alias("age_group"),
        "birth_date", "city", "gender", "_ingested_at",
    )


def _null(dtype: str):
    return F.lit(None).cast(dtype)


EVENT_TYPES = {
    "specialty": "string", "doctor_id": "string", "cie10_code": "string", "claim_id": "string", "closure_json": "string",
}


def _events(rows: DataFrame, kind: str, event_id: str, date: str) -> DataFrame:
    """Rows with their member in the shared event columns; columns that a kind lacks are null."""
    extra = [F.col(c) if c in rows.columns else _null(t).alias(c) for c, t in EVENT_TYPES.items()]
    return rows.select(
        F.lit(kind).alias("interaction_type"), F.col(event_id).cast("string").alias("interaction_id"),
        "member_id", "certificate_number", F.col(date).alias("interaction_date"), *extra, "_ingested_at")


def with_holders(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claims joined to every member holding their certificate (none: null member columns).

    Claims without a certificate find nobody; they are dealt by their other columns, or all of them
    would meet in one task.
    """
    lost = F.when(F.col("certificate_number").isNull(), F.pmod(F.xxhash64(*claims.columns), F.lit(1000)) + 1).otherwise(0)
    return claims.withColumn("_spread", lost).join(
        members.withColumn("_spread", F.lit(0).cast("bigint")), ["certificate_number", "_spread"], "left").drop("_spread")


def claim_events(claims: DataFrame, members: DataFrame) -> DataFrame:
    """One event per claim row and member holding its certificate."""
    held = with_holders(claims, members.select("member_id", "certificate_number"))
    return _events(held, CLAIM, "claim_id", "occurrence_date")


def visit_and_term_events(visits: DataFrame, terms: DataFrame, members: DataFrame) -> DataFrame:
    """Visits and coverage starts, with the certificate of their member."""
    by_member = members.select("member_id", "certificate_number")
    return _events(visits.join(by_member, "member_id", "left"), VISIT, "consulta_id", "consultation_date").unionByName(
        _events(terms.join(by_member, "member_id", "left"), TERM, "term_id", "start_date"))


def interaction_events(visits: DataFrame, claims: DataFrame, terms: DataFrame, members: DataFrame) -> DataFrame:
    """Visits, claims and coverage starts reshaped to one event schema (before keys).

    No join side is forced to broadcast, since the member table grows with the data; adaptive
    execution decides.
    """
    return visit_and_term_events(visits, terms, members).unionByName(claim_events(claims, members))


def interaction_order() -> list:
    """Date (nulls last), id as text, type, member; the rest only breaks exact ties."""
    lead = [
        F.col("interaction_date").asc_nulls_last(), F.col("interaction_id").asc_nulls_last(),
        F.col("interaction_type").asc(), F.col("member_id").asc_nulls_last(),
    ]
    rest = ["certificate_number", "specialty", "doctor_id", "cie10_code", "claim_id",
            "_ingested_at"]
    # Notes are long, and samples of the order travel to the driver: their hash is enough.
    return lead + [F.col(c).asc_nulls_last() for c in rest] + [F.xxhash64("closure_json").asc()]


def clinical_interactions(visits: DataFrame, claims: DataFrame, terms: DataFrame, members: DataFrame) -> DataFrame:
    """One timeline of visits, claims and coverage starts with a gap-free key and calendar parts."""
    events = interaction_events(visits, claims, terms, members)
    return with_calendar(sequence_key(events, interaction_order(), "interaction_key"))


def with_calendar(keyed: DataFrame) -> DataFrame:
    """Keyed events as the stored timeline has them."""
    d = F.col("interaction_date")
    return keyed.withColumns(
        {"year": F.year(d).cast("bigint"), "month": F.month(d).cast("bigint"), "day_of_week": day_of_week_sunday0(d)}
    ).select(*INTERACTION_COLUMNS)


def _age_on(date_col: str, completed_ages: bool):
    return completed_age(F.col("birth_date"), F.col(date_col)) if completed_ages else F.col("age")


def claim_occurrences(claims: DataFrame, members: DataFrame, completed_ages: bool = False) -> DataFrame:
    """(cie10_code, member_id, age, occurred_on) per coded claim and member holding its certificate."""
    coded = claims.where(F.col("cie10_code").isNotNull()).select("cie10_code", "certificate_number", "occurrence_date")
    return with_holders(coded, members.select("member_id", "certificate_number", "age", "birth_date")).select(
        "cie10_code", "member_id", _age_on("occurrence_date", completed_ages).alias("age"),
        F.col("occurrence_date").alias("occurred_on"))


def inferred_occurrences(inferred: DataFrame, members: DataFrame, completed_ages: bool = False) -> DataFrame:
    """The same for diagnoses that a model found in visit notes."""
    return (
        inferred.where(F.col("extracted_cie10").isNotNull())
        .select(F.col("extracted_cie10").alias("cie10_code"), "member_id", "consultation_date")
        .join(members.select("member_id", "age", "birth_date"), "member_id", "left")
        .select("cie10_code", "member_id", _age_on("consultation_date", completed_ages).alias("age"),
                F.col("consultation_date").alias("occurred_on")))


# How the statistics of two sets of occurrences combine; patients seen in both need extra care.
STATISTICS = {
    "total_patients": F.sum, "total_occurrences": F.sum, "age_sum": F.sum, "age_n": F.sum,
    "min_age_at_diagnosis": F.min, "max_age_at_diagnosis": F.max,
    "first_occurrence_date": F.min, "last_occurrence_date": F.max,
}


def code_statistics(occurrences: DataFrame) -> DataFrame:
    """Per code: patients, occurrences, ages and date range.

    The distinct patient count is done in two exact steps, per (code, member) and then per
    code, both with map-side combining, so a code holding a large share of all claims never
    gathers its raw rows in one task.
    """
    per_member = occurrences.groupBy("cie10_code", "member_id").agg(
        F.count("member_id").alias("total_occurrences"),
        F.sum("age").alias("age_sum"), F.count("age").alias("age_n"),
        F.min("age").alias("min_age_at_diagnosis"), F.max("age").alias("max_age_at_diagnosis"),
        F.min("occurred_on").alias("first_occurrence_date"), F.max("occurred_on").alias("last_occurrence_date"),
    ).withColumn("total_patients", F.col("member_id").isNotNull().cast("bigint"))
    return combined_statistics(per_member)


def combined_statistics(parts: DataFrame) -> DataFrame:
    """One row per code from statistics of sets of occurrences that share no patient."""
    return parts.groupBy("cie10_code").agg(*[merge(c).alias(c) for c, merge in STATISTICS.items()])


def keyed_entries(catalog: DataFrame) -> DataFrame:
    """Distinct catalog entries with a gap-free key in code order."""
    entries = catalog.where(F.col("cie10_code").isNotNull()).select("cie10_code", "diagnosis_name").distinct()
    return sequence_key(entries, [F.col("cie10_code").asc(), F.col("diagnosis_name").asc_nulls_last()], "diagnosis_key")


def described_entries(keyed: DataFrame, statistics: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The diagnosis dimension: every catalog entry with its code's statistics."""
    mean = F.when(
        F.col("age_n") > 0,
        F.round(F.col("age_sum").cast("decimal(38,0)") / F.col("age_n").cast("decimal(20,0)"), 1),
    ).cast("double")
    return keyed.join(statistics, "cie10_code", "left").select(
        "diagnosis_key", "cie10_code", "diagnosis_name",
        F.substring("cie10_code", 1, 1).alias("cie10_category"),
        F.coalesce("total_patients", F.lit(0)).cast("bigint").alias("total_patients"),
        F.coalesce("total_occurrences", F.lit(0)).cast("bigint").alias("total_occurrences"),
        mean.alias("avg_age_at_diagnosis"),
        F.col("min_age_at_diagnosis").cast("bigint"), F.col("max_age_at_diagnosis").cast("bigint"),
        "first_occurrence_date", "last_occurrence_date",
        F.lit(run_ts).cast("timestamp").alias("_created_at"),
    )


def diagnosis_dimension(
    catalog: DataFrame,
    claims: DataFrame,
    inferred: DataFrame | None,
    members: DataFrame,
    run_ts: dt.datetime,
    completed_ages: bool = False,
) -> DataFrame:
    """Per catalog entry: patients, occurrences, ages and date range from claims and inferences.

    Occurrences are aggregated per code before meeting the catalog (eager aggregation; safe
    because the entries are distinct per code and name). ``completed_ages`` uses each patient's
    completed age on the occurrence date instead of the stated age.
    """
    occurrences = claim_occurrences(claims, members, completed_ages)
    if inferred is not None:
        occurrences = occurrences.unionByName(inferred_occurrences(inferred, members, completed_ages))
    return described_entries(keyed_entries(catalog), code_statistics(occurrences), run_ts)


# ---- job functions -------------------------------------------------------------------------


def _silver(spark, source_dir, warehouse, name, as_of, run_ts) -> DataFrame:
    """A stored silver table when the warehouse has one, else built from the raw input."""
    if warehouse is not None and warehouse.exists("silver", name):
        return warehouse.read("silver", name)
    return silver_frame(spark, source_dir, name, as_of, run_ts)


def _store(spark, warehouse, name, df, partition_by=None) -> DataFrame:
    wh = warehouse or Warehouse.scratch(spark)
    run_id = new_run_id()
    wh.write(LAYER, name, df, run_id, partition_by)
    wh.commit(LAYER, run_id, [name])
    return wh.read(LAYER, name)


def dim_members(spark: SparkSession, source_dir: str, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Gold member dimension, stored and returned."""
    members = _silver(spark, source_dir, warehouse, "members", as_of, run_ts)
    return _store(spark, warehouse, "dim_members", member_dimension(members))


def fact_clinical_interactions(spark: SparkSession, source_dir: str, warehouse=None, as_of=DEFAULT_AS_OF,
                               run_ts=None) -> DataFrame:
    """Gold interaction timeline, stored and returned."""
    s = {n: _silver(spark, source_dir, warehouse, n, as_of, run_ts)
         for n in ("consultations", "claims", "terms", "members")}
    df = clinical_interactions(s["consultations"], s["claims"], s["terms"], s["members"])
    return _store(spark, warehouse, "fact_clinical_interactions", df, TIMELINE_PARTITIONS)


def _dim_diagnoses(spark, source_dir, warehouse, as_of, run_ts, completed_ages, name) -> DataFrame:
    from vitalake.plans.inference import inferred_frame

    ts = resolve_run_ts(run_ts, as_of)
    s = {n: _silver(spark, source_dir, warehouse, n, as_of, run_ts)
         for n in ("diagnoses", "claims", "members", "consultations")}
    inferred = inferred_frame(spark, source_dir, warehouse, s["consultations"], ts)
    df = diagnosis_dimension(s["diagnoses"], s["claims"], inferred, s["members"], ts, completed_ages)
    return _store(spark, warehouse, name, presentation_order(df))


def presentation_order(dim: DataFrame) -> DataFrame:
    """Most common diagnoses first, then by code (a sort of the catalog-sized table)."""
    return dim.orderBy(F.desc_nulls_last("total_patients"), "cie10_code", "diagnosis_key")


def dim_diagnoses(spark: SparkSession, source_dir: str, warehouse=None, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Gold diagnosis dimension with the members' stated ages, stored and returned."""
    return _dim_diagnoses(spark, source_dir, warehouse, as_of, run_ts, False, "dim_diagnoses")


def dim_diagnoses_true_age(spark: SparkSession, source_dir: str, warehouse=None, as_of=DEFAULT_AS_OF,
                           run_ts=None) -> DataFrame:
    """Diagnosis dimension with each patient's completed age on the occurrence date."""
    return _dim_diagnoses(spark, source_dir, warehouse, as_of, run_ts, True, "dim_diagnoses_true_age")
