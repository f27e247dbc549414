"""Visit analytics: deduplication, note fields, doctor workload, visit-to-claim conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.replies import strip_whitespace, whole_number, with_json_object
from vitalake.plans.claims import claim_winners
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw

VISIT_COLUMNS = ["consulta_id", "member_id", "consultation_date", "specialty", "doctor_id", "closure_json"]

NOTE_V2_SCHEMA = "struct<motivo_consulta:string, hallazgos:string, impresion:string, indicaciones:array<string>>"


def distinct_visits(visits: DataFrame) -> DataFrame:
    """One row per visit id (repeated rows of an id are identical); combined map-side."""
    return visits.select(*VISIT_COLUMNS).dropDuplicates(["consulta_id"])


def deduplicate_consultations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visit id from the silver visits."""
    return distinct_visits(silver_frame(spark, source_dir, "consultations"))


def note_fields(visits: DataFrame) -> DataFrame:
    """Reason, findings, plan and impression from notes of either JSON version.

    Version 2 is an object with ``version`` 2 and a ``nota`` object; version 1 an object
    with ``motivo``; anything else (legacy plain text) is version 0 with null fields. The
    note and its ``nota`` object are each parsed once, in their own projection.
    """
    notes = visits.where(F.col("closure_json").isNotNull()).select(
        "consulta_id", strip_whitespace(F.col("closure_json")).alias("_t"))
    notes = with_json_object(notes, "_t", "_o").drop("_t")
    notes = notes.withColumn("_n", F.from_json(F.col("_o")["nota"], NOTE_V2_SCHEMA))
    o, n = F.col("_o"), F.col("_n")
    is_v2 = (whole_number(o["version"]) == 2) & o["nota"].startswith("{") & n.isNotNull()
    notes = notes.withColumn(
        "note_version", F.when(o.isNull(), 0).when(is_v2, 2).when(F.map_contains_key(o, "motivo"), 1)
        .otherwise(0).cast("int"))
    v = F.col("note_version")
    return notes.select(
        "consulta_id", "note_version",
        F.when(v == 1, o["motivo"]).when(v == 2, n["motivo_consulta"]).alias("reason"),
        F.when(v == 1, o["exploracion"]).when(v == 2, n["hallazgos"]).alias("findings"),
        F.when(v == 1, o["plan"]).when(v == 2, F.array_join(n["indicaciones"], "; ")).alias("plan"),
        F.when(v == 2, n["impresion"]).alias("impression"))


def expand_closure_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structured fields of every visit note across both JSON versions."""
    return note_fields(silver_frame(spark, source_dir, "consultations"))


def workload(visits: DataFrame) -> DataFrame:
    """Visits, distinct patients and distinct (normalised) specialties per doctor and month."""
    return visits.groupBy("doctor_id", F.trunc("consultation_date", "month").alias("month")).agg(
        F.count_distinct("consulta_id").alias("visits"), F.count_distinct("member_id").alias("patients"),
        F.count_distinct(F.upper(F.trim("specialty"))).alias("specialties"))


def doctor_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workload per doctor and month."""
    return workload(distinct_visits(silver_frame(spark, source_dir, "consultations")))


def conversion(visits: DataFrame, members: DataFrame, winners: DataFrame, window_days: int = 30) -> DataFrame:
    """Share of visits followed within ``window_days`` by a claim of the same member, per specialty.

    Visits and claims meet in one sorted stream per member and ``window_days + 1``-day
    bucket (claims are also offered to the previous bucket), and each visit looks ahead to
    the next claim on or after its date, which is the last claim met when the stream runs
    backwards. No visit is paired with all of a member's claims.
    """
    width = window_days + 1
    epoch = F.lit("1970-01-01").cast("date")
    claims = winners.where(F.col("occurrence_date").isNotNull()).select("certificate_number", "occurrence_date").join(
        members.select("member_id", "certificate_number"), "certificate_number").select(
        "member_id", F.col("occurrence_date").alias("d"))
    claims = claims.withColumn("_b", F.floor(F.datediff("d", epoch) / width))
    claim_rows = claims.unionByName(claims.withColumn("_b", F.col("_b") - 1)).select(
        "member_id", "_b", "d", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("specialty"),
        F.col("d").alias("_claim_d"))
    v = visits.select("consulta_id", "member_id", F.col("consultation_date").alias("d"),
                      F.upper(F.trim("specialty")).alias("specialty"))
    visit_rows = v.where(F.col("member_id").isNotNull() & F.col("d").isNotNull()).select(
        "member_id", F.floor(F.datediff("d", epoch) / width).alias("_b"), "d", F.lit(0).alias("_kind"),
        "specialty", F.lit(None).cast("date").alias("_claim_d"))
    w = Window.partitionBy("member_id", "_b").orderBy(F.desc("d"), F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, 0)
    nxt = F.last("_claim_d", ignorenulls=True).over(w)
    looked = visit_rows.unionByName(claim_rows).select("specialty", "_kind", "d", nxt.alias("_next")).where(
        F.col("_kind") == 0)
    followed = F.coalesce(F.datediff("_next", "d") <= window_days, F.lit(False)).cast("bigint")
    undated = v.where(F.col("member_id").isNull() | F.col("d").isNull()).select("specialty", F.lit(0).cast("bigint").alias("_conv"))
    return looked.select("specialty", followed.alias("_conv")).unionByName(undated).groupBy("specialty").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("_conv").alias("converted")).withColumn(
        "rate", F.col("converted") / F.col("visits"))


def visit_to_claim_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits followed by a claim of the same member within thirty days, per specialty."""
    return conversion(distinct_visits(silver_frame(spark, source_dir, "consultations")),
                      silver_frame(spark, source_dir, "members"), claim_winners(read_raw(spark, source_dir, "claims")))
