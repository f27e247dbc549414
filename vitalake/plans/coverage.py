"""Coverage analytics: continuous spells, gaps, claims outside coverage, status and renewals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.operators.intervals import merge_ranges
from vitalake.plans.params import DEFAULT_AS_OF
from vitalake.plans.silver import silver_frame


def spells(terms: DataFrame) -> DataFrame:
    """Each member's overlapping or touching terms merged into numbered spells."""
    merged = merge_ranges(terms, "member_id", F.col("start_date"), F.col("end_date"))
    number = F.row_number().over(Window.partitionBy("member_id").orderBy("start"))
    return merged.select(
        "member_id", number.cast("bigint").alias("spell_no"), F.col("start").alias("spell_start"),
        F.col("end").alias("spell_end"), F.col("n").alias("terms"))


def gaps(spell_rows: DataFrame) -> DataFrame:
    """The uncovered stretch between each pair of consecutive spells of a member."""
    prev_end = F.lag("spell_end").over(Window.partitionBy("member_id").orderBy("spell_no"))
    return spell_rows.select("member_id", prev_end.alias("gap_start"), F.col("spell_start").alias("gap_end")).where(
        F.col("gap_start").isNotNull()).withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("bigint"))


def coverage_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous coverage spells per member."""
    return spells(silver_frame(spark, source_dir, "terms"))


def coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between a member's consecutive coverage spells."""
    return gaps(spells(silver_frame(spark, source_dir, "terms")))


def uncovered_claims(claims: DataFrame, members: DataFrame, terms: DataFrame) -> DataFrame:
    """Claim rows (per member sharing the certificate) whose date lies in none of that member's terms.

    Terms are merged into disjoint spells first, so the containment test is an equi-join on
    the member plus a range condition against a handful of spells per member.
    """
    claimants = claims.where(F.col("occurrence_date").isNotNull()).select(
        "claim_id", "certificate_number", "occurrence_date").join(
        members.select("member_id", "certificate_number"), "certificate_number")
    cover = spells(terms).select("member_id", "spell_start", "spell_end")
    inside = (claimants["member_id"] == cover["member_id"]) & (F.col("occurrence_date") >= F.col("spell_start")) & (
        F.col("occurrence_date") < F.col("spell_end"))
    return claimants.join(cover, inside, "left_anti").select("claim_id", "member_id", "occurrence_date")


def claims_outside_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims that occurred while the claimant member had no active coverage term."""
    return uncovered_claims(silver_frame(spark, source_dir, "claims"), silver_frame(spark, source_dir, "members"),
                            silver_frame(spark, source_dir, "terms"))


def cohorts(terms: DataFrame) -> DataFrame:
    """Per cohort year of first coverage: members and members who renewed at least once."""
    per_member = terms.where(F.col("member_id").isNotNull() & F.col("start_date").isNotNull()).groupBy(
        "member_id").agg(F.min("start_date").alias("first"), F.count_distinct("start_date").alias("starts"))
    return per_member.groupBy(F.year("first").cast("int").alias("cohort_year")).agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("starts") >= 2).alias("renewed")).withColumn(
        "renewal_rate", F.col("renewed") / F.col("members"))


def renewal_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewal rate per cohort year of first coverage."""
    return cohorts(silver_frame(spark, source_dir, "terms"))


def active_terms(terms: DataFrame, as_of: dt.date) -> DataFrame:
    """(member_id, active_terms): distinct terms with start <= as_of < end, per member."""
    on = F.lit(as_of)
    return terms.where((F.col("start_date") <= on) & (on < F.col("end_date"))).groupBy("member_id").agg(
        F.count_distinct("term_id").alias("active_terms"))


def status(members: DataFrame, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per member row with its active term count and flag on ``as_of``."""
    return members.select("member_id", "certificate_number").join(active_terms(terms, as_of), "member_id",
                                                                  "left").select(
        "member_id", "certificate_number",
        (F.coalesce("active_terms", F.lit(0)) > 0).alias("is_active"),
        F.coalesce("active_terms", F.lit(0)).cast("bigint").alias("active_terms"))


def member_status(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active or inactive flag per member on ``as_of``."""
    return status(silver_frame(spark, source_dir, "members", as_of), silver_frame(spark, source_dir, "terms"), as_of)


def claims_in_spells(claims: DataFrame, members: DataFrame, terms: DataFrame) -> DataFrame:
    """Each dated claim row, per member sharing its certificate, with the coverage spell
    containing its occurrence date (null spell fields when uncovered).

    Spells are disjoint per member, so at most one matches; the join is on the member with a
    range condition over that member's few spells.
    """
    claimants = claims.where(F.col("occurrence_date").isNotNull()).select(
        "claim_id", "certificate_number", "occurrence_date").join(
        members.select("member_id", "certificate_number"), "certificate_number")
    cover = spells(terms).select(F.col("member_id").alias("_m"), "spell_no", "spell_start", "spell_end")
    inside = (F.col("member_id") == F.col("_m")) & (F.col("occurrence_date") >= F.col("spell_start")) & (
        F.col("occurrence_date") < F.col("spell_end"))
    return claimants.join(cover, inside, "left").select(
        "claim_id", "member_id", "occurrence_date", "spell_no", "spell_start",
        F.datediff("occurrence_date", "spell_start").cast("bigint").alias("days_into_spell"))


def claim_coverage_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims with the claimant's coverage spell on the occurrence date and days into it."""
    return claims_in_spells(silver_frame(spark, source_dir, "claims"), silver_frame(spark, source_dir, "members"),
                            silver_frame(spark, source_dir, "terms"))
