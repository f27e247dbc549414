"""Member analytics: 360 summary, identity resolution, ages at events, utilisation, incidence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.dates import completed_age
from vitalake.operators.components import min_label_components
from vitalake.operators.cooccurrence import pair_holder_counts
from vitalake.plans.claims import claim_categories, claim_winners
from vitalake.plans.coverage import active_terms
from vitalake.plans.gold import member_dimension
from vitalake.plans.params import DEFAULT_AS_OF
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw


def member_summary(dim: DataFrame, terms: DataFrame, visits: DataFrame, claims: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per member: term, visit and claim counts, first and last event, active flag.

    Each source is reduced to one row per member (claims: per certificate) before the
    joins, so every join moves one row per key.
    """
    t = terms.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count_distinct("term_id").alias("terms"), F.min("start_date").alias("t_first"),
        F.max("start_date").alias("t_last"))
    v = visits.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count_distinct("consulta_id").alias("visits"), F.min("consultation_date").alias("v_first"),
        F.max("consultation_date").alias("v_last"))
    c = claims.where(F.col("certificate_number").isNotNull()).groupBy("certificate_number").agg(
        F.count_distinct("claim_id").alias("claims"), F.min("occurrence_date").alias("c_first"),
        F.max("occurrence_date").alias("c_last"))
    a = active_terms(terms, as_of)
    joined = (dim.select("member_id", "certificate_number", "age_group").join(t, "member_id", "left")
              .join(v, "member_id", "left").join(c, "certificate_number", "left").join(a, "member_id", "left"))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "member_id", "age_group",
        F.coalesce("terms", zero).alias("terms"), F.coalesce("visits", zero).alias("visits"),
        F.coalesce("claims", zero).alias("claims"),
        F.least("t_first", "v_first", "c_first").alias("first_event_date"),
        F.greatest("t_last", "v_last", "c_last").alias("last_event_date"),
        (F.coalesce("active_terms", zero) > 0).alias("is_active"))


def member_360(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One summary row per member."""
    dim = member_dimension(silver_frame(spark, source_dir, "members", as_of))
    return member_summary(dim, silver_frame(spark, source_dir, "terms"),
                          silver_frame(spark, source_dir, "consultations"),
                          silver_frame(spark, source_dir, "claims"), as_of)


def identity_clusters(certificates: DataFrame) -> DataFrame:
    """Members linked through a shared certificate or a shared (trimmed, lower-cased) email,
    closed transitively: cluster id = smallest member id of the component, with its size."""
    nodes = certificates.select(F.col("id").alias("node")).where("node is not null")
    email = F.lower(F.trim("email"))
    links = certificates.where(F.col("id").isNotNull()).select(
        F.col("id").alias("node"),
        F.explode(F.array(
            F.when(F.col("numero_certificado").isNotNull(),
                   F.concat(F.lit("c:"), F.col("numero_certificado").cast("string"))),
            F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), email)),
        )).alias("value")).where("value is not null")
    comp = min_label_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size")


def member_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of member records that are likely one person."""
    return identity_clusters(read_raw(spark, source_dir, "certificates"))


def ages_at_events(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Completed age of each member sharing a claim's certificate on the occurrence date."""
    return claims.select("claim_id", "certificate_number", "occurrence_date").join(
        members.select("member_id", "certificate_number", "birth_date"), "certificate_number").select(
        "claim_id", "member_id", "occurrence_date", "birth_date",
        completed_age(F.col("birth_date"), F.col("occurrence_date")).alias("age_at_event"))


def age_at_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed age of the member on each claim's occurrence date."""
    return ages_at_events(silver_frame(spark, source_dir, "claims"), silver_frame(spark, source_dir, "members"))


def utilization_by_band(dim: DataFrame, winners: DataFrame) -> DataFrame:
    """Members and claims per age band and gender; a claim counts for every holder of its certificate."""
    per_cert = winners.where(F.col("certificate_number").isNotNull()).groupBy("certificate_number").agg(
        F.count(F.lit(1)).alias("_claims"))
    return dim.join(per_cert, "certificate_number", "left").groupBy(
        "age_group", F.upper(F.trim("gender")).alias("gender")).agg(
        F.count(F.lit(1)).alias("members"), F.coalesce(F.sum("_claims"), F.lit(0)).alias("claims")).withColumn(
        "claims_per_member", F.col("claims") / F.col("members"))


def age_band_utilization(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members and claims per age band and gender."""
    dim = member_dimension(silver_frame(spark, source_dir, "members", as_of))
    return utilization_by_band(dim, claim_winners(read_raw(spark, source_dir, "claims")))


def incidence(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct patients per exact code and their share of all members, per thousand."""
    total = members.where(F.col("member_id").isNotNull()).agg(F.count_distinct("member_id")).first()[0]
    patients = claims.where(F.col("cie10_code").isNotNull()).select("cie10_code", "certificate_number").join(
        members.select("member_id", "certificate_number"), "certificate_number").groupBy("cie10_code").agg(
        F.count_distinct("member_id").alias("patients"))
    return patients.where(F.col("patients") > 0).select(
        "cie10_code", "patients", F.lit(total).cast("bigint").alias("members"),
        (F.col("patients") * 1000.0 / F.lit(total)).alias("incidence_per_1000"))


def diagnosis_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of members with at least one claim per diagnosis code."""
    return incidence(silver_frame(spark, source_dir, "claims"), silver_frame(spark, source_dir, "members"))


CATEGORY_ALPHABET = 26 * 100


def _category_index(category):
    """Dense index of a three-character category (letter, two digits): 0..2599."""
    return (F.ascii(F.substring(category, 1, 1)) - 65) * 100 + F.substring(category, 2, 2).cast("int")


def _index_category(index):
    return F.concat(F.char(F.floor(index / 100) + 65), F.lpad((index % 100).cast("string"), 2, "0"))


def comorbidity(winners: DataFrame, members: DataFrame, min_members: int = 5) -> DataFrame:
    """Unordered pairs of diagnosis categories held by at least ``min_members`` members.

    Categories come from normalised codes, so they are one letter and two digits: at most
    2,600 values, which bounds every per-member item set and the pair table.
    """
    held = claim_categories(winners).where(F.col("category").isNotNull()).join(
        members.select("member_id", "certificate_number"), "certificate_number").select(
        "member_id", _category_index(F.col("category")).alias("item")).distinct()
    pairs = pair_holder_counts(held, "member_id", "item", CATEGORY_ALPHABET).where(F.col("holders") >= min_members)
    return pairs.select(_index_category(F.col("item_a")).alias("category_a"),
                        _index_category(F.col("item_b")).alias("category_b"), F.col("holders").alias("members"))


def comorbidity_pairs(spark: SparkSession, source_dir: str, min_members: int = 5) -> DataFrame:
    """Pairs of diagnosis categories that occur together in the same members' claims."""
    return comorbidity(claim_winners(read_raw(spark, source_dir, "claims")),
                       silver_frame(spark, source_dir, "members"), min_members)
