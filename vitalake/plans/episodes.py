"""Episodes of care: a member's visits and claims that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.plans.claims import claim_winners
from vitalake.plans.silver import silver_frame
from vitalake.plans.visits import distinct_visits
from vitalake.sources.raw import read_raw


# Days and amounts compress so well that their size in bytes says little about the memory they need.
EVENTS_PER_TASK = 500_000


def daily_contacts(visits: DataFrame, winners: DataFrame, members: DataFrame, tasks: int | None = None) -> DataFrame:
    """(member_id, day, visits, claims, paid): one row per member and day with a visit or claim.

    Both kinds are counted before they meet the members, so even a member with a third of all
    events is one row per day from there on. The members are dealt to ``tasks`` tasks,
    by default as the session deals its shuffles.
    """
    nothing = F.lit(0).cast("bigint")
    by_visit = visits.where("member_id is not null and consultation_date is not null").groupBy(
        "member_id", F.col("consultation_date").alias("day")).agg(F.count(F.lit(1)).alias("visits")).select(
        "member_id", "day", "visits", nothing.alias("claims"), F.lit(0).cast(AMOUNT_TYPE).alias("paid"))
    by_claim = winners.where("certificate_number is not null and occurrence_date is not null").groupBy(
        "certificate_number", F.col("occurrence_date").alias("day")).agg(
        F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum(parse_amount("PAGOS")), F.lit(0)).cast(AMOUNT_TYPE).alias("paid")).join(
        members.select("member_id", "certificate_number").distinct(), "certificate_number").select(
        "member_id", "day", nothing.alias("visits"), "claims", "paid")
    dealt = by_visit.unionByName(by_claim).repartition(*([tasks] if tasks else []), "member_id")
    # Spark would move a semi join below the counts, to the single visits.
    return dealt.groupBy("member_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("visits", "claims", "paid")]).join(members.select("member_id").distinct(), "member_id")


def episodes(contacts: DataFrame, gap_days: int = 30) -> DataFrame:
    """Longest runs of days of one member in which each comes at most ``gap_days`` after the one before."""
    order = Window.partitionBy("member_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(order)) > gap_days, F.lit(True))
    numbered = contacts.withColumn("_starts", starts.cast("bigint")).withColumn("episode_no", F.sum("_starts").over(order))
    return numbered.groupBy("member_id", "episode_no").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.sum("visits").alias("visits"),
        F.sum("claims").alias("claims"), F.sum("paid").cast(AMOUNT_TYPE).alias("paid"))


def care_episodes(spark: SparkSession, source_dir: str, gap_days: int = 30) -> DataFrame:
    """Every member's episodes of care, with their length, contacts and cost."""
    visits, claims = silver_frame(spark, source_dir, "consultations"), read_raw(spark, source_dir, "claims")
    tasks = 1 + (visits.count() + claims.count()) // EVENTS_PER_TASK
    return episodes(daily_contacts(
        distinct_visits(visits), claim_winners(claims), silver_frame(spark, source_dir, "members"), tasks), gap_days)
