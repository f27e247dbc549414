"""Care pathways: sequences of visits and claims that many members go through."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import code_category, normalize_code
from vitalake.plans.claims import claim_winners
from vitalake.plans.gold import CLAIM, VISIT
from vitalake.plans.silver import silver_frame
from vitalake.plans.visits import distinct_visits
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import stored

PATHWAYS = "pathway string, steps int, members bigint, share double"


def care_steps(visits: DataFrame, winners: DataFrame, members: DataFrame) -> DataFrame:
    """(member_id, day, step): the different steps of each member and day.

    A visit's step is its specialty, a claim's the category of its code. Claims are made distinct
    before they meet the members holding their certificate.
    """
    specialty = F.upper(F.trim("specialty"))
    by_visit = visits.select("member_id", F.col("consultation_date").alias("day"), F.concat(F.lit(f"{VISIT} "), specialty).alias("step")).join(
        members.select("member_id").distinct(), "member_id", "left_semi")
    category = code_category(normalize_code(F.col("cie10_code")))
    by_claim = winners.select("certificate_number", F.col("occurrence_date").alias("day"), F.concat(F.lit(f"{CLAIM} "), category).alias("step")).where(
        "certificate_number is not null and day is not null and step is not null").distinct().join(
        members.select("member_id", "certificate_number").distinct(), "certificate_number").select("member_id", "day", "step")
    return by_visit.unionByName(by_claim).where("day is not null and step is not null").distinct()


def frequent_pathways(steps: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Every sequence of two or more steps, each on a later day, that ``min_share`` of the members follow.

    Only steps that are frequent by themselves can be part of one. With those alone, a member's
    history is bounded by the calendar, however many events the member has.
    """
    spark = steps.sparkSession
    total = steps.select("member_id").distinct().count()
    needed = max(1, int((Decimal(str(min_share)) * total).to_integral_value(ROUND_CEILING)))
    common = steps.select("member_id", "step").distinct().groupBy("step").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    # Few steps can be common: at most a member's mean number of different steps, divided by the share.
    days = steps.join(F.broadcast(common.select("step")), "step").groupBy("member_id", "day").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    histories = stored(days.groupBy("member_id").agg(F.sort_array(F.collect_list(F.struct("day", "steps")))["steps"].alias("sequence")),
                       "care-histories")
    n = histories.count()
    if not n:
        return spark.createDataFrame([], PATHWAYS)
    # Half a member less than needed: the same members, whatever the rounding of the quotient.
    search = PrefixSpan(minSupport=(needed - 0.5) / n, maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(histories).where(
        (F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("pathway"), F.size("sequence").alias("steps"),
                        F.col("freq").alias("members"), (F.col("freq") / F.lit(total)).alias("share"))


def frequent_care_pathways(spark: SparkSession, source_dir: str, min_share: float = 0.02) -> DataFrame:
    """How care usually unfolds: the pathways that at least ``min_share`` of the members follow."""
    steps = care_steps(distinct_visits(silver_frame(spark, source_dir, "consultations")),
                       claim_winners(read_raw(spark, source_dir, "claims")), silver_frame(spark, source_dir, "members"))
    return frequent_pathways(stored(steps, "care-steps"), min_share)
