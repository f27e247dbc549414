"""What a covered month costs, by age: the basis of premiums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.functions.bands import age_band
from vitalake.functions.dates import calendar_age
from vitalake.plans.claims import claim_winners
from vitalake.plans.coverage import spells
from vitalake.plans.params import DEFAULT_AS_OF
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import stored

GROUP = ["month", "birth_year"]


def covered_days(cover: DataFrame) -> DataFrame:
    """(month, birth_year, covered_days) from half-open spells, cut at the borders of months."""
    first, last = F.trunc("spell_start", "month"), F.trunc(F.date_sub("spell_end", 1), "month")
    months = cover.select("birth_year", "spell_start", "spell_end",
                          F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    days = F.datediff(F.least("spell_end", F.add_months("month", 1)), F.greatest("spell_start", "month"))
    return months.groupBy(*GROUP).agg(F.sum(days).alias("covered_days"))


def covered_costs(winners: DataFrame, held: DataFrame) -> DataFrame:
    """(month, birth_year, claims, paid) of the claims inside a spell of a member holding their certificate.

    Claims are summed per certificate and day first, so a certificate with very many claims meets
    its spells as one row per day. Each such row goes to the covered member with the smallest id.
    """
    daily = winners.select("certificate_number", F.col("occurrence_date").alias("day"), parse_amount("PAGOS").alias("paid")).where(
        "certificate_number is not null and day is not null and paid is not null").groupBy("certificate_number", "day").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("paid").alias("paid"))
    inside = (F.col("day") >= F.col("spell_start")) & (F.col("day") < F.col("spell_end"))
    owned = daily.join(held, "certificate_number").where(inside).groupBy("certificate_number", "day").agg(
        F.min(F.struct("member_id", "birth_year")).alias("owner"), F.first("claims").alias("claims"), F.first("paid").alias("paid"))
    return owned.groupBy(F.trunc("day", "month").alias("month"), F.col("owner.birth_year").alias("birth_year")).agg(
        F.sum("claims").alias("claims"), F.sum("paid").alias("paid"))


def member_month_costs(winners: DataFrame, members: DataFrame, terms: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Covered days, claims and paid money per calendar month and age group, before ``as_of``.

    A member's age group is the one of the month's first day. Overlapping terms count once.
    """
    born = members.where("member_id is not null").groupBy("member_id").agg(F.min(F.year("birth_date")).alias("birth_year"))
    cover = stored(spells(terms).where(F.col("spell_start") < F.lit(as_of)).join(born, "member_id").select(
        "member_id", "birth_year", "spell_start", F.least("spell_end", F.lit(as_of)).alias("spell_end")), "member-cover")
    held = members.select("member_id", "certificate_number").distinct().join(cover, "member_id")
    nothing = F.lit(0).cast("bigint")
    days = covered_days(cover).select(*GROUP, "covered_days", nothing.alias("claims"), F.lit(0).cast(AMOUNT_TYPE).alias("paid"))
    costs = covered_costs(winners, held).select(*GROUP, nothing.alias("covered_days"), "claims", "paid")
    age = calendar_age(F.make_date("birth_year", F.lit(1), F.lit(1)), F.col("month"))
    totals = days.unionByName(costs).groupBy("month", age_band(age).alias("age_group")).agg(
        F.sum("covered_days").alias("covered_days"), F.sum("claims").alias("claims"), F.sum("paid").cast(AMOUNT_TYPE).alias("paid"))
    member_months = F.col("covered_days") / F.dayofmonth(F.last_day("month"))
    return totals.withColumn("paid_per_member_month", F.col("paid").cast("double") / member_months)


def cost_per_member_month(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Paid money per covered member month, by calendar month and age group."""
    return member_month_costs(claim_winners(read_raw(spark, source_dir, "claims")), silver_frame(spark, source_dir, "members"),
                              silver_frame(spark, source_dir, "terms"), as_of)
