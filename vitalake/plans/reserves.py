"""Money still to be paid for claims that already happened, by the chain-ladder method."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.plans.claims import claim_winners
from vitalake.plans.params import DEFAULT_AS_OF
from vitalake.sources.raw import read_raw

YEAR_MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def quarter_index(d: Column) -> Column:
    """Quarters since year 0."""
    return F.year(d) * 4 + F.quarter(d) - 1


def payments(claims: DataFrame, as_of: dt.date) -> DataFrame:
    """(quarter, delay, paid): money per occurrence quarter and quarters until it was booked.

    Claims are judged as the books stood on ``as_of``: rows booked later don't count, not even as
    corrections. Claims without a date or amount, or booked before they occurred, are left out.
    """
    booked = claims.where(F.col("CVE_MES").rlike(YEAR_MONTH) & (F.col("CVE_MES") < as_of.strftime("%Y%m")))
    paid = claim_winners(booked).select(
        quarter_index(F.col("occurrence_date")).alias("quarter"),
        quarter_index(F.to_date("accounting_month", "yyyyMM")).alias("booked"), parse_amount("PAGOS").alias("paid"))
    return paid.where("paid is not null and booked >= quarter").groupBy(
        "quarter", (F.col("booked") - F.col("quarter")).alias("delay")).agg(F.sum("paid").alias("paid"))


def expected_payments(paid: DataFrame, as_of: dt.date) -> DataFrame:
    """Chain-ladder estimate per occurrence quarter from (quarter, delay, paid).

    Everything here has at most one row per pair of quarters, however many claims there are.
    """
    last = as_of.year * 4 + (as_of.month - 1) // 3 - 1
    quarters = paid.select("quarter").distinct().withColumn("age", F.lit(last) - F.col("quarter"))
    triangle = quarters.withColumn("delay", F.explode(F.sequence(F.lit(0), "age"))).join(paid, ["quarter", "delay"], "left")
    so_far = Window.partitionBy("quarter").orderBy("delay")
    triangle = triangle.select("quarter", "age", "delay", F.coalesce(F.sum("paid").over(so_far), F.lit(0)).alias("total"))
    grown = triangle.withColumn("next", F.lead("total").over(so_far)).where("delay < age").groupBy("delay").agg(
        F.sum("next").cast("double").alias("later"), F.sum("total").cast("double").alias("sooner"))
    factors = grown.select("delay", F.when(F.col("sooner") == 0, 1.0).otherwise(F.try_divide("later", "sooner")).alias("factor"))
    # All growth from a delay to the end of the triangle.
    growth = factors.select(F.col("delay").alias("age"), F.product("factor").over(Window.orderBy(F.desc("delay"))).alias("growth"))
    expected = F.col("total").cast("double") * F.coalesce("growth", F.lit(1.0))
    return triangle.where("delay = age").join(growth, "age", "left").select(
        F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.pmod("quarter", F.lit(4)) * 3 + 1, F.lit(1)).alias("occurrence_quarter"),
        F.col("total").cast(AMOUNT_TYPE).alias("paid"), expected.alias("expected_total"),
        F.round(expected - F.col("total").cast("double")).cast("decimal(18,0)").alias("outstanding"))


def outstanding_claims_estimate(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Paid, expected and outstanding money per occurrence quarter; ``as_of`` is the first day of a quarter."""
    if as_of.day != 1 or as_of.month % 3 != 1:
        raise ValueError(f"{as_of} is not the first day of a quarter")
    return expected_payments(payments(read_raw(spark, source_dir, "claims"), as_of), as_of)
