"""Monthly claims per diagnosis category, split into trend, yearly pattern and remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.codes import normalize_code
from vitalake.plans.claims import claim_winners
from vitalake.sources.raw import read_raw


def monthly_claims(winners: DataFrame) -> DataFrame:
    """(category, month, claims) for every month from the first to the last of all categories."""
    counts = winners.select(
        F.substring(normalize_code(F.col("cie10_code")), 1, 1).alias("category"),
        F.trunc("occurrence_date", "month").alias("month")).where("category is not null and month is not null").groupBy(
        "category", "month").agg(F.count(F.lit(1)).alias("claims"))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = counts.select("category").distinct().withColumn("month", F.explode(months))
    return grid.join(counts, ["category", "month"], "left").na.fill(0, ["claims"])


def decompose(series: DataFrame) -> DataFrame:
    """Classical additive decomposition of gap-free monthly series (category, month, claims).

    The trend is a centred yearly average whose outer months count half. A window holds one row
    per month of one category, however many claims there are.
    """
    order = Window.partitionBy("category").orderBy("month")
    near, wide = (F.sum("claims").over(order.rowsBetween(-n, n)) for n in (5, 6))
    complete = F.count("claims").over(order.rowsBetween(-6, 6)) == 13
    trended = series.withColumn("trend", F.when(complete, (near + wide) / 24))
    yearly = trended.withColumn("part", F.month("month")).groupBy("category", "part").agg(
        F.avg(F.col("claims") - F.col("trend")).alias("s"))
    whole = Window.partitionBy("category")
    yearly = yearly.select("category", "part", F.when(F.count("s").over(whole) == 12, F.col("s") - F.avg("s").over(whole)).alias("seasonal"))
    joined = trended.withColumn("part", F.month("month")).join(yearly, ["category", "part"])
    return joined.select(
        "category", "month", "claims", F.round("trend", 8).alias("trend"), F.round("seasonal", 8).alias("seasonal"),
        F.round(F.col("claims") - F.col("trend") - F.col("seasonal"), 8).alias("remainder"))


def seasonal_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend, yearly pattern and remainder of each category's claims."""
    return decompose(monthly_claims(claim_winners(read_raw(spark, source_dir, "claims"))))
