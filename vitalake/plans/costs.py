"""Where the money goes: unusual claims per provider, and how few members cause most of the cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.operators.quantiles import exact_quantiles
from vitalake.plans.claims import claim_winners
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import stored


def cost_outliers(winners: DataFrame, times: int = 10) -> DataFrame:
    """Claims paid more than ``times`` the median of their provider's paid claims."""
    paid = winners.select(
        "provider_classification", "accounting_month", "claim_id", parse_amount("PAGOS").alias("paid")).where("paid > 0")
    typical = exact_quantiles(paid, ["provider_classification"], "paid", {"typical_paid": 0.5})
    months = paid.groupBy("provider_classification", "accounting_month").agg(
        F.sum("paid").cast(AMOUNT_TYPE).alias("month_paid"))
    # A median lies on a cent or half a cent; decimals keep "exactly ten times" exact.
    limit = F.round("typical_paid", 3).cast("decimal(21,3)") * times
    return (paid.join(typical, "provider_classification").where(F.col("paid") > limit)
            .join(months, ["provider_classification", "accounting_month"])
            .select("provider_classification", "accounting_month", "claim_id", "paid", "typical_paid",
                    (F.col("paid").cast("double") / F.col("typical_paid")).alias("times_typical"), "month_paid"))


def provider_cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims paid far above their provider's typical amount, with all the provider was paid that month."""
    return cost_outliers(stored(claim_winners(read_raw(spark, source_dir, "claims")), "claim-winners"))


def cost_concentration(winners: DataFrame, certificates: DataFrame, top_percents: Sequence[int] = (1, 5, 10, 20)) -> DataFrame:
    """Per occurrence year, what the costliest percentages of members cost together.

    Members are counted per cost first, so the ranking moves one row per distinct cost.
    """
    held = certificates.select("certificate_number").distinct()
    costs = (winners.select("certificate_number", F.year("occurrence_date").alias("year"), parse_amount("PAGOS").alias("paid"))
             .where("year is not null and paid is not null").join(held, "certificate_number", "left_semi")
             .groupBy("year", "certificate_number").agg(F.sum("paid").cast(AMOUNT_TYPE).alias("cost"))
             .groupBy("year", "cost").agg(F.count(F.lit(1)).alias("n")))
    year = Window.partitionBy("year")
    above = F.coalesce(F.sum("n").over(year.orderBy(F.desc("cost")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = costs.select(
        "*", above.alias("above"), F.sum("n").over(year).alias("all_members"),
        F.sum(F.col("cost") * F.col("n")).over(year).alias("all_paid"))
    ranked = ranked.select("*", F.explode(F.array(*map(F.lit, top_percents))).alias("top_percent"))
    size = F.expr("(all_members * top_percent + 99) div 100")
    taken = F.greatest(F.lit(0), F.least("n", size - F.col("above")))
    cohort = ranked.withColumn("taken", taken).where("taken > 0").groupBy("year", "top_percent").agg(
        F.sum("taken").alias("members"), F.min("cost").alias("min_cost"),
        F.sum(F.col("cost") * F.col("taken")).cast(AMOUNT_TYPE).alias("paid"), F.first("all_paid").alias("all_paid"))
    share = F.when(F.col("all_paid") != 0, F.col("paid").cast("double") / F.col("all_paid").cast("double"))
    return cohort.select("year", "top_percent", "members", "min_cost", "paid", share.alias("paid_share"))


def member_cost_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the paid money that the costliest members hold, per year."""
    certificates = read_raw(spark, source_dir, "certificates").select(F.col("numero_certificado").alias("certificate_number"))
    return cost_concentration(claim_winners(read_raw(spark, source_dir, "claims")), certificates)
