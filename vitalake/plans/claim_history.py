"""Every version of a claim, with the months in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.operators.dedup import latest_by_key
from vitalake.plans.claims import WINNER_PREFERENCE, claim_versions
from vitalake.sources.raw import read_raw

MONTH = "accounting_month"


def history(claims: DataFrame) -> DataFrame:
    """One row per claim id and accounting month, with the validity period and the corrected money.

    Of several rows of one month the one that deduplication prefers counts, so an identical
    re-send adds no version, and a claim's last version is its deduplicated row. Rows are combined
    per claim and month before the shuffle; the numbering window then holds one row per month.
    """
    versions = latest_by_key(claim_versions(claims).where(F.col("claim_id").isNotNull()), ["claim_id", MONTH],
                             [c for c in WINNER_PREFERENCE if c != MONTH])
    order = Window.partitionBy("claim_id").orderBy(F.col(MONTH).asc_nulls_first())
    paid = versions.withColumn("paid", parse_amount("PAGOS"))
    return paid.select(
        "claim_id", F.row_number().over(order).cast("bigint").alias("version"),
        F.col(MONTH).alias("valid_from"), F.lead(MONTH).over(order).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"), "payment_date", "paid",
        (F.col("paid") - F.lag("paid").over(order)).cast(AMOUNT_TYPE).alias("paid_change"))


def valid_in(versions: DataFrame, month: str) -> DataFrame:
    """The versions that held in an accounting month: what the books said at its end."""
    return versions.where((F.coalesce("valid_from", F.lit("")) <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month)))


def claim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of all claims."""
    return history(read_raw(spark, source_dir, "claims"))
