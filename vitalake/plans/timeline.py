"""Timeline analytics over the clinical-interaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.plans.gold import clinical_interactions, interaction_events
from vitalake.plans.silver import silver_frame


def journey(interactions: DataFrame) -> DataFrame:
    """Each member's events in order (date, nulls last, then key), linked to the previous one.

    Events are numbered and linked within (member, year) windows, so a member with a very
    long history is spread over as many tasks as it has years; events without a date form
    a last bucket. A table with one row per (member, year) (its count and last event)
    supplies each bucket's offset and the predecessor of its first event; it joins back on
    the same (member, year) keys the window already clustered the events by.
    """
    order_date = F.col("interaction_date").asc_nulls_last()
    events = interactions.where(F.col("member_id").isNotNull()).select(
        "member_id", "interaction_key", "interaction_type", "interaction_date",
        F.coalesce(F.year("interaction_date"), F.lit(10000)).alias("_b"))
    w = Window.partitionBy("member_id", "_b").orderBy(order_date, "interaction_key")
    local = events.select(
        "*", F.row_number().over(w).alias("_n"), F.lag("interaction_type").over(w).alias("_pt"),
        F.lag("interaction_date").over(w).alias("_pd"))
    last_order = F.struct(F.col("interaction_date").isNull(), F.col("interaction_date"), F.col("interaction_key"))
    buckets = local.groupBy("member_id", "_b").agg(
        F.count(F.lit(1)).alias("_c"),
        F.max_by(F.struct("interaction_type", "interaction_date"), last_order).alias("_last"))
    wb = Window.partitionBy("member_id").orderBy("_b")
    buckets = buckets.select(
        "member_id", "_b",
        F.coalesce(F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(wb).alias("_prev"))
    first = F.col("_n") == 1
    prev_date = F.when(first, F.col("_prev.interaction_date")).otherwise(F.col("_pd"))
    return local.join(buckets, ["member_id", "_b"]).select(
        "member_id", "interaction_key", "interaction_type", "interaction_date",
        (F.col("_n") + F.col("_offset")).cast("bigint").alias("event_seq"),
        F.when(first, F.col("_prev.interaction_type")).otherwise(F.col("_pt")).alias("prev_interaction_type"),
        F.datediff("interaction_date", prev_date).cast("bigint").alias("days_since_prev"))


def _silver_sources(spark, source_dir):
    return [silver_frame(spark, source_dir, n) for n in ("consultations", "claims", "terms", "members")]


def patient_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered, linked event history per member."""
    visits, *others = _silver_sources(spark, source_dir)
    without_notes = visits.withColumn("closure_json", F.lit(None).cast("string"))
    return journey(clinical_interactions(without_notes, *others))


def seasonal_counts(events: DataFrame) -> DataFrame:
    """Interactions per type, year, quarter and month (null date parts group together)."""
    d = F.col("interaction_date")
    return events.groupBy(
        "interaction_type", F.year(d).cast("bigint").alias("year"), F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month")).agg(F.count(F.lit(1)).alias("interactions"))


def seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction counts by type and calendar period.

    Counting needs no sequence key, so it runs on the timeline's events before keys are
    assigned (the same rows as the stored table).
    """
    return seasonal_counts(interaction_events(*_silver_sources(spark, source_dir)))
