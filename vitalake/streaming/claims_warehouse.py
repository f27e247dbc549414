"""Newly arriving claims, carried from bronze to gold without a rebuild.

Each batch of claims is appended to bronze and silver, and changes only what it touches in gold:

* The timeline is stored in monthly parts, each in timeline order with positions from 1. An
  event's key is its position plus the number of events in earlier months, so a new claim moves the
  keys of all later events although only its own month is written again.
* The diagnosis statistics of a batch are added to the stored ones. Patients need one more step,
  since a patient may have had the diagnosis before: every pair of code and patient is stored once,
  and only new pairs count.

All tables of a batch are committed together. A batch that runs again after a restart is either
unknown, and starts afresh, or known, and is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.keys import sequence_key
from vitalake.operators.lineage import stamp_lineage
from vitalake.plans.gold import (
    CLAIM, claim_events, claim_occurrences, code_statistics, combined_statistics, described_entries, inferred_occurrences,
    interaction_order, keyed_entries, presentation_order, visit_and_term_events, with_calendar,
)
from vitalake.plans.inference import infer_from_replies
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.silver import clean_claims, silver_frame
from vitalake.sources.growing import GrowingTables
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import run_folder, stored
from vitalake.streaming.common import run_to_end, stream_raw

#: The batch that holds everything but claims.
BASE = -1
UNDATED = "none"


def month_of(date: Column) -> Column:
    """The timeline part of a date; undated events come last, as in timeline order."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def positioned(events: DataFrame) -> DataFrame:
    """Events with their month and their position in it (1 and up, in timeline order)."""
    keyed = sequence_key(events, interaction_order(), "_key").withColumn("_month", month_of(F.col("interaction_date")))
    # One row per month.
    first = keyed.groupBy("_month").agg(F.min("_key").alias("_first"))
    return keyed.join(F.broadcast(first), "_month").withColumn("position", F.col("_key") - F.col("_first") + 1).drop(
        "_key", "_first")


def create_tables(tables: GrowingTables, visits: DataFrame, terms: DataFrame, members: DataFrame, catalog: DataFrame,
                  inferred: DataFrame | None) -> None:
    """The timeline and the diagnosis statistics before any claim."""
    if not tables.begin(BASE):
        return
    members = tables.stage("members", members)
    tables.stage("timeline", positioned(visit_and_term_events(visits, terms, members)), "_month", replaces=True)
    none = claim_occurrences(tables.spark.createDataFrame(
        [], "cie10_code string, certificate_number bigint, occurrence_date date"), members)
    occurrences = none if inferred is None else stored(inferred_occurrences(inferred, members), "inferred-occurrences")
    tables.stage("code_statistics", code_statistics(occurrences), replaces=True)
    tables.stage("code_patients", occurrences.where("member_id is not null").select("cie10_code", "member_id").distinct())
    tables.stage("catalog_entries", keyed_entries(catalog))
    tables.commit(BASE)


def add_claims(tables: GrowingTables, claims: DataFrame, batch_id: int, arrived: dt.datetime) -> None:
    """Carry one batch of raw claims into every table."""
    if not tables.begin(batch_id):
        return
    members = tables.read("members")
    bronze = tables.stage("bronze_claims", stamp_lineage(claims, "claims.parquet", arrived))
    silver = tables.stage("silver_claims", clean_claims(bronze))

    events = claim_events(silver, members)
    # A claim without a date touches the part of undated events.
    months = {row[0] for row in silver.select(month_of(F.col("occurrence_date"))).distinct().collect()}
    earlier = months & set(tables.parts.get("timeline", {}))
    if earlier:
        events = events.unionByName(tables.read("timeline", earlier).drop("position"))
    tables.stage("timeline", positioned(events), "_month", replaces=True)

    occurrences = stored(claim_occurrences(silver, members), "claim-occurrences")
    pairs = occurrences.where("member_id is not null").select("cie10_code", "member_id").distinct()
    # The stored pairs are only scanned: those of this batch are few, and go to every task if small enough.
    known = tables.read("code_patients").join(pairs, ["cie10_code", "member_id"], "left_semi")
    new = tables.stage("code_patients", pairs.join(known, ["cie10_code", "member_id"], "left_anti"))
    patients = new.groupBy("cie10_code").agg(F.count(F.lit(1)).alias("new_patients"))
    added = code_statistics(occurrences).join(patients, "cie10_code", "left").withColumn(
        "total_patients", F.coalesce("new_patients", F.lit(0))).drop("new_patients")
    statistics = tables.stage(
        "code_statistics", combined_statistics(tables.read("code_statistics").unionByName(added)), replaces=True)
    dimension = described_entries(tables.read("catalog_entries"), statistics, arrived)
    tables.stage("dim_diagnoses", presentation_order(dimension), replaces=True)
    tables.commit(batch_id)


def timeline(tables: GrowingTables) -> DataFrame:
    """The stored timeline with its keys 1..N."""
    total, offsets = 0, []
    for month, rows in sorted(tables.row_counts("timeline").items()):
        offsets.append((month, total))
        total += rows
    starts = tables.spark.createDataFrame(offsets, "_month string, _start bigint")
    events = tables.read("timeline").withColumn("_month", month_of(F.col("interaction_date")))
    # One row per month.
    return with_calendar(events.join(F.broadcast(starts), "_month").withColumn(
        "interaction_key", F.col("position") + F.col("_start")))


def start_claims_warehouse(spark: SparkSession, landing_dir: str, tables: GrowingTables, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Stream arriving claim files into ``tables``; progress is kept beside them."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_claims(tables, batch, batch_id, dt.datetime.now(dt.timezone.utc))

    writer = stream_raw(spark, landing_dir, "claims", max_files_per_trigger).writeStream.option(
        "checkpointLocation", f"{tables.root}/_progress").foreachBatch(on_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_claims_warehouse(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Carry every claim file that has arrived into the warehouse; returns the timeline's claim events.

    Members, visits, terms, the catalog and the model's replies are taken as they stand when
    ``output_dir`` is first used.
    """
    tables = GrowingTables(spark, output_dir or run_folder(spark, "claims-warehouse"))
    if BASE not in tables.batches:
        visits, terms, members, catalog = (silver_frame(spark, source_dir, n) for n in ("consultations", "terms", "members", "diagnoses"))
        inferred = infer_from_replies(visits, read_raw(spark, source_dir, "model_replies"), resolve_run_ts(None, DEFAULT_AS_OF))
        create_tables(tables, visits, terms, members, catalog, inferred)
    run_to_end(start_claims_warehouse(spark, source_dir, tables, max_files_per_trigger=max_files_per_trigger))
    return timeline(tables).where(F.col("interaction_type") == CLAIM).select(
        "claim_id", "member_id", "certificate_number", "cie10_code", "interaction_date", "year", "month", "day_of_week")
