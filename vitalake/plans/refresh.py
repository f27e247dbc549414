"""Full rebuild of the warehouse in one session: bronze, silver, inferences, gold, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.replies import DEFAULT_LABEL
from vitalake.plans.bronze import load_bronze
from vitalake.plans.gold import TIMELINE_PARTITIONS, clinical_interactions, diagnosis_dimension, member_dimension, presentation_order
from vitalake.plans.inference import call_model, context_text, extraction_counts, infer_from_replies, prompts_frame
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.quality import TABLE_LOCATIONS, has_input, policy_verdicts, run_layer_checks, stored_tables
from vitalake.plans.silver import SILVER_TABLES, build_silver
from vitalake.plans.visits import distinct_visits
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import Warehouse, new_run_id


MEMBER_KEYED = {"members", "consultations", "terms"}


def member_buckets(spark: SparkSession, rows: DataFrame) -> tuple[int, str] | None:
    """Buckets by member, so that joins on the member need no shuffle; none if one member alone has
    more rows than an even bucket, since a bucket is read by one task and a shuffled join is split."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_member = rows.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    busiest, total = per_member.agg(F.max("n"), F.sum("n")).first()
    return None if total and busiest * buckets > total and busiest > 1000 else (buckets, "member_id")


def write_silver(warehouse: Warehouse, as_of: dt.date) -> None:
    """Clean the stored bronze tables into silver and commit them together."""
    run_id = new_run_id()
    for name, (raw, _) in SILVER_TABLES.items():
        rows = build_silver(name, warehouse.read("bronze", raw), as_of)
        warehouse.write("silver", name, rows, run_id,
                        bucket_by=member_buckets(warehouse.spark, rows) if name in MEMBER_KEYED else None)
    warehouse.commit("silver", run_id, list(SILVER_TABLES))


def gold_tables(silver: dict[str, DataFrame], inferred: DataFrame | None, ts: dt.datetime) -> dict[str, DataFrame]:
    """The gold tables over silver ones."""
    s = silver
    return {
        "dim_members": member_dimension(s["members"]),
        "fact_clinical_interactions": clinical_interactions(s["consultations"], s["claims"], s["terms"], s["members"]),
        "dim_diagnoses": presentation_order(diagnosis_dimension(s["diagnoses"], s["claims"], inferred, s["members"], ts)),
    }


class QualityGateError(RuntimeError):
    """An error-severity layer check failed; later layers were not published."""


def _gate(report: DataFrame, layer: str) -> None:
    verdict = policy_verdicts(report).where(f"layer = '{layer}'").first()
    if verdict is not None and verdict.verdict == "fail":
        raise QualityGateError(f"{layer} checks failed: {verdict.failed_checks} failing checks")


def write_gold(warehouse: Warehouse, replies: DataFrame | None, ts: dt.datetime, label: str = DEFAULT_LABEL,
               enforce: bool = False) -> None:
    """Build the gold tables over the stored silver ones and commit them together.

    With model replies the inferred diagnoses and their summary are built as well.
    """
    s = {name: warehouse.read("silver", name) for name in SILVER_TABLES}
    run_id = new_run_id()
    written = []
    inferred = None
    if replies is not None:
        inferred_rows = infer_from_replies(s["consultations"], replies, ts, label)
        warehouse.write("gold", "inferred_diagnoses", inferred_rows, run_id)
        inferred = warehouse.read_version("gold", run_id, "inferred_diagnoses")
        warehouse.write("gold", "extraction_summary", extraction_counts(inferred), run_id)
        written += ["inferred_diagnoses", "extraction_summary"]

    gold = gold_tables(s, inferred, ts)
    for name, df in gold.items():
        warehouse.write("gold", name, df, run_id, TIMELINE_PARTITIONS if name == "fact_clinical_interactions" else None)
    written += list(gold)
    if enforce:
        _gate(run_layer_checks(stored_tables(warehouse, {"gold": run_id}), ("gold",)), "gold")
    warehouse.commit("gold", run_id, written)


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    use_replies: bool | None = None,
    enforce: bool = False,
    label: str = DEFAULT_LABEL,
    client_factory=None,
    concurrency: int = 8,
    separators: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild every layer into ``warehouse`` with one run timestamp, then check it.

    Each layer reads the stored layer below it. Every table version is new, so a rerun over
    existing output never reads a table while overwriting it. Recorded model replies are
    used when present (``use_replies=None``); without them gold is built from claims alone.
    With ``client_factory`` the model is called once per visit with a note instead, and its
    replies are stored in silver before anything reads them.
    With ``enforce``, a failing bronze check stops before silver is written and a failing
    gold check leaves the new gold tables unpublished. The gold tables, the inferred
    diagnoses and their summary are committed together.
    ``separators`` names the inputs that arrive as delimited files, with their separators.
    """
    ts = resolve_run_ts(run_ts, as_of)
    load_bronze(spark, source_dir, warehouse, ts, separators)
    if enforce:
        _gate(run_layer_checks(stored_tables(warehouse), ("bronze",)), "bronze")

    write_silver(warehouse, as_of)
    if use_replies is None:
        use_replies = client_factory is None and has_input(spark, source_dir, "model_replies")
    replies = None
    if client_factory is not None:
        prompts = prompts_frame(distinct_visits(warehouse.read("silver", "consultations")),
                                context_text(warehouse.read("silver", "diagnoses")))
        warehouse.publish("silver", {"model_replies": call_model(prompts, client_factory, concurrency)})
        replies = warehouse.read("silver", "model_replies")
    elif use_replies:
        replies = read_raw(spark, source_dir, "model_replies")
    write_gold(warehouse, replies, ts, label, enforce)
    return run_layer_checks(stored_tables(warehouse))


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw inputs, then return the quality report."""
    wh = warehouse or Warehouse.scratch(spark)
    report = refresh(spark, source_dir, wh, as_of, run_ts)
    wh.publish("gold", {"quality_report": report})
    return wh.read("gold", "quality_report")


def refresh_under_policy(spark: SparkSession, source_dir: str, warehouse: Warehouse, as_of: dt.date = DEFAULT_AS_OF,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild as far as the checks allow, and return the checks of all layers.

    After a bronze failure nothing is written any more. The later layers are then still checked, as
    they would have come out, so that one run reports every fault.
    """
    try:
        return refresh(spark, source_dir, warehouse, as_of, run_ts, enforce=True)
    except QualityGateError:
        pass
    ts = resolve_run_ts(run_ts, as_of)
    built = warehouse.exists("silver", "members")
    s = {name: warehouse.read("silver", name) if built else build_silver(name, warehouse.read("bronze", raw), as_of)
         for name, (raw, _) in SILVER_TABLES.items()}
    inferred = None
    if has_input(spark, source_dir, "model_replies"):
        inferred = infer_from_replies(s["consultations"], read_raw(spark, source_dir, "model_replies"), ts)
    stored_as = {stored: report for report, (layer, stored) in TABLE_LOCATIONS.items() if layer != "bronze"}
    frames = {stored_as[name]: rows for name, rows in {**s, **gold_tables(s, inferred, ts)}.items()}
    return run_layer_checks({**stored_tables(warehouse), **frames})
