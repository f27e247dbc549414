"""Assigning diagnosis codes to visit notes with a language model, as Spark jobs.

The model is a caller-supplied client (never a default remote service: notes are health
data). Calls run in ``mapInPandas`` tasks, one client per partition, so concurrency is
the partition count. Replies are stored once and read back before any reuse, because a
lazy stage that Spark recomputes would otherwise call the model again. Parsing the
replies, choosing the latest reply per visit and all counting stay in the JVM.
"""

from __future__ import annotations

import sys

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.bands import confidence_band, confidence_bucket
from vitalake.functions.replies import DEFAULT_LABEL, RESULT_FIELDS, with_parsed_reply
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.silver import silver_frame
from vitalake.sources.raw import read_raw
from vitalake.sources.schemas import MODEL_REPLIES
from vitalake.sources.warehouse import Warehouse, run_folder, stored

log = logging.getLogger(__name__)

# Functions of this module run inside Python tasks; shipping them by value means executors
# need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INFERRED_COLUMNS = [
    "consulta_id", "member_id", "consultation_date", "specialty", "extracted_diagnosis",
    "extracted_cie10", "confidence_score", "extraction_reasoning", "_extracted_at",
]
CONTEXT_SIZE = 50


# ---- replies -------------------------------------------------------------------------------


def parse_reply_rows(replies: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """One parsed row per reply row: text, code, confidence and reasoning, failures included."""
    return with_parsed_reply(replies.select("consulta_id", "replied_at", "reply", "error"), label=label).select(
        "consulta_id", "replied_at", *RESULT_FIELDS)


def latest_replies(replies: DataFrame) -> DataFrame:
    """The newest reply per visit (copies of one reply are identical), combined map-side."""
    newest = F.max_by(F.struct("reply", "error", "replied_at"), F.col("replied_at")).alias("latest")
    return replies.groupBy("consulta_id").agg(newest).select(
        "consulta_id", "latest.reply", "latest.error", "latest.replied_at"
    )


def noted_visits(visits: DataFrame) -> DataFrame:
    """Silver visits that carry a note, with the fields the inferred table keeps."""
    return visits.where(F.col("closure_json").isNotNull()).select(
        "consulta_id", "member_id", "consultation_date", "specialty"
    )


def infer_from_replies(
    visits: DataFrame, replies: DataFrame, run_ts: dt.datetime, label: str = DEFAULT_LABEL
) -> DataFrame:
    """One inferred row per visit row with a note, from that visit's latest reply.

    A visit with no reply at all is a failure like a failed call: null text and code,
    confidence 0 and a reasoning note.
    """
    joined = noted_visits(visits).join(latest_replies(replies), "consulta_id", "left")
    return with_parsed_reply(joined, label=label).select(
        "consulta_id", "member_id", "consultation_date", "specialty", *RESULT_FIELDS,
        F.lit(run_ts).cast("timestamp").alias("_extracted_at"),
    )


def extraction_counts(inferred: DataFrame) -> DataFrame:
    """Exactly one row: all rows, rows with a non-empty code, rows with confidence above 70."""
    code = F.col("extracted_cie10")
    return inferred.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(code.isNotNull() & (code != "")).alias("with_code"),
        F.count_if(F.col("confidence_score") > 70).alias("high_confidence"),
    )


# ---- prompts -------------------------------------------------------------------------------


def catalog_entries(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("cie10_code").isNotNull()).select("cie10_code", "diagnosis_name").distinct()


def catalog_context_frame(catalog: DataFrame, k: int = CONTEXT_SIZE) -> DataFrame:
    """One row: the first ``k`` entries in code order as ``- code: name`` lines.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only ``k`` rows
    ever reach the final step.
    """
    head = catalog_entries(catalog).orderBy("cie10_code", "diagnosis_name").limit(k)
    lines = F.transform(
        F.array_sort(F.collect_list(F.struct("cie10_code", "diagnosis_name"))),
        lambda e: F.concat(F.lit("- "), e["cie10_code"], F.lit(": "), F.coalesce(e["diagnosis_name"], F.lit(""))),
    )
    return head.agg(lines.alias("lines")).select(
        F.coalesce(F.array_join("lines", "\n"), F.lit("")).alias("context"),
        F.size("lines").cast("int").alias("entries"),
    )


PROMPT_PARTS = (
    "You are a clinical coder. Read the visit note below and assign the single most likely "
    "ICD-10 diagnosis code.\nSpecialty: ",
    "\nVisit note:\n",
    "\nCatalog excerpt (code: name):\n",
    '\nAnswer with one JSON object and nothing else, with the keys "diagnosis_text" (the '
    'diagnosis in words), "cie10_code" (the ICD-10 code) and "confidence" (an integer from '
    "0 to 100).",
)


def prompts_frame(visits: DataFrame, context: Column | str) -> DataFrame:
    """One prompt per visit row with a note: specialty ('null' if missing), note, context.

    The context is one text for all visits, or a column with each visit's own.
    """
    p = PROMPT_PARTS
    prompt = F.concat(
        F.lit(p[0]), F.coalesce(F.col("specialty"), F.lit("null")), F.lit(p[1]), F.col("closure_json"),
        F.lit(p[2]), F.lit(context), F.lit(p[3]),
    )
    return visits.where(F.col("closure_json").isNotNull()).select("consulta_id", "specialty", prompt.alias("prompt"))


def context_text(catalog: DataFrame, k: int = CONTEXT_SIZE) -> str:
    """The context string (bounded by ``k`` lines) for embedding in prompts."""
    return catalog_context_frame(catalog, k).first().context


# ---- calling a model -----------------------------------------------------------------------

ClientFactory = Callable[[], object]


def _call_partition(client_factory: ClientFactory, retries: int, backoff_s: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            replies, errors, stamps = [], [], []
            for prompt in batch["prompt"]:
                reply, error = None, None
                for attempt in range(retries + 1):
                    try:
                        reply, error = client.complete(prompt), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt < retries:
                            time.sleep(backoff_s * (2 ** attempt))
                replies.append(reply)
                errors.append(error)
                stamps.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {"consulta_id": batch["consulta_id"], "reply": replies, "error": errors, "replied_at": stamps}
            )

    return run


def call_model(
    prompts: DataFrame,
    client_factory: ClientFactory,
    concurrency: int | None,
    retries: int = 0,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Ask the model once per prompt; a failed call becomes a row with its error.

    ``client_factory()`` runs once per partition on the executors and must return an object
    with ``complete(prompt) -> str``. ``concurrency`` partitions bound the parallel calls;
    None keeps the partitions of ``prompts``.
    """
    asked = prompts.select("consulta_id", "prompt")
    return (asked.repartition(concurrency) if concurrency else asked).mapInPandas(
        _call_partition(client_factory, retries, backoff_s), MODEL_REPLIES
    )


def store_replies(spark: SparkSession, replies: DataFrame, folder: str | None = None) -> DataFrame:
    """Write model replies once and read them back, so nothing downstream calls the model again."""
    path = folder or run_folder(spark, "model-replies")
    replies.write.mode("errorifexists").parquet(path)
    return spark.read.schema(MODEL_REPLIES).parquet(path)


# ---- job functions -------------------------------------------------------------------------


def _visits(spark, source_dir, warehouse, as_of, run_ts) -> DataFrame:
    if warehouse is not None and warehouse.exists("silver", "consultations"):
        return warehouse.read("silver", "consultations")
    return silver_frame(spark, source_dir, "consultations", as_of, run_ts)


def _catalog(spark, source_dir, warehouse, as_of, run_ts) -> DataFrame:
    if warehouse is not None and warehouse.exists("silver", "diagnoses"):
        return warehouse.read("silver", "diagnoses")
    return silver_frame(spark, source_dir, "diagnoses", as_of, run_ts)


def inferred_frame(spark, source_dir, warehouse, visits, run_ts, label=DEFAULT_LABEL) -> DataFrame:
    """Inferred diagnoses for gold: the stored table if the warehouse has one, else built
    from the recorded replies in ``source_dir``."""
    if warehouse is not None:
        return warehouse.read("gold", "inferred_diagnoses") if warehouse.exists("gold", "inferred_diagnoses") else None
    return stored(infer_from_replies(visits, read_raw(spark, source_dir, "model_replies"), run_ts, label), "inferred")


def parse_replies(spark: SparkSession, source_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """Every recorded reply parsed into text, code, confidence and reasoning."""
    return parse_reply_rows(read_raw(spark, source_dir, "model_replies"), label)


def infer_diagnoses(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Inferred-diagnosis table from the recorded replies: stored, summarised, returned."""
    ts = resolve_run_ts(run_ts, as_of)
    wh = warehouse or Warehouse.scratch(spark)
    replies = read_raw(spark, source_dir, "model_replies")
    inferred = infer_from_replies(_visits(spark, source_dir, warehouse, as_of, run_ts), replies, ts, label)
    wh.publish("gold", {"inferred_diagnoses": inferred})
    stored = wh.read("gold", "inferred_diagnoses")
    wh.publish("gold", {"extraction_summary": extraction_counts(stored)})
    return stored


def extraction_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=None,
                       label: str = DEFAULT_LABEL) -> DataFrame:
    """Rows, coded rows and high-confidence rows of the inferred-diagnosis table."""
    ts = resolve_run_ts(run_ts, as_of)
    visits = _visits(spark, source_dir, None, as_of, run_ts)
    return extraction_counts(infer_from_replies(visits, read_raw(spark, source_dir, "model_replies"), ts, label))


def catalog_context(spark: SparkSession, source_dir: str, k: int = CONTEXT_SIZE) -> DataFrame:
    """The catalog excerpt sent with every note."""
    return catalog_context_frame(_catalog(spark, source_dir, None, DEFAULT_AS_OF, None), k)


def build_prompts(spark: SparkSession, source_dir: str, k: int = CONTEXT_SIZE) -> DataFrame:
    """One model prompt per visit note."""
    context = context_text(_catalog(spark, source_dir, None, DEFAULT_AS_OF, None), k)
    return prompts_frame(_visits(spark, source_dir, None, DEFAULT_AS_OF, None), context)


def code_notes_with_model(
    spark: SparkSession,
    source_dir: str,
    client_factory: ClientFactory,
    concurrency: int = 8,
    retries: int = 0,
    replies_folder: str | None = None,
) -> DataFrame:
    """Call the caller's model once per visit with a note and store its replies (read back).

    Repeated visit rows are called once, and the notes are dealt to the calling tasks before
    the long shared context is added to each.
    """
    from vitalake.plans.visits import distinct_visits

    visits = distinct_visits(silver_frame(spark, source_dir, "consultations")).where(F.col("closure_json").isNotNull())
    prompts = prompts_frame(visits.repartition(concurrency), context_text(silver_frame(spark, source_dir, "diagnoses")))
    return store_replies(spark, call_model(prompts, client_factory, None, retries), replies_folder)


def first_pass_cutoff(replies: DataFrame) -> dt.datetime:
    """End of the first pass over the notes: the latest first-attempt reply time."""
    first = replies.groupBy("consulta_id").agg(F.min("replied_at").alias("first_at"))
    return first.agg(F.max("first_at")).first()[0]


def pending_visits(visits: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct visits with a note whose latest reply is missing or a failed call."""
    ok = latest_replies(replies).where(F.col("error").isNull() & F.col("reply").isNotNull())
    return noted_visits(visits).select("consulta_id").distinct().join(ok.select("consulta_id"), "consulta_id",
                                                                        "left_anti")


def resume_inference(
    visits: DataFrame,
    earlier_replies: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    run_ts: dt.datetime,
    label: str = DEFAULT_LABEL,
) -> tuple[DataFrame, DataFrame]:
    """Finish an interrupted extraction.

    ``answer(pending)`` is asked only for visits lacking a successful reply and returns
    their new reply rows; earlier replies are kept. Returns (inferred table, requests).
    """
    pending = pending_visits(visits, earlier_replies)
    new = answer(pending)
    return infer_from_replies(visits, earlier_replies.unionByName(new), run_ts, label), pending


def resume_extraction(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Resume from recorded replies: those up to ``cutoff`` are the stopped run, later ones
    answer the resumed run's requests (default cutoff: end of the first pass)."""
    ts = resolve_run_ts(run_ts, as_of)
    replies = read_raw(spark, source_dir, "model_replies")
    cutoff = cutoff or first_pass_cutoff(replies)
    earlier = replies.where(F.col("replied_at") <= F.lit(cutoff))
    later = replies.where(F.col("replied_at") > F.lit(cutoff))

    def answer(pending: DataFrame) -> DataFrame:
        return later.join(pending, "consulta_id", "left_semi")

    inferred, _ = resume_inference(_visits(spark, source_dir, None, as_of, run_ts), earlier, answer, ts, label)
    return inferred


# ---- keyed inferred table (one row per visit id) --------------------------------------------


def inferred_by_visit(visits: DataFrame, replies: DataFrame, run_ts: dt.datetime, label=DEFAULT_LABEL) -> DataFrame:
    """One row per distinct visit id with a note, with the reply time it was built from."""
    distinct_visits = visits.dropDuplicates(["consulta_id"])
    joined = noted_visits(distinct_visits).join(latest_replies(replies), "consulta_id", "left")
    return with_parsed_reply(joined, label=label).select(
        "consulta_id", "member_id", "consultation_date", "specialty", *RESULT_FIELDS,
        F.lit(run_ts).cast("timestamp").alias("_extracted_at"),
        F.col("replied_at").alias("_reply_at"),
    )


def merge_inferred(existing: DataFrame, batch_replies: DataFrame, run_ts: dt.datetime, label=DEFAULT_LABEL) -> DataFrame:
    """Upsert a batch of replies into the keyed inferred table.

    A visit's row is rebuilt only when the batch holds a reply newer than the one the row
    came from, so merging the same batch twice changes nothing.
    """
    latest = latest_replies(batch_replies).select(
        "consulta_id", F.col("reply").alias("_b_reply"), F.col("error").alias("_b_error"),
        F.col("replied_at").alias("_b_at"),
    )
    joined = existing.join(latest, "consulta_id", "left")
    newer = F.col("_b_at").isNotNull() & (F.col("_reply_at").isNull() | (F.col("_b_at") > F.col("_reply_at")))
    parsed = with_parsed_reply(joined.withColumnsRenamed({c: f"_old_{c}" for c in RESULT_FIELDS}),
                               "_b_reply", "_b_error", label)
    return parsed.select(
        "consulta_id", "member_id", "consultation_date", "specialty",
        *[F.when(newer, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in RESULT_FIELDS],
        F.when(newer, F.lit(run_ts).cast("timestamp")).otherwise(F.col("_extracted_at")).alias("_extracted_at"),
        F.when(newer, F.col("_b_at")).otherwise(F.col("_reply_at")).alias("_reply_at"),
    )


def upsert_inferred_diagnoses(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | None = None,
    warehouse: Warehouse | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
    load_run_ts: dt.datetime | None = None,
    batch_run_ts: dt.datetime | None = None,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Load the replies up to ``cutoff``, then merge the later batch, keyed by visit id.

    Each version of the keyed table is stored; the merge reads one version and writes the
    next, never overwriting what it reads.
    """
    wh = warehouse or Warehouse.scratch(spark)
    replies = read_raw(spark, source_dir, "model_replies")
    cutoff = cutoff or first_pass_cutoff(replies)
    first_ts = resolve_run_ts(load_run_ts, as_of)
    second_ts = batch_run_ts or (first_ts + dt.timedelta(days=1))
    visits = _visits(spark, source_dir, None, as_of, None)
    first = inferred_by_visit(visits, replies.where(F.col("replied_at") <= F.lit(cutoff)), first_ts, label)
    wh.publish("gold", {"inferred_by_visit": first})
    merged = merge_inferred(wh.read("gold", "inferred_by_visit"),
                            replies.where(F.col("replied_at") > F.lit(cutoff)), second_ts, label)
    wh.publish("gold", {"inferred_by_visit": merged})
    return wh.read("gold", "inferred_by_visit").select(*INFERRED_COLUMNS)


# ---- checks of the inferences --------------------------------------------------------------


def validation_counts(inferred: DataFrame, catalog: DataFrame) -> DataFrame:
    """Coded inferences per confidence band and whether the code is in the catalog."""
    codes = catalog.where(F.col("cie10_code").isNotNull()).select(
        F.col("cie10_code").alias("extracted_cie10")).distinct().withColumn("in_catalog", F.lit(True))
    coded = inferred.where(F.col("extracted_cie10").isNotNull() & (F.col("extracted_cie10") != ""))
    return (
        coded.join(codes, "extracted_cie10", "left")
        .select(confidence_band(F.col("confidence_score")).alias("confidence_band"),
                F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
        .groupBy("confidence_band", "in_catalog").agg(F.count(F.lit(1)).alias("extractions"))
    )


def agreement_counts(inferred: DataFrame, coded_notes: DataFrame) -> DataFrame:
    """Model codes against human codes per confidence band."""
    model = inferred.dropDuplicates(["consulta_id"]).select("consulta_id", "extracted_cie10", "confidence_score")
    human = coded_notes.select("consulta_id", F.col("cie10_code").alias("coder_code"))
    mc, hc = F.col("extracted_cie10"), F.col("coder_code")
    has_code = mc.isNotNull() & (mc != "")
    return (
        model.join(human, "consulta_id")
        .groupBy(confidence_band(F.col("confidence_score")).alias("confidence_band"))
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count_if(has_code & (mc == hc)).alias("exact_matches"),
            F.count_if(has_code & (F.substring(mc, 1, 3) == F.substring(hc, 1, 3))).alias("category_matches"),
        )
        .withColumn("exact_rate", F.col("exact_matches") / F.col("labelled"))
    )


def calibration_counts(inferred_by_visit: DataFrame, coded_notes: DataFrame) -> DataFrame:
    """Stated confidence per decile against agreement with human coders."""
    human = coded_notes.select("consulta_id", F.col("cie10_code").alias("coder_code"))
    return (
        inferred_by_visit.where(F.col("confidence_score").isNotNull())
        .join(human, "consulta_id")
        .groupBy(confidence_bucket(F.col("confidence_score")).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.avg("confidence_score").alias("mean_confidence"),
            F.avg(F.when(F.col("extracted_cie10") == F.col("coder_code"), 1.0).otherwise(0.0)).alias("exact_rate"),
        )
    )


def _all_replies_by_visit(spark, source_dir, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    ts = resolve_run_ts(run_ts, as_of)
    visits = _visits(spark, source_dir, None, as_of, run_ts)
    return stored(inferred_by_visit(visits, read_raw(spark, source_dir, "model_replies"), ts), "inferred-by-visit")


def validate_inferred(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Inferred codes checked against the catalog, counted by confidence band."""
    ts = resolve_run_ts(run_ts, as_of)
    visits = _visits(spark, source_dir, None, as_of, run_ts)
    inferred = stored(infer_from_replies(visits, read_raw(spark, source_dir, "model_replies"), ts), "inferred")
    return validation_counts(inferred, _catalog(spark, source_dir, None, as_of, run_ts))


def extraction_agreement(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Agreement of model codes with human coders, per confidence band."""
    return agreement_counts(_all_replies_by_visit(spark, source_dir, as_of, run_ts),
                            read_raw(spark, source_dir, "coded_notes"))


def confidence_calibration(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Whether stated confidence tracks agreement with human coders."""
    return calibration_counts(_all_replies_by_visit(spark, source_dir, as_of, run_ts),
                              read_raw(spark, source_dir, "coded_notes"))


def specialty_mix(inferred_by_visit: DataFrame) -> DataFrame:
    """Diagnosis categories the model assigns per specialty, with shares of coded visits."""
    code = F.upper(F.trim(F.col("extracted_cie10")))
    per = (
        inferred_by_visit.where(code.isNotNull() & (code != ""))
        .groupBy(F.upper(F.trim("specialty")).alias("specialty"), F.substring(code, 1, 3).alias("category"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    # The window runs over the aggregate (specialties x categories), never over raw visits.
    total = F.sum("visits").over(Window.partitionBy("specialty"))
    return per.select("specialty", "category", "visits", (F.col("visits") / total).alias("share"))


def specialty_diagnosis_mix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Which diagnosis categories the model assigns within each specialty."""
    return specialty_mix(_all_replies_by_visit(spark, source_dir, as_of, run_ts))
