"""The streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.dates import iso_date
from vitalake.functions.replies import DEFAULT_LABEL, with_parsed_reply
from vitalake.plans.inference import RESULT_FIELDS, call_model, prompts_frame
from vitalake.sources.schemas import CLAIMS
from vitalake.sources.warehouse import run_folder
from vitalake.streaming.common import changelog_writer, latest_from_changelog, run_to_end, stream_raw

# ---- claims into bronze ---------------------------------------------------------------------


def start_claims_bronze(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append arriving claim files to bronze claims with lineage columns.

    The file sink records each committed batch in its own log and the checkpoint records
    which files were read, so a restart neither skips nor repeats rows. ``_ingested_at``
    is the batch's timestamp, the same for every row of a batch.
    """
    stamped = stream_raw(spark, landing_dir, "claims", max_files_per_trigger).withColumns(
        {"_ingested_at": F.current_timestamp(), "_source_file": F.lit("claims.parquet")})
    writer = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_path)


def stream_claims_bronze(spark: SparkSession, landing_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every claim file that has arrived, then return bronze claims."""
    out = output_dir or run_folder(spark, "stream-claims-bronze")
    run_to_end(start_claims_bronze(spark, landing_dir, f"{out}/bronze_claims", f"{out}/_checkpoint"))
    schema = T.StructType(CLAIMS.fields + [T.StructField("_ingested_at", T.TimestampType()),
                                           T.StructField("_source_file", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out}/bronze_claims")


# ---- daily distinct visits --------------------------------------------------------------------

LATE_LIMIT_DAYS = 90
DAILY_SCHEMA = "event_day date, visit_date date, specialty string, visits bigint"


def start_daily_consultations(spark: SparkSession, landing_dir: str, out: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Running distinct visits per visit day and specialty, accepting notes recorded up to
    90 days after the visit.

    Rows are expected in ``recorded_at`` order. Rows with no valid visit date, or recorded
    more than 90 days after it, are dropped. The earlier of the visit day and the day of
    recording carries a 90-day watermark: state stays bounded by ~90 days of visits, and a
    visit dated in the future by mistake cannot push the watermark past valid rows.
    """
    visits = stream_raw(spark, landing_dir, "consultations", max_files_per_trigger)
    day = F.try_to_date(F.col("fecha_consulta"), "yyyy-MM-dd")
    kept = visits.select(
        "id", day.alias("visit_date"), F.upper(F.trim("specialty")).alias("specialty"), "recorded_at").where(
        F.col("visit_date").isNotNull()
        & (F.col("recorded_at") <= F.col("visit_date").cast("timestamp") + F.expr(f"INTERVAL {LATE_LIMIT_DAYS} DAYS")))
    counted = (
        kept.withColumn("event_ts", F.least("visit_date", F.to_date("recorded_at")).cast("timestamp"))
        .withWatermark("event_ts", f"{LATE_LIMIT_DAYS} days")
        .dropDuplicates(["id", "event_ts"])
        .groupBy("event_ts", "visit_date", "specialty").agg(F.count(F.lit(1)).alias("visits"))
        .select(F.to_date("event_ts").alias("event_day"), "visit_date", "specialty", "visits")
    )
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(
        changelog_writer(f"{out}/daily_changes"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_consultations(spark: SparkSession, landing_dir: str, output_dir: str | None = None) -> DataFrame:
    """Process arrived visit files, then return the current count per visit day and specialty."""
    out = output_dir or run_folder(spark, "stream-daily-visits")
    run_to_end(start_daily_consultations(spark, landing_dir, out))
    days = latest_from_changelog(spark, f"{out}/daily_changes", DAILY_SCHEMA, ["event_day", "visit_date", "specialty"])
    return days.groupBy("visit_date", "specialty").agg(F.sum("visits").alias("visits"))


# ---- quality counters -------------------------------------------------------------------------

COUNTS_SCHEMA = "accounting_month string, rows bigint, null_certificate bigint, with_id bigint"
FIRSTS_SCHEMA = "accounting_month string, first_ids bigint"


def start_quality_counters(spark: SparkSession, landing_dir: str, out: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Two running aggregates over the claims stream, per accounting month: row counts, and
    first sightings of each claim id (deduplication state keyed by claim id, kept across
    batches). Repeated ids per month are the difference."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    claims = stream_raw(spark, landing_dir, "claims", max_files_per_trigger)
    counts = claims.groupBy(F.col("CVE_MES").alias("accounting_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("NumCertificado").isNull()).alias("null_certificate"),
        F.count("SINIESTRO").alias("with_id"))
    firsts = claims.where(F.col("SINIESTRO").isNotNull()).dropDuplicates(["SINIESTRO"]).groupBy(
        F.col("CVE_MES").alias("accounting_month")).agg(F.count(F.lit(1)).alias("first_ids"))
    q1 = trig(counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoint_rows")
              .foreachBatch(changelog_writer(f"{out}/row_counts"))).start()
    q2 = trig(firsts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoint_ids")
              .foreachBatch(changelog_writer(f"{out}/first_ids"))).start()
    return q1, q2


def quality_counters_view(spark: SparkSession, out: str) -> DataFrame:
    counts = latest_from_changelog(spark, f"{out}/row_counts", COUNTS_SCHEMA, ["accounting_month"])
    firsts = latest_from_changelog(spark, f"{out}/first_ids", FIRSTS_SCHEMA, ["accounting_month"])
    joined = counts.join(firsts, counts["accounting_month"].eqNullSafe(firsts["accounting_month"]), "left")
    return joined.select(
        counts["accounting_month"], "rows", "null_certificate",
        (F.col("with_id") - F.coalesce("first_ids", F.lit(0))).alias("repeated_ids"))


def stream_quality_counters(spark: SparkSession, landing_dir: str, output_dir: str | None = None) -> DataFrame:
    """Process arrived claim files, then return the running counters per accounting month."""
    out = output_dir or run_folder(spark, "stream-quality-counters")
    for q in start_quality_counters(spark, landing_dir, out):
        run_to_end(q)
    return quality_counters_view(spark, out)


# ---- note extraction --------------------------------------------------------------------------

VISITS_SCHEMA = "consulta_id bigint, member_id bigint, consultation_date date, specialty string"
REPLIES_SCHEMA = ("consulta_id bigint, replied_at timestamp, extracted_diagnosis string, extracted_cie10 string, "
                  "confidence_score int, extraction_reasoning string, call_ok boolean")


def _parsed(replies: DataFrame, label: str) -> DataFrame:
    """Parsed reply rows plus whether the call itself succeeded (an answer, parseable or not)."""
    flagged = replies.select("consulta_id", "replied_at", "reply", "error",
                             (F.col("error").isNull() & F.col("reply").isNotNull()).alias("call_ok"))
    return with_parsed_reply(flagged, label=label).select("consulta_id", "replied_at", *RESULT_FIELDS, "call_ok")


def start_note_extraction(spark: SparkSession, landing_dir: str, out: str, label: str = DEFAULT_LABEL,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          client_factory=None, context: str = "", concurrency: int = 8):
    """Streams feeding the keyed inferred table: visits with a note (first copy of each id)
    and parsed model replies. Replies are parsed once, as they arrive; the table view takes
    each visit's newest reply, so a later reply updates the visit in place.

    With ``client_factory``, each batch of new visits is also sent to the model, but only the
    visits without a successful stored reply: a batch replayed after a restart finds the
    replies its first attempt stored and asks for nothing again.
    """
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    raw_visits = stream_raw(spark, landing_dir, "consultations", max_files_per_trigger).where(
        F.col("closure").isNotNull()).dropDuplicates(["id"])
    visits = raw_visits.select(
        F.col("id").alias("consulta_id"), F.col("certificate_number").alias("member_id"),
        iso_date("fecha_consulta").alias("consultation_date"), "specialty",
        F.col("closure").alias("closure_json"))
    record_visit = changelog_writer(f"{out}/visits")
    record_reply = changelog_writer(f"{out}/replies")

    def on_visits(batch: DataFrame, batch_id: int) -> None:
        record_visit(batch.drop("closure_json"), batch_id)
        if client_factory is None:
            return
        answered = _answered(spark, f"{out}/replies")
        pending = batch.join(answered, "consulta_id", "left_anti") if answered is not None else batch
        replies = call_model(prompts_frame(pending, context), client_factory, concurrency)
        record_reply(_parsed(replies, label), batch_id)

    q1 = trig(visits.writeStream.option("checkpointLocation", f"{out}/_checkpoint_visits")
              .foreachBatch(on_visits)).start()
    if client_factory is not None:
        return (q1,)
    replies = _parsed(stream_raw(spark, landing_dir, "model_replies", max_files_per_trigger), label)
    q2 = trig(replies.writeStream.option("checkpointLocation", f"{out}/_checkpoint_replies")
              .foreachBatch(record_reply)).start()
    return q1, q2


def _answered(spark: SparkSession, path: str):
    """Visit ids with a successful stored call, or None before any reply is stored."""
    try:
        log = spark.read.schema(f"{REPLIES_SCHEMA}, _batch_id bigint").parquet(path)
        return log.where("call_ok").select("consulta_id").distinct()
    except AnalysisException:
        return None


def note_extraction_view(spark: SparkSession, out: str) -> DataFrame:
    """One row per visit id with a note and the result of its newest reply (failure if none)."""
    visits = latest_from_changelog(spark, f"{out}/visits", VISITS_SCHEMA, ["consulta_id"])
    log = spark.read.schema(f"{REPLIES_SCHEMA}, _batch_id bigint").parquet(f"{out}/replies")
    newest = F.max_by(F.struct(*RESULT_FIELDS), F.col("replied_at")).alias("r")
    latest = log.groupBy("consulta_id").agg(newest).select(
        "consulta_id", F.lit(True).alias("_replied"), *[F.col(f"r.{c}").alias(c) for c in RESULT_FIELDS])
    joined = visits.join(latest, "consulta_id", "left")
    confidence = F.when(F.col("_replied").isNull(), F.lit(0)).otherwise(F.col("confidence_score"))
    return joined.select(
        "consulta_id", "member_id", "consultation_date", "specialty", "extracted_diagnosis", "extracted_cie10",
        confidence.cast("int").alias("confidence_score"))


def stream_note_extraction(spark: SparkSession, landing_dir: str, output_dir: str | None = None) -> DataFrame:
    """Process arrived visit and reply files, then return the keyed inferred table."""
    out = output_dir or run_folder(spark, "stream-note-extraction")
    for q in start_note_extraction(spark, landing_dir, out):
        run_to_end(q)
    return note_extraction_view(spark, out)
