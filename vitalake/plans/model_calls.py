"""Finishing a stopped extraction with a live model: only visits without a good answer are asked.

Answers are kept in a log, a folder that every run adds to. The visits to ask are taken in
rounds; a round's tasks call the model, and each task's answers become visible in the log when the
task ends, not when the job does. A run that stops, at whatever point, therefore loses at most
the answers of the tasks that were running when their machine went down: ``calls_per_task`` each, or
what a quick model answers in about ``ROUND_SECONDS``. A client that can go on no
longer (a spent quota, say) raises :class:`StopCalling`, and its task stores what it has.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.replies import with_parsed_reply
from vitalake.plans.inference import ClientFactory, context_text, infer_from_replies, latest_replies, prompts_frame
from vitalake.plans.params import DEFAULT_AS_OF, resolve_run_ts
from vitalake.plans.silver import silver_frame
from vitalake.plans.visits import distinct_visits
from vitalake.sources.raw import read_raw
from vitalake.sources.schemas import MODEL_REPLIES
from vitalake.sources.warehouse import Warehouse, new_run_id, run_folder, stored

# Executors need pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A finished task moves its files into the folder by itself.
VISIBLE_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Rounds grow until one takes this long, so that starting them costs little beside the calls.
ROUND_SECONDS = 10
PLACES = 1 << 40


class StopCalling(Exception):
    """Raised by a client that will answer nothing more in this run."""


def good_answers(replies: DataFrame) -> DataFrame:
    """(consulta_id, reply, replied_at) of visits whose latest reply can be read as an answer."""
    # Without a label, only failures carry a reason.
    return with_parsed_reply(latest_replies(replies), label=None).where(F.col("extraction_reasoning").isNull()).select(
        "consulta_id", "reply", "replied_at")


def ask(client_factory: ClientFactory) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One call per prompt; a failed call is an answer with its error, as it was asked."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            rows, stopped = [], False
            for visit, prompt in zip(batch["consulta_id"], batch["prompt"]):
                try:
                    reply, error = client.complete(prompt), None
                except Exception as exc:
                    if type(exc).__name__ == "StopCalling":
                        stopped = True
                        break
                    reply, error = None, f"{type(exc).__name__}: {exc}"
                rows.append((visit, reply, error, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(rows, columns=["consulta_id", "reply", "error", "replied_at"])
            if stopped:
                return

    return run


def stored_answers(spark: SparkSession, log: str) -> DataFrame:
    """All answers in a log, of finished and stopped runs."""
    try:
        return spark.read.schema(MODEL_REPLIES).option("recursiveFileLookup", True).parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], MODEL_REPLIES)


def call_pending(visits: DataFrame, replies: DataFrame, context: str, client_factory: ClientFactory, log: str,
                 concurrency: int = 8, calls_per_task: int = 25) -> DataFrame:
    """Ask for every visit with a note that has no good answer; returns this run's answers.

    ``visits`` has one row per visit. ``concurrency`` tasks call at the same time.
    The first round asks for ``calls_per_task`` visits in each; later ones for more while the model is quick.
    """
    spark = visits.sparkSession
    run = new_run_id()
    answered = good_answers(replies.unionByName(stored_answers(spark, log)))
    pending = visits.where(F.col("closure_json").isNotNull()).join(answered.select("consulta_id"), "consulta_id", "left_anti")
    # In the order of a hash, a range of places is a share of the visits that lies together in the files.
    place = F.pmod(F.xxhash64("consulta_id"), F.lit(PLACES)).alias("place")
    dealt = stored(pending.select("consulta_id", "specialty", "closure_json", place).repartition(
        F.shiftright("place", 32)).sortWithinPartitions("place"), "pending-visits")
    blocks = -(-dealt.count() // (concurrency * calls_per_task))
    done, size = 0, 1
    while done < blocks:
        end = min(done + size, blocks)
        asked = dealt.where((F.col("place") >= PLACES * done // blocks) & (F.col("place") < PLACES * end // blocks)).drop("place")
        # The notes are dealt out before the long shared context is added to each.
        prompts = prompts_frame(asked.repartition(concurrency), context).select("consulta_id", "prompt")
        began = time.monotonic()
        prompts.mapInPandas(ask(client_factory), MODEL_REPLIES).write.mode("append").options(**VISIBLE_PER_TASK).parquet(f"{log}/{run}")
        size = max(1, int(size * min(4, ROUND_SECONDS / (time.monotonic() - began))))
        done = end
    return stored_answers(spark, f"{log}/{run}")


def resume_model_calls(
    spark: SparkSession,
    source_dir: str,
    client_factory: ClientFactory,
    log: str | None = None,
    warehouse: Warehouse | None = None,
    concurrency: int = 8,
    calls_per_task: int = 25,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Complete the inferred-diagnosis table; returns each visit's reply and the calls made for it.

    Replies recorded in ``source_dir`` and answers in ``log`` are kept where they can be read;
    ``client_factory`` is asked for the rest. Pass the same ``log`` again to continue a stopped run.
    """
    log = log or run_folder(spark, "model-answers")
    rows = silver_frame(spark, source_dir, "consultations", as_of)
    visits = distinct_visits(rows)
    known = read_raw(spark, source_dir, "model_replies").unionByName(stored_answers(spark, log))
    context = context_text(silver_frame(spark, source_dir, "diagnoses", as_of))
    new = call_pending(visits, known, context, client_factory, log, concurrency, calls_per_task)
    wh = warehouse or Warehouse.scratch(spark)
    wh.publish("gold", {"inferred_diagnoses": infer_from_replies(rows, known.unionByName(new), resolve_run_ts(None, as_of))})

    kept = good_answers(known).select("consulta_id", F.lit(0).cast("bigint").alias("model_calls"), "reply", "replied_at")
    asked = new.select("consulta_id", F.lit(1).cast("bigint").alias("model_calls"), "reply", "replied_at")
    noted = visits.where(F.col("closure_json").isNotNull()).select("consulta_id")
    return kept.join(noted, "consulta_id", "left_semi").unionByName(asked)
