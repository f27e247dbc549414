"""A note coder learned from human-coded notes: TF-IDF category profiles and cosine scoring.

Training documents are the human-coded notes outside the held-out set plus the catalog
names (each catalog entry is a labelled example of its category):

* Words are lower-cased and accent-folded. Each is hashed to one of ``SLOTS`` features, so the
  model has at most ``SLOTS`` weights per category, however many notes it learns from.
* Each category is a TF-IDF profile (log-scaled counts times inverse category frequency),
  normalised to unit length. A word found in all categories weighs nothing, a common one little.
* A note gets the category with the highest cosine similarity, and of that category the catalog
  entry whose name shares the most words with the note (ties: fewest extra words in the name, then
  the shortest code).

The score is the winning category's cosine similarity, in [0, 1]. Notes similar to no
category get the most common training category's first catalog code and score 0.

The profiles are joins and grouped sums over all coded notes. Scoring sends the model, which the
catalog and ``SLOTS`` bound, to the tasks and reads every note once, without a shuffle.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import code_category, normalize_code
from vitalake.plans.silver import silver_frame
from vitalake.plans.visits import distinct_visits
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import run_folder

# Executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCENTS, PLAIN = "áéíóúüñàèìòù", "aeiouunaeiou"
HOLD_OUT_MODULUS = 5
SLOTS = 1 << 16


def words(text: str) -> Column:
    """The different words of a text column."""
    folded = F.translate(F.lower(F.col(text)), ACCENTS, PLAIN)
    return F.array_distinct(F.filter(F.split(folded, "[^a-z0-9]+"), lambda w: w != ""))


def slots(text: str) -> Column:
    """The features that a text's words are hashed to."""
    return F.array_distinct(F.transform(words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int")))


def _catalog(spark, source_dir) -> DataFrame:
    cat = silver_frame(spark, source_dir, "diagnoses").where(F.col("cie10_code").isNotNull())
    return cat.select("cie10_code", "diagnosis_name",
                      code_category(normalize_code(F.col("cie10_code"))).alias("category")).where("category is not null")


def _coded_notes(spark, source_dir) -> DataFrame:
    """Every human-coded visit with its note text (null when the visit or its note is missing)."""
    visits = distinct_visits(silver_frame(spark, source_dir, "consultations")).where(F.col("closure_json").isNotNull())
    labels = read_raw(spark, source_dir, "coded_notes").select("consulta_id", F.col("cie10_code").alias("true_code"))
    return labels.join(visits.select("consulta_id", "closure_json"), "consulta_id", "left")


def fit(train_notes: DataFrame, catalog: DataFrame) -> dict:
    """Model tables from labelled notes (consulta_id, closure_json, true_code) and the catalog."""
    notes = train_notes.select(code_category(normalize_code(F.col("true_code"))).alias("category"), F.col("closure_json").alias("text"))
    names = catalog.select("category", F.col("diagnosis_name").alias("text"))
    docs = notes.unionByName(names).where("category is not null")
    counts = docs.select("category", F.explode(slots("text")).alias("slot")).groupBy("slot", "category").agg(
        F.count(F.lit(1)).alias("n"))
    n_categories = docs.select("category").distinct().count()
    spread = counts.groupBy("slot").agg(F.log(F.lit(n_categories) / F.count(F.lit(1))).alias("idf"))
    weights = counts.join(spread, "slot").select("slot", "category", "idf", (F.log1p("n") * F.col("idf")).alias("w")).where("idf > 0")
    norms = weights.groupBy("category").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    gains = weights.join(norms, "category").select("slot", "category", "idf", (F.col("w") / F.col("norm")).alias("gain"))
    entries = catalog.select("category", "cie10_code", words("diagnosis_name").alias("words"))
    top = notes.where("category is not null").groupBy("category").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "category").limit(1)
    fallback = top.join(catalog, "category").groupBy("category").agg(F.min("cie10_code").alias("cie10_code"))
    return {"gains": gains, "entries": entries, "fallback": fallback}


def save(model: dict, folder: str) -> dict:
    """Store the model tables and return them read back."""
    spark = next(iter(model.values())).sparkSession
    for name, df in model.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return load(spark, folder)


def load(spark: SparkSession, folder: str) -> dict:
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("gains", "entries", "fallback")}


class NoteCoder:
    """The model as arrays, for use inside tasks."""

    def __init__(self, gains: pa.Table, entries: list, fallback: str | None):
        self.fallback = fallback
        names = defaultdict(lambda: defaultdict(set))
        for row in entries:
            names[row.category][row.cie10_code].update(row.words or [])
        self.names = {category: list(codes.items()) for category, codes in names.items()}
        # Coders may use categories that the catalog lacks; no code could be given for them.
        gains = gains.filter(pc.is_in(gains.column("category"), pa.array(self.names, pa.string())))
        self.categories, category = np.unique(np.array(gains.column("category").to_pylist(), dtype=str), return_inverse=True)
        slot = gains.column("slot").to_numpy()
        order = np.argsort(slot, kind="stable")
        self.category, self.gain = category[order], gains.column("gain").to_numpy()[order]
        self.starts = np.searchsorted(slot[order], np.arange(SLOTS + 1))
        self.idf = np.zeros(SLOTS)
        self.idf[slot] = gains.column("idf").to_numpy()

    def code(self, note: set[str], features: np.ndarray) -> tuple[str | None, float]:
        """The code for a note with these words and features, and its score."""
        features = features[self.idf[features] > 0]
        first, sizes = self.starts[features], self.starts[features + 1] - self.starts[features]
        if not sizes.sum():
            return self.fallback, 0.0
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        idf = self.idf[features]
        scores = np.bincount(self.category[at], self.gain[at] * np.repeat(idf, sizes), len(self.categories))
        # The last category wins a tie.
        best = len(scores) - 1 - int(scores[::-1].argmax())
        _, code = max(((len(words & note), len(words & note) - len(words), -len(code), code), code)
                      for code, words in self.names[str(self.categories[best])])
        return code, min(float(scores[best] / np.sqrt((idf * idf).sum())), 1.0)


def predict(model: dict, notes: DataFrame) -> DataFrame:
    """(consulta_id, predicted_code, score) for notes (consulta_id, closure_json)."""
    fallback = model["fallback"].first()
    coder = NoteCoder(model["gains"].toArrow(), model["entries"].collect(), fallback.cie10_code if fallback else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [coder.code(set(note or []), np.array(features or [], np.int64))
                     for note, features in zip(batch.column("words").to_pylist(), batch.column("slots").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("consulta_id"), pa.array([code for code, _ in found], pa.string()),
                 pa.array([value for _, value in found], pa.float64())], ["consulta_id", "predicted_code", "score"])

    return notes.select("consulta_id", words("closure_json").alias("words"), slots("closure_json").alias("slots")).mapInArrow(
        score, "consulta_id bigint, predicted_code string, score double")


def train_note_coder(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on coded visits with consulta_id % 5 != 0, store the model, and predict the
    held-out fifth (never seen in training): one row per test visit with the true code. A
    test visit without note text gets the fallback code with score 0."""
    folder = model_dir or run_folder(spark, "note-coder")
    coded = _coded_notes(spark, source_dir)
    held_out = F.col("consulta_id") % HOLD_OUT_MODULUS == 0
    train = coded.where(~held_out & F.col("closure_json").isNotNull())
    model = save(fit(train, _catalog(spark, source_dir)), folder)
    test = coded.where(held_out)
    return predict(model, test.select("consulta_id", "closure_json")).join(
        test.select("consulta_id", "true_code"), "consulta_id")


def predict_note_codes(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Code every distinct visit with a note and no human code, with a stored model
    (trained first when no model folder is given)."""
    if model_dir is None:
        model_dir = run_folder(spark, "note-coder")
        train_note_coder(spark, source_dir, model_dir).count()
    model = load(spark, model_dir)
    visits = distinct_visits(silver_frame(spark, source_dir, "consultations")).where(F.col("closure_json").isNotNull())
    uncoded = visits.join(read_raw(spark, source_dir, "coded_notes").select("consulta_id"), "consulta_id", "left_anti")
    return predict(model, uncoded.select("consulta_id", "closure_json"))
