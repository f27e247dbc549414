"""A shortlist of catalog codes for each visit note, sent to the model instead of one fixed excerpt.

A code fits a note by the words that its catalog name shares with the note: the product of their
TF-IDF vectors, so that one rare word outweighs several common ones that often come together. Between equal codes the one with the shorter name comes first, then the
smaller code. Words are compared without case and accents.

Every note is scored by itself, against an inverted index of the catalog inside the task. The
catalog is taken in blocks of ``BLOCK`` codes, so the index stays small however long the catalog is.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.keys import sequence_key
from vitalake.plans.coder import words
from vitalake.plans.inference import CONTEXT_SIZE, prompts_frame
from vitalake.plans.silver import silver_frame
from vitalake.plans.visits import distinct_visits
from vitalake.sources.warehouse import run_folder, stored

# Executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 50_000
FIT = "struct<miss:double,size:int,code:string,lines:string>"


def weighed_codes(catalog: DataFrame) -> DataFrame:
    """(place, cie10_code, lines, words, weights): one numbered row per code, with all its names."""
    entries = catalog.where("cie10_code is not null").select("cie10_code", "diagnosis_name").distinct()
    line = F.concat(F.lit("- "), "cie10_code", F.lit(": "), F.coalesce("diagnosis_name", F.lit("")))
    codes = entries.groupBy("cie10_code").agg(
        F.array_join(F.sort_array(F.collect_list(line)), "\n").alias("lines"),
        F.array_join(F.collect_list("diagnosis_name"), " ").alias("names")).select("cie10_code", "lines", words("names").alias("words"))
    codes = stored(sequence_key(codes, [F.col("cie10_code").asc()], "place"), "catalog-codes")
    spread = codes.select("place", F.explode("words").alias("word"))
    rarity = spread.groupBy("word").agg(F.pow(F.log(F.lit(codes.count() + 1) / F.count(F.lit(1))), 2).alias("weight"))
    weights = spread.join(rarity, "word").groupBy("place").agg(F.collect_list(F.struct("word", "weight")).alias("weights"))
    return codes.join(weights, "place", "left").select("place", "cie10_code", "lines", "weights")


class CodeIndex:
    """A block of the catalog as an inverted index from words to codes.

    Words of very many codes weigh little, and few sets of them occur. What such a set adds to every
    code is kept, with the ``k`` codes it fits best: besides these, only codes that share a rarer
    word with a note can be among the note's best.
    """

    WIDE, KEPT = 8, 64

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda r: (len(r.weights or []), r.cie10_code))
        self.sizes = pa.array([len(r.weights or []) for r in rows], pa.int32())
        self.codes = pa.array([r.cie10_code for r in rows], pa.string())
        self.lines = pa.array([r.lines for r in rows], pa.string())
        holders, self.weights = defaultdict(list), {}
        for at, row in enumerate(rows):
            for word, weight in row.weights or []:
                holders[word].append(at)
                self.weights[word] = weight
        self.holders = {word: np.array(found) for word, found in holders.items()}
        self.wide = {word for word, found in holders.items() if len(found) * self.WIDE > len(rows)}
        self.known = {}

    def start(self, wide: tuple[str, ...], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Every code's score by these common words, and the places of the ``k`` best."""
        if (wide, k) not in self.known:
            if len(self.known) == self.KEPT:
                self.known.clear()
            score = np.zeros(len(self.codes))
            for word in wide:
                score[self.holders[word]] += self.weights[word]
            self.known[wide, k] = score, np.sort(self.first(np.arange(len(score)), score, k)[0])
        return self.known[wide, k]

    @staticmethod
    def first(places: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these ascending places, best first, and their scores."""
        score = np.round(score, 9)
        if k < len(score):
            likely = np.flatnonzero(score >= np.partition(score, -k)[-k])
            places, score = places[likely], score[likely]
        # Codes lie in the order that decides ties, and the sort keeps it.
        order = np.argsort(-score, kind="stable")[:k]
        return places[order], score[order]

    def best(self, note: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the ``k`` codes that fit a note's words best, best first, and their scores."""
        found = sorted(word for word in set(note) if word in self.holders)
        score, places = self.start(tuple(word for word in found if word in self.wide), k)
        rare = [word for word in found if word not in self.wide]
        if rare:
            score, likely = score.copy(), np.zeros(len(score), bool)
            likely[places] = True
            for word in rare:
                score[self.holders[word]] += self.weights[word]
                likely[self.holders[word]] = True
            places = np.flatnonzero(likely)
        return self.first(places, score[places], k)

    def fits(self, notes: list[list[str]], k: int) -> pa.Array:
        """Each note's best codes with their scores, sizes and lines."""
        found = [self.best(note or [], k) for note in notes]
        places = pa.array(np.concatenate([places for places, _ in found]))
        miss = pa.array(-np.concatenate([score for _, score in found]))
        limits = np.cumsum([0, *[len(places) for places, _ in found]]).astype(np.int32)
        fields = [miss, *[column.take(places) for column in (self.sizes, self.codes, self.lines)]]
        return pa.ListArray.from_arrays(pa.array(limits), pa.StructArray.from_arrays(fields, ["miss", "size", "code", "lines"]))


def fitting_codes(notes: DataFrame, index: CodeIndex, k: int) -> DataFrame:
    """The notes with their best codes of one block in a column ``fits`` instead of their words."""
    kept = [c for c in notes.columns if c != "words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], index.fits(part.column("words").to_pylist(), k)], [*kept, "fits"])

    return notes.mapInArrow(score, notes.select(*kept).withColumn("fits", F.lit(None).cast(f"array<{FIT}>")).schema)


def shortlists(visits: DataFrame, catalog: DataFrame, k: int = CONTEXT_SIZE, block: int = BLOCK) -> DataFrame:
    """The visits that have a note, with their ``k`` best codes, best first, in ``cie10_codes`` and ``context``."""
    codes = stored(weighed_codes(catalog), "weighed-codes")
    notes = visits.where("closure_json is not null").withColumn("words", words("closure_json"))
    starts = range(1, max(codes.count(), 1) + 1, block)
    parts = [fitting_codes(notes, CodeIndex(codes.where(F.col("place").between(i, i + block - 1)).collect()), k) for i in starts]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        rest = [F.first(c).alias(c) for c in visits.columns if c != "consulta_id"]
        found = found.groupBy("consulta_id").agg(*rest, F.slice(F.sort_array(F.flatten(F.collect_list("fits"))), 1, k).alias("fits"))
    return found.select(*visits.columns, F.col("fits.code").alias("cie10_codes"), F.array_join("fits.lines", "\n").alias("context"))


def note_code_shortlist(spark: SparkSession, source_dir: str, k: int = CONTEXT_SIZE, prompts_folder: str | None = None) -> DataFrame:
    """Write one prompt per visit note with the note's own codes as context; return the codes."""
    visits = distinct_visits(silver_frame(spark, source_dir, "consultations")).where("closure_json is not null")
    visits = stored(visits.select("consulta_id", "specialty", "closure_json"), "noted-visits")
    found = stored(shortlists(visits, silver_frame(spark, source_dir, "diagnoses"), k), "note-codes")
    prompts = prompts_frame(found, F.col("context"))
    prompts.write.mode("errorifexists").option("compression", "zstd").parquet(prompts_folder or run_folder(spark, "prompts"))
    return found.select("consulta_id", "cie10_codes")
