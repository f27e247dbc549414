"""Removal of word sequences that occur more than once anywhere in the corpus.

Windows are found by level-wise doubling: only windows that repeat at one length are extended to
twice that length, until the full window length is reached or no candidate is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.passages import CHUNK, Measure, covered_units, double_windows, keyed, repeated_ranges, with_ranges
from vitalake.llm.texts import PrefixHash, chunks, flat_bytes, read_table, slice_hashes


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (a run without ASCII white space), and the limits of the texts."""
    data, limits = flat_bytes(texts)
    inside = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    first, after = inside.copy(), inside.copy()
    cut = limits[1:-1][limits[1:-1] < len(data)]
    same_text = np.ones(len(data), bool)
    same_text[cut] = False
    first[1:] &= ~(inside[:-1] & same_text[1:])
    after[:-1] &= ~(inside[1:] & same_text[1:])
    starts, stops = np.flatnonzero(first), np.flatnonzero(after) + 1
    hashes = PrefixHash(data.astype(np.uint64) + np.uint64(1)).of(starts, stops)
    long = np.flatnonzero(stops - starts > 64)
    hashes[long] = slice_hashes(data, starts[long], stops[long])
    return hashes ^ (stops - starts).astype(np.uint64), np.searchsorted(starts, limits)


def without_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every document; ``text`` is the words that stay, one blank apart.

    A word goes when any run of ``window`` words that covers it also starts anywhere else, in the
    same text or another. Runs are judged on the input. Null and empty texts have no words.
    """
    measure = Measure(word_units, window, -(-window // 4))
    docs = keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            texts, totals, removed = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = (text or "").encode().split()
                totals.append(len(words))
                if ranges:
                    gone = covered_units(len(words), ranges, window).tolist()
                    words = [w for w, out in zip(words, gone) if not out]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return with_ranges(docs, repeated_ranges(docs, measure, double_windows)).mapInArrow(
        cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's word counts and a digest of the words outside repeated runs of 35."""
    return without_repeated_words(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
