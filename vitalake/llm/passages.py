"""Passages that occur more than once in a corpus, found without comparing all positions.

A text is a sequence of units (words or bytes). Every window of ``window`` units has an anchor: the
smallest hash among its grams of ``gram`` units. Equal windows have equal anchors, so only anchors
travel, one for many windows, and only anchors seen twice matter. All windows of one anchor form
a span. Spans seen twice are repeated as a whole. What is left are spans where a repeated passage
begins or ends; their windows are judged one by one by the caller's method.

Rows are told apart by doc_id and a hash of the text; rows equal in both are copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.texts import PrefixHash, chunks, slice_hashes
from vitalake.sources.warehouse import stored

CHUNK = 2 << 20
ROW = ["doc_id", "text_hash"]
RANGE = "doc_id bigint, text_hash bigint, low int, high int"


@dataclass(frozen=True)
class Measure:
    """What counts as a passage: a text's units as hashes with their limits per text, and two lengths."""

    units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size, n = 1, len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def anchored_spans(values: np.ndarray, limits: np.ndarray, measure: Measure) -> tuple[PrefixHash, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hashes, and per anchor: its text, its position, and the first and last window start."""
    hashes = PrefixHash(values)
    none = np.zeros(0, np.int64)
    sizes = np.diff(limits)
    windows = np.maximum(sizes - measure.window + 1, 0)
    if not windows.sum():
        return hashes, none, none, none, none
    at = np.arange(len(values) - measure.gram + 1)
    # The hash's upper half decides; equal hashes in a window are told apart by position.
    grams = hashes.of(at, at + measure.gram) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    text = np.repeat(np.arange(len(sizes)), windows)
    start = limits[text] + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor = (sliding_minimum(grams, measure.window - measure.gram + 1)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    return hashes, text[first], anchor[first], start[first], start[last]


def shared_spans(docs: DataFrame, measure: Measure) -> DataFrame:
    """(gram, span, doc_id, text_hash, low, high, anchor): spans whose anchor occurs more than once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            values, limits = measure.units(batch.column("text"))
            hashes, text, anchor, low, high = anchored_spans(values, limits, measure)
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.of(anchor, anchor + measure.gram).view(np.int64)),
                pa.array(slice_hashes(values, low, high + measure.window).view(np.int64)),
                batch.column("doc_id").take(row), batch.column("text_hash").take(row),
                pa.array((low - limits[text]).astype(np.int32)), pa.array((high - limits[text]).astype(np.int32)),
                pa.array((anchor - limits[text]).astype(np.int32)),
            ], ["gram", "span", *ROW, "low", "high", "anchor"])

    spans = stored(docs.mapInArrow(read, f"gram bigint, span bigint, {RANGE}, anchor int"), "anchors")
    # Stored first: a join of two stored tables is split where one anchor has very many spans.
    often = stored(spans.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-anchors")
    return stored(spans.join(often, "gram"), "shared-anchors")


def read_spans(docs: DataFrame, spans: DataFrame, measure: Measure, schema: str,
               describe: Callable[[PrefixHash, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Visit the texts of distinct spans: ``describe`` gets each batch's hashes, limits and wanted spans."""
    wanted = spans.groupBy(*[F.col(c).alias(f"wanted_{c}") for c in ROW]).agg(
        F.collect_list(F.struct("gram", "weight", "low", "high", "anchor")).alias("wanted"))
    same = F.col("doc_id").eqNullSafe(F.col("wanted_doc_id")) & (F.col("text_hash") == F.col("wanted_text_hash"))
    # Rows equal in id and text count as one here; their spans were counted before.
    rows = docs.join(wanted, same).select("text", *ROW, "wanted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            values, limits = measure.units(batch.column("text"))
            wanted = batch.column("wanted")
            row = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            spans = pa.table({**{name: wanted.flatten().field(name) for name in ("gram", "weight", "low", "high", "anchor")},
                              **{name: batch.column(name).take(pa.array(row)) for name in ROW}})
            yield from describe(values, limits[row], spans)

    return rows.mapInArrow(read, schema)


def double_windows(docs: DataFrame, spans: DataFrame, measure: Measure) -> DataFrame:
    """Repeated windows of open spans, by level-wise doubling.

    Anchors are windows that repeat at the length of a gram. Each candidate is extended to twice
    that length inside its window, and those that repeat there are extended again, until the
    full window is reached or no candidate survives.
    """
    lengths = []
    size = 2 * measure.gram
    while size < measure.window:
        lengths.append(size)
        size *= 2
    lengths.append(measure.window)
    levels = [f"level_{i}" for i in range(len(lengths))]

    def describe(values: np.ndarray, base: np.ndarray, spans: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHash(values)
        low, high, anchor = (spans.column(c).to_numpy() for c in ("low", "high", "anchor"))
        count = high - low + 1
        span = np.repeat(np.arange(len(low)), count)
        start = low[span] + np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
        at = base[span] + start
        extended = []
        for length in lengths:
            begin = np.minimum(base[span] + anchor[span], at + measure.window - length)
            extended.append(pa.array(hashes.of(begin, begin + length).view(np.int64)))
        row = pa.array(span)
        yield pa.RecordBatch.from_arrays(
            [*extended, *(spans.column(c).combine_chunks().take(row) for c in ("gram", "weight", *ROW)),
             pa.array(start.astype(np.int32))], [*levels, "gram", "weight", *ROW, "low"])

    schema = ", ".join(f"{c} bigint" for c in [*levels, "gram", "weight", *ROW]) + ", low int"
    windows = stored(read_spans(docs, spans, measure, schema, describe), "candidate-windows")
    for level in levels:
        key = ["gram", level]
        again = windows.groupBy(*key).agg(F.sum("weight").alias("n")).where("n > 1").select(*key)
        windows = windows.join(again, key)
    return windows.where("weight = 1").select(*ROW, "low", F.col("low").alias("high"))


def repeated_ranges(docs: DataFrame, measure: Measure,
                    judge: Callable[[DataFrame, DataFrame, Measure], DataFrame]) -> DataFrame:
    """(doc_id, text_hash, ranges): starts of all repeated windows per text, as (low, high) ranges.

    ``judge(docs, spans, measure)`` returns the repeated windows among spans of weight 1; spans of
    weight 2 stand for those seen at least twice.
    """
    shared = shared_spans(docs, measure)
    span = ["gram", "span"]
    place = F.struct(*ROW, "low", "high", "anchor")
    distinct = stored(shared.groupBy(*span).agg(
        F.least(F.count("*"), F.lit(2)).cast("bigint").alias("weight"), F.min(place).alias("at")), "distinct-spans")
    whole = shared.join(distinct.where("weight = 2").select(*span), span).select(*ROW, "low", "high")
    still_open = distinct.groupBy("gram").agg(F.min("weight").alias("least"), F.count("*").alias("spans")).where(
        "least = 1 and spans > 1")
    spans = distinct.join(still_open, "gram").select("gram", "weight", "spans", "at.*")
    found = whole.unionByName(judge(docs, spans, measure))
    return found.groupBy(*[F.col(c).alias(f"cut_{c}") for c in ROW]).agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"))


def covered_units(size: int, ranges: Sequence[dict] | None, window: int) -> np.ndarray:
    """Which units of a text lie inside a repeated window."""
    change = np.zeros(size + 1, np.int64)
    if ranges:
        np.add.at(change, [r["low"] for r in ranges], 1)
        np.add.at(change, [r["high"] + window for r in ranges], -1)
    return np.cumsum(change[:-1]) > 0


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every document with its ranges, or null."""
    same = F.col("doc_id").eqNullSafe(F.col("cut_doc_id")) & (F.col("text_hash") == F.col("cut_text_hash"))
    return docs.join(ranges, same, "left").select("doc_id", "text", "ranges")
