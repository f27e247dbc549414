"""Removal of byte strings that occur more than once, by a sharded suffix sort.

Where repeated passages begin or end, the suffixes that start there are sorted. Two suffixes are
compared through their common extension, which a binary search over polynomial prefix hashes
finds in logarithmic time; a merge sort over all groups at once uses these comparisons. Equal
neighbours are verified byte by byte. Suffixes are dealt to tasks by the anchor they share; an
anchor with very many different surroundings is left to the counts of its windows' hashes, which
Spark combines before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.passages import (
    CHUNK, RANGE, ROW, Measure, covered_units, double_windows, keyed, read_spans, repeated_ranges, with_ranges,
)
from vitalake.llm.texts import PrefixHash, chunks, flat_bytes, mixed, read_table

SPANS_PER_ANCHOR = 1000
SPANS_PER_TASK = 4000


def byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, limits = flat_bytes(texts)
    return mixed(np.arange(1, 257, dtype=np.uint64))[data], limits


class SuffixOrder:
    """Order of positions in a byte string by the ``length`` bytes that follow them."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.hashes = PrefixHash(mixed(np.arange(1, 257, dtype=np.uint64))[data])
        padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
        self.head = np.zeros(len(data), np.uint64)
        for i in range(8):
            self.head |= padded[i:i + len(data)] << np.uint64(8 * (7 - i))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension, ``length`` at most."""
        found = np.zeros(len(a), np.int64)
        step = 1 << self.length.bit_length() - 1
        while step:
            grown = found + step
            fits = np.flatnonzero(grown <= self.length)
            x, y, n = a[fits] + found[fits], b[fits] + found[fits], step
            same = self.hashes.of(x, x + n) == self.hashes.of(y, y + n)
            found[fits[same]] += step
            step //= 2
        return found

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the string at ``a`` is smaller than, equal to or larger than that at ``b``."""
        result = np.where(self.head[a] < self.head[b], -1, 1)
        tied = np.flatnonzero(self.head[a] == self.head[b])
        x, y = a[tied], b[tied]
        n = self.common(x, y)
        inner = np.minimum(n, self.length - 1)
        result[tied] = np.where(n >= self.length, 0, np.where(self.data[x + inner] < self.data[y + inner], -1, 1))
        return result

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Merge sort inside each group; ``group`` ascends. All runs of a length merge at once."""
        begin = np.searchsorted(group, group, side="left")
        end = np.searchsorted(group, group, side="right")
        inside = np.arange(len(group)) - begin
        run = 1
        while len(group) and run < (end - begin).max():
            own = inside // run
            low = np.minimum(begin + (own ^ 1) * run, end)
            high = np.minimum(low + run, end)
            other = low.copy()
            # Elements of the left run go before their equals in the right run.
            limit = np.where(own % 2 == 0, 0, 1)
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                before = self.compare(suffixes[middle], suffixes[active]) < limit[active]
                low[active[before]] = middle[before] + 1
                high[active[~before]] = middle[~before]
            place = begin + own // 2 * 2 * run + inside % run + (low - other)
            merged = np.empty_like(suffixes)
            merged[place] = suffixes
            suffixes = merged
            run *= 2
        return suffixes

    def repeated(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Positions whose string equals that of another position in their group."""
        order = self.sort(suffixes, group)
        a, b = order[:-1], order[1:]
        near = np.flatnonzero((group[:-1] == group[1:]) & (self.head[a] == self.head[b]))
        near = near[self.common(a[near], b[near]) >= self.length]
        strings = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        for some in np.array_split(near, len(near) // 10_000 + 1):
            if not (strings[a[some]] == strings[b[some]]).all():
                return self.repeated_exactly(suffixes, group)
        return np.union1d(a[near], b[near])

    def repeated_exactly(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The same, for data in which the hashes of different strings collide."""
        again = []
        for some in np.split(suffixes, np.flatnonzero(np.diff(group)) + 1):
            places = defaultdict(list)
            for at in some.tolist():
                places[self.data[at:at + self.length].tobytes()].append(at)
            again += [at for equal in places.values() if len(equal) > 1 for at in equal]
        return np.array(sorted(again), np.int64)


def sort_suffixes(docs: DataFrame, spans: DataFrame, measure: Measure) -> DataFrame:
    """Repeated windows of open spans, by sorting the suffixes of each anchor's spans."""
    def describe(values: np.ndarray, base: np.ndarray, spans: pa.Table) -> Iterator[pa.RecordBatch]:
        # Hashed bytes stand for the bytes one to one.
        order = np.argsort(table := mixed(np.arange(1, 257, dtype=np.uint64)))
        data = order[np.searchsorted(table[order], values)].astype(np.uint8).tobytes()
        low, high = (spans.column(c).to_numpy() for c in ("low", "high"))
        bodies = [data[a:b] for a, b in zip((base + low).tolist(), (base + high + measure.window).tolist())]
        columns = ["gram", "weight", *ROW, "low"]
        yield pa.RecordBatch.from_arrays(
            [*(spans.column(c).combine_chunks() for c in columns), pa.array(bodies, pa.binary())], [*columns, "body"])

    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        data, limits = flat_bytes(table.column("body").combine_chunks())
        gram, weight, low = (table.column(c).to_numpy() for c in ("gram", "weight", "low"))
        windows = np.diff(limits) - measure.window + 1
        span = np.repeat(np.arange(len(windows)), windows)
        start = np.arange(len(span)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = limits[span] + start
        again = np.searchsorted(place, SuffixOrder(data, measure.window).repeated(place, gram[span]))
        again = again[weight[span[again]] == 1]
        at = pa.array((low[span[again]] + start[again]).astype(np.int32))
        row = pa.array(span[again])
        return pa.table({**{c: table.column(c).take(row) for c in ROW}, "low": at, "high": at})

    common = spans.where(F.col("spans") > SPANS_PER_ANCHOR)
    rest = spans.where(F.col("spans") <= SPANS_PER_ANCHOR)
    tasks = 1 + rest.count() // SPANS_PER_TASK
    bodies = read_spans(docs, rest, measure, (
        "gram bigint, weight bigint, doc_id bigint, text_hash bigint, low int, body binary"), describe)
    sorted_ranges = bodies.groupBy(F.pmod("gram", F.lit(tasks)).alias("task")).applyInArrow(judge, RANGE)
    return sorted_ranges.unionByName(double_windows(docs, common, measure))


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, body, n_bytes, n_removed, n_spans) for every document; ``body`` is the bytes that stay.

    A byte of the UTF-8 text goes when any string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another. Strings are judged on the input. ``n_spans``
    counts the removed runs. Null texts are empty.
    """
    measure = Measure(byte_units, length, length // 2)
    docs = keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            data, limits = flat_bytes(batch.column("text"))
            bodies, removed, runs = [], [], []
            for a, b, ranges in zip(limits.tolist(), limits[1:].tolist(), batch.column("ranges").to_pylist()):
                gone = covered_units(b - a, ranges, length)
                bodies.append(data[a:b][~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bodies, pa.binary()), pa.array(np.diff(limits)),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "body", "n_bytes", "n_removed", "n_spans"])

    return with_ranges(docs, repeated_ranges(docs, measure, sort_suffixes)).mapInArrow(
        cut, "doc_id bigint, body binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def suffix_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's byte counts and a digest of the bytes outside repeated strings of 400."""
    return without_repeated_bytes(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("body", 256).alias("kept_sha256"))
