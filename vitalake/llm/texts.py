"""Helpers shared by the document operators: reading, and texts as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHUNK_BYTES = 2 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and the n + 1 offsets of their limits (null: empty)."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[limits[0]:limits[-1]], limits - limits[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a piece's texts hold at most ``limit`` bytes, or are one row.

    Memory then follows the longest text, not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flat_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class PrefixHash:
    """Polynomial hashes, modulo 2**64, of any slice of a sequence in constant time.

    The prefix sums hold value[i] * base**i, so the hash of a slice is a difference of two
    sums, scaled back by the power of its start. Whatever the base, some patterns of a thousand
    values and more collide; ``slice_hashes`` suits slices of that size.
    """

    def __init__(self, values: np.ndarray, base: int = 0x5851F42D4C957F2D):
        n = len(values)
        powers = np.full(n, base, np.uint64)
        inverse = np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
        if n:
            powers[0] = 1
        inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(np.asarray(values, np.uint64) * np.cumprod(powers), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


def slice_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """XXH3 hashes of slices of any length."""
    import xxhash

    body = memoryview(np.ascontiguousarray(values)).cast("B")
    size = values.itemsize
    return np.array([xxhash.xxh3_64_intdigest(body[a:b]) for a, b in zip((start * size).tolist(), (stop * size).tolist())],
                    np.uint64)
