"""Vectors compressed to one byte per part, with codebooks fitted in whole numbers.

Vectors are scaled to integers and cut into equal parts; each part is replaced by the index of the
nearest entry in the codebook of its position. All distances are integers, so every cluster and
every rerun finds the same codes.

The nearest entry is found by pivots: the distance of every part to a few fixed pivots is measured
once and stored. In each round only the distances from pivots to entries are new. By the triangle
inequality, the difference of the two bounds the distance from part to entry from below; entries
are tried in the order of that bound until no other can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import read_table
from vitalake.sources.warehouse import stored

PIVOTS = 8
BLOCK = 1024
#: Larger components would make squared distances inexact.
LIMIT = 1 << 20
CODES = "vec_id bigint, label string, code binary, error bigint"


def whole_numbers(vectors: pa.Array, scale: int, parts: int) -> np.ndarray:
    """The scaled vectors as (row, part, component), rounded down."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= LIMIT:
        raise ValueError(f"a vector component reaches {LIMIT} after scaling")
    return values.astype(np.int64).reshape(len(vectors), parts, -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    gaps = a[:, None, :] - b[None, :, :]
    return np.sqrt((gaps * gaps).sum(axis=2))


def spread_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries that lie far from each other: each next one is the farthest from those taken."""
    between = distances(entries, entries)
    taken = [0]
    while len(taken) < min(PIVOTS, len(entries)):
        taken.append(int(between[taken].min(axis=0).argmax()))
    return entries[taken]


def nearest(cells: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every row (ties: the lowest), and the squared distance."""
    bound = np.zeros((len(cells), len(entries)), np.float32)
    for a, b in zip(to_pivots.T, from_pivots.T):
        np.maximum(bound, np.abs(a[:, None] - b[None, :]), out=bound)
    order = np.argsort(bound, axis=1)
    # What rounding can add to a difference of two distances.
    slack = 1e-6 * max(to_pivots.max(), from_pivots.max(), 1)
    best = np.full(len(cells), np.iinfo(np.int64).max)
    active, done, size = np.arange(len(cells)), 0, 8
    while len(active):
        tried = order[active, done:done + size]
        gaps = entries[tried]
        gaps -= cells[active, None, :]
        ranked = np.einsum("ijk,ijk->ij", gaps, gaps) * len(entries) + tried
        best[active] = np.minimum(best[active], ranked.min(axis=1))
        done, size = done + size, 2 * size
        if done >= len(entries):
            break
        reach = np.sqrt(best[active] // len(entries)) + slack
        active = active[bound[active, order[active, done]] <= reach]
    return best % len(entries), best // len(entries)


def assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For blocks of a measured batch and each part: cells, indexes, squared distances and first row."""
    parts, _, width = codebooks.shape
    from_pivots = [distances(book, pivot).astype(np.float32) for book, pivot in zip(codebooks, pivots)]
    for start in range(0, batch.num_rows, BLOCK):
        some = batch.slice(start, BLOCK)
        cells = np.frombuffer(b"".join(some.column("cells").to_pylist()), "<i4").reshape(-1, parts, width).astype(np.int64)
        far = np.frombuffer(b"".join(some.column("far").to_pylist()), "<f4").reshape(len(cells), parts, -1)
        for part in range(parts):
            index, error = nearest(cells[:, part], far[:, part], codebooks[part], from_pivots[part])
            yield part, cells[:, part], index, error, start


def moved(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the mean, rounded down, of the parts nearest to it."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for part, cells, index, _, _ in assigned(batch, codebooks, pivots):
                sums[part, :, 0] += np.bincount(index, minlength=size)
                for i in range(width):
                    sums[part, :, i + 1] += np.bincount(index, cells[:, i], size).astype(np.int64)
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)], ["part", "entry", *columns])

    columns = ["n", *(f"sum_{i}" for i in range(width))]
    schema = ", ".join(f"{c} bigint" for c in ["part", "entry", *columns])
    # One row per entry of a codebook comes back, whatever the number of vectors.
    totals = measured.mapInArrow(add_up, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns])
    result = codebooks.copy()
    for part, entry, n, *sums in totals.collect():
        result[part, entry] = [total // n for total in sums]
    return result


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) per vector, and the codebooks as (part, entry, component).

    ``vectors`` has vec_id, embedding and label. Rows without a vector, or with null or non-finite
    components, are left out, as are vectors of another length than that of the smallest vec_id.
    The codebooks start as the ``entries`` vectors with the smallest vec_id; null ids come last, and
    equal ids are ordered by their vectors. ``code`` has one byte per part, ``error`` is the squared distance between
    a scaled vector and its code's entries. An empty table gives no codes and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte has 256 values")
    # NaN is greater than any number here.
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding").where(
        finite & (F.size("embedding") > 0))
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    head = kept.orderBy(*order).first()
    if head is None:
        return vectors.sparkSession.createDataFrame([], CODES), np.zeros((parts, 0, 0), np.int64)
    if len(head.embedding) % parts:
        raise ValueError(f"{len(head.embedding)} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == len(head.embedding))
    first = kept.orderBy(*order).limit(entries).select("embedding").toArrow().column(0).combine_chunks()
    codebooks = whole_numbers(first, scale, parts).swapaxes(0, 1).copy()
    pivots = np.stack([spread_pivots(book) for book in codebooks])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = whole_numbers(batch.column("embedding"), scale, parts)
            far = np.stack([distances(cells[:, i], pivots[i]) for i in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([row.tobytes() for row in cells.astype("<i4")], pa.binary()),
                 pa.array([row.tobytes() for row in far.astype("<f4")], pa.binary())], ["vec_id", "label", "cells", "far"])

    measured = stored(kept.mapInArrow(measure, "vec_id bigint, label string, cells binary, far binary"), "vector-parts")
    for _ in range(rounds):
        codebooks = moved(measured, codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, parts), np.uint8)
            errors = np.zeros(batch.num_rows, np.int64)
            for part, _, index, error, start in assigned(batch, codebooks, pivots):
                codes[start:start + len(index), part] = index
                errors[start:start + len(index)] += error
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(errors)], ["vec_id", "label", "code", "error"])

    return stored(measured.mapInArrow(encode, CODES), "vector-codes"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Codes with the error summed over all vectors of their label; vectors without one count together."""
    totals = stored(codes.groupBy(F.col("label").alias("total_of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("total_of"))).drop("total_of")


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes and errors of all usable embeddings, with a digest of the final codebooks."""
    codes, codebooks = compress(read_table(spark, source_dir, "embeddings"))
    return with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
