"""Removal of lines that many documents share, through a sharded minimal perfect hash.

Every distinct line is known by a 128-bit hash. A shard maps its lines to 0..n-1 without gaps or
collisions, and that number indexes three compact arrays: a fingerprint, the count of documents
and the document that keeps the line. Documents send only line hashes to the shards, never
lines. A shard that many documents ask, because it holds a very common line, is copied to as
many tasks as its questions need.

A line's key is the line without white space at both ends, A-Z lower-cased. Keys of at least
``min_chars`` characters found in at least ``min_docs`` documents lose their lines everywhere
but in the largest doc_id that holds them. Shorter lines always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import chunks, mixed, read_table
from vitalake.sources.warehouse import stored

LINES_PER_SHARD = 1 << 18
QUESTIONS_PER_TASK = 1 << 19
NO_ID = -(1 << 63)


def line_hashes(lines: list[bytes], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the lines whose keys are long enough, and the keys' 128-bit hashes as two columns."""
    import xxhash

    at, hashes = [], []
    for i, line in enumerate(lines):
        key = line.strip().lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            at.append(i)
            hashes.append(xxhash.xxh3_128_digest(key))
    return np.array(at, np.int64), np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)


class MinimalHash:
    """Numbers 0..n-1 for n distinct pairs of 64-bit hashes.

    Each level is a bit string; a key that meets no other key at its bit there is settled, the
    rest go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        a, b = keys.view(np.uint64).T
        return (mixed(a + np.uint64(level + 1) * b) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> MinimalHash:
        sizes, levels = [], []
        while len(keys):
            size = 64 + len(keys) * 3 // 2
            place = cls.place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.packbits(np.concatenate(levels or [np.zeros(0, bool)])))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1, or any number, for keys that were not given at first."""
        bits = np.unpackbits(self.bits)[:self.sizes.sum()]
        rank = np.cumsum(bits) - bits
        found = np.full(len(keys), -1, np.int64)
        start = 0
        for level, size in enumerate(self.sizes.tolist()):
            open_keys = np.flatnonzero(found < 0)
            place = start + self.place(keys[open_keys], level, size)
            settled = bits[place] == 1
            found[open_keys[settled]] = rank[place[settled]]
            start += size
        return found


def line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """(a, b, doc_id, text_hash): each document's distinct line keys."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            own = [np.unique(line_hashes((t or "").encode().split(b"\n"), min_chars)[1], axis=0)
                   for t in batch.column("text").to_pylist()]
            row = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
            keys = np.concatenate(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), batch.column("doc_id").take(row),
                 batch.column("text_hash").take(row)], ["a", "b", "doc_id", "text_hash"])

    return docs.mapInArrow(read, "a bigint, b bigint, doc_id bigint, text_hash bigint")


def build_shards(lines: DataFrame) -> DataFrame:
    """One row per shard of (shard, a, b, n, keeper): its minimal perfect hash and arrays."""
    def build(table: pa.Table) -> pa.Table:
        keys = np.column_stack([table.column(c).to_numpy() for c in ("a", "b")])
        index = MinimalHash.of(keys)
        order = np.argsort(index.number(keys))
        return pa.table({
            "shard": table.column("shard")[:1], "sizes": [index.sizes.astype("<i8").tobytes()],
            "bits": [index.bits.tobytes()], "fingerprints": [keys[order, 1].astype("<u4").tobytes()],
            "counts": [np.minimum(table.column("n").to_numpy()[order], 2**32 - 1).astype("<u4").tobytes()],
            "keepers": [table.column("keeper").to_numpy()[order].astype("<i8").tobytes()]})

    return lines.groupBy("shard").applyInArrow(build, (
        "shard bigint, sizes binary, bits binary, fingerprints binary, counts binary, keepers binary"))


def dealt(batch: pa.RecordBatch, tasks: np.ndarray) -> pa.Table:
    """The batch's distinct questions, each with its shard and one of the shard's tasks.

    Copies of a text go to different tasks by their ids. Those without an id ask the same
    questions, and one answer serves them all.
    """
    asked = pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([])
    doc_id = asked.column("doc_id").fill_null(NO_ID).to_numpy()
    shard = asked.column("a").to_numpy() % len(tasks)
    spread = mixed(mixed(doc_id.view(np.uint64)) ^ asked.column("text_hash").to_numpy().view(np.uint64))
    task = (spread % tasks[shard].astype(np.uint64)).astype(np.int64)
    return asked.select(batch.schema.names).append_column("shard", pa.array(shard)).append_column("task", pa.array(task))


def ask_shards(questions: DataFrame, shards: DataFrame, tasks: np.ndarray, min_docs: int) -> DataFrame:
    """(doc_id, text_hash, a): the lines that each document has to give up."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from dealt(batch, tasks).combine_chunks().to_batches()

    def answer(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("doc_id", "text_hash", "a")})
        sizes, fingerprints, counts, keepers = (
            np.frombuffer(index.column(c)[0].as_py(), kind)
            for c, kind in (("sizes", "<i8"), ("fingerprints", "<u4"), ("counts", "<u4"), ("keepers", "<i8")))
        keys = np.column_stack([asked.column(c).to_numpy() for c in ("a", "b")])
        number = MinimalHash(sizes, np.frombuffer(index.column("bits")[0].as_py(), np.uint8)).number(keys)
        own = asked.column("doc_id").fill_null(NO_ID).to_numpy()
        gone = ((number >= 0) & (fingerprints[number] == keys[:, 1].astype("<u4"))
                & (counts[number] >= min_docs) & (keepers[number] != own))
        return asked.select(["doc_id", "text_hash", "a"]).filter(pa.array(gone))

    sent = questions.mapInArrow(
        deal, "a bigint, b bigint, doc_id bigint, text_hash bigint, shard bigint, task bigint")
    copies = shards.join(shards.sparkSession.createDataFrame(
        list(enumerate(tasks.tolist())), "shard bigint, n bigint"), "shard").select(
        *shards.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("task"))
    return copies.groupBy("shard", "task").cogroup(sent.groupBy("shard", "task")).applyInArrow(
        answer, "doc_id bigint, text_hash bigint, a bigint")


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every document, ``text`` being the lines that stay.

    A null or empty text is one empty line. Rows count as documents of their own even where
    their ids repeat; a row without an id keeps a shared line only if no holder has an id.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    questions = line_rows(docs, min_chars)
    lines = stored(questions.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keeper")), "distinct-lines")
    n_shards = max(1, -(-lines.count() // LINES_PER_SHARD))
    lines = lines.withColumn("shard", F.pmod("a", F.lit(n_shards)))
    # One number per quarter of a million lines: how many tasks share the shard's questions.
    tasks = np.ones(n_shards, np.int64)
    for shard, n in lines.groupBy("shard").agg(F.sum("n")).collect():
        tasks[shard] = -(-n // QUESTIONS_PER_TASK)
    gone = ask_shards(questions, build_shards(lines), tasks, min_docs).groupBy(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).agg(F.collect_set("a").alias("gone"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, totals, dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
                lines = (text or "").encode().split(b"\n")
                totals.append(len(lines))
                if keys:
                    at, hashes = line_hashes(lines, min_chars)
                    out = set(at[np.isin(hashes[:, 0], keys)].tolist())
                    lines = [line for i, line in enumerate(lines) if i not in out]
                dropped.append(totals[-1] - len(lines))
                texts.append(b"\n".join(lines).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash"))
    return docs.join(gone, same, "left").select("doc_id", "text", "gone").mapInArrow(
        drop, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's line counts and a digest of the lines that stay."""
    return without_repeated_lines(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
