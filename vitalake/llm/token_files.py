"""Token-id files for training: concatenated ids with Elias-Fano coded document limits.

A data set is a folder of files in ascending order of document id. A file is a sequence of
blocks; a block holds a header, the ends of its documents and their ids (both Elias-Fano
coded), and the token ids of all its documents end to end, two or four bytes each::

    "EFTB" | id width | shard | ids before in shard | first doc_id | null doc_ids | id count
    ends of documents | doc_id - first doc_id | ids | newline

Files are written by Spark's own writer, so they may lie in any storage that Spark reaches.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.llm.byte_pair import PieceCache, binary_rows, chunks_of_ids, encode_texts
from vitalake.llm.elias_fano import EliasFano
from vitalake.llm.texts import chunks, read_table
from vitalake.sources.warehouse import run_folder

HEADER = "<4sIQQqQQ"
MAGIC = b"EFTB"


def pack_block(doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray, width: int, shard: int, before: int) -> bytes:
    """One block; ``doc_ids`` ascend, nulls first; ``ends`` are the limits of the documents' ids."""
    nulls = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[nulls:], np.int64)
    first = int(known[0]) if len(known) else 0
    return b"".join([
        struct.pack(HEADER, MAGIC, width, shard, before, first, nulls, len(ids)), EliasFano.of(ends).to_bytes(),
        EliasFano.of(known.view(np.uint64) - np.int64(first).view(np.uint64)).to_bytes(),
        ids.astype(f"<u{width}").tobytes()])


def byte_characters() -> str:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 and up.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return "".join(chr(b if b in printable else next(others)) for b in range(0x100))


def read_blocks(content: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """(shard, ids before in shard, document ids, their ends, token ids) of a file's blocks."""
    at = 0
    while at < len(content):
        magic, width, shard, before, first, nulls, count = struct.unpack_from(HEADER, content, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        ends, at = EliasFano.read(content, at + struct.calcsize(HEADER))
        known, at = EliasFano.read(content, at)
        ids = np.frombuffer(content, f"<u{width}", count, at)
        at += count * width + 1
        doc_ids = (known.select(np.arange(known.n)) + np.int64(first).view(np.uint64)).view(np.int64).tolist()
        yield shard, before, [None] * nulls + doc_ids, ends.select(np.arange(ends.n)).astype(np.int64), ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every document, append ``end_id``, and write the folder ``path``.

    ``tokenizer_path`` names a byte-level BPE tokenizer file on every executor; strings of special
    tokens in a text are ordinary text. A null text becomes the end id alone. Rows with a null
    doc_id come first, repeated ids stay next to each other, and an empty table gives no blocks.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        merge, characters = tokenizer.model.tokenize, byte_characters()
        width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        cache = PieceCache(
            lambda piece: [token.id for token in merge(piece.decode("latin-1").translate(characters))], limit=400_000)
        shard, before = TaskContext.get().partitionId(), 0
        for batch in chunks(batches):
            ids, ends = encode_texts([text or "" for text in batch.column("text").to_pylist()], cache)
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            block = pack_block(batch.column("doc_id").to_pylist(), ids, ends, width, shard, before)
            before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # The text writer puts out a string's bytes as they are, and a newline behind each row.
    ordered.mapInArrow(encode, "block binary").select(F.col("block").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document's token ids (32-bit little-endian) and the count of ids before it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks_of_ids(batches, 1):
            for shard, before, doc_ids, ends, ids in read_blocks(batch.column("content")[0].as_py()):
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([shard] * len(ends), pa.int64()),
                     pa.array(starts + before, pa.int64()), binary_rows(ids, ends)],
                    ["doc_id", "shard", "inside", "ids"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks_of_ids(batches, 1):
            counts: dict[int, int] = {}
            for shard, before, _, _, ids in read_blocks(batch.column("content")[0].as_py()):
                counts[shard] = before + len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["shard", "n"])

    files = spark.read.format("binaryFile").load(path).select("content")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.mapInArrow(measure, "shard bigint, n bigint").select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    rows = files.mapInArrow(read, "doc_id bigint, shard bigint, inside bigint, ids binary")
    # One short row per written file; without the hint, the ids themselves would be shuffled.
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("inside") + F.col("base")).alias("start"), "ids")


def stored_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """Write all documents as token files and describe each document from the files read back.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds ``byte_bpe_50k.json``.
    """
    path = run_folder(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
