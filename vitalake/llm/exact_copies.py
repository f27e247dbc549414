"""Exact deduplication of documents by a stateful stream.

Documents arrive as digests of their normalised text. The stream keeps one entry per digest,
never expired, in a disk-backed state store: how many documents had it, the id of the one that
stays, and where that document's content lies (file and row). A digest seen before is only a
hit; each hit's full bytes are then compared with those of the document that stays, and texts
that merely share a digest are grouped by their bytes.

Texts are equal when they are identical after lower-casing A-Z. A null text counts as empty. Of
equal texts the row with the largest doc_id stays (a null id is the smallest; of rows with the
same id, the one stored last stays).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import chunks, read_table
from vitalake.sources.warehouse import run_folder, stored
from vitalake.streaming.common import changelog_writer, latest_from_changelog, run_to_end

#: State on disk. An executor holds many stores at once: none should preallocate files or large buffers,
#: and all of them share one bounded cache.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
LOCATOR = "file string, place bigint"


def sha256(body: bytes) -> bytes:
    return hashlib.sha256(body).digest()


def located(docs: DataFrame) -> DataFrame:
    """(record, file, place): each row as a struct, with the Parquet file and row that hold it.

    Rows that come from no Parquet table are stored in the shared scratch folder first.
    """
    def read(table: DataFrame) -> DataFrame:
        return table.select(F.struct(*table.columns).alias("record"), F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.row_index").alias("place"))

    try:
        return read(docs)
    except AnalysisException:
        return read(stored(docs, "documents"))


def digested(rows: DataFrame, digest: Callable[[bytes], bytes], with_body: bool) -> DataFrame:
    """(doc_id, file, place, digest[, body]) of located rows; ``body`` is the normalised text in UTF-8."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            bodies = [(text or "").encode().lower() for text in batch.column("text").to_pylist()]
            columns = [batch.column(c) for c in ("doc_id", "file", "place")]
            columns.append(pa.array(map(digest, bodies), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns + [pa.array(bodies, pa.binary())] * with_body, names)

    names = ["doc_id", "file", "place", "digest"] + ["body"] * with_body
    narrow = rows.select(F.col("record.doc_id").cast("bigint").alias("doc_id"), "file", "place", "record.text")
    return narrow.mapInArrow(read, f"doc_id bigint, {LOCATOR}, digest binary" + ", body binary" * with_body)


def stream_digests(spark: SparkSession, arrivals_path: str, schema: str) -> DataFrame:
    """Run the stream over all arrived digests; (digest, members, keep) with the row that stays."""
    folder = run_folder(spark, "digest-stream")
    arrivals = spark.readStream.schema(schema).parquet(arrivals_path)
    seen = arrivals.groupBy("digest").agg(
        F.count("*").alias("members"), F.max(F.struct("doc_id", "file", "place")).alias("keep"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        run_to_end(seen.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{folder}/changes"))
                   .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return latest_from_changelog(
        spark, f"{folder}/changes",
        f"digest binary, members bigint, keep struct<doc_id: bigint, {LOCATOR.replace(' ', ': ', 1)}>", ["digest"])


def copies(rows: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """Groups of equal texts among located rows.

    Returns per row: doc_id, file, place, digest, keep (id and place of the row that stays),
    group_size and kept.
    """
    spark = rows.sparkSession
    arrivals_path = run_folder(spark, "digests")
    digested(rows, digest, with_body=False).write.parquet(arrivals_path)
    schema = f"doc_id bigint, {LOCATOR}, digest binary"
    arrivals = spark.read.schema(schema).parquet(arrivals_path)
    seen = stored(stream_digests(spark, arrivals_path, schema), "digest-state")

    # Hits with their bytes; no step below gathers a group, so a huge one may be split anywhere.
    hits = stored(digested(rows, digest, with_body=True).join(
        seen.where("members > 1").select("digest", "keep"), "digest"), "digest-hits")
    first = hits.where((F.col("file") == F.col("keep.file")) & (F.col("place") == F.col("keep.place")))
    checked = stored(hits.join(first.select("digest", F.col("body").alias("kept_body")), "digest").select(
        "doc_id", "file", "place", "digest",
        F.when(F.col("body") != F.col("kept_body"), F.col("body")).alias("other_body")), "digest-checked")
    member = F.struct("doc_id", "file", "place")
    key = [F.col("digest"), F.coalesce("other_body", F.lit(b"")).alias("other"), F.col("other_body").isNull().alias("same")]
    groups = checked.groupBy(*key).agg(F.count("*").alias("group_size"), F.max(member).alias("keep"))
    repeated = checked.select("doc_id", "file", "place", *key).join(groups, ["digest", "other", "same"])
    single = arrivals.join(seen.where("members = 1").select("digest", F.lit(1).cast("bigint").alias("group_size"), "keep"),
                           "digest")
    columns = ["doc_id", "file", "place", "digest", "keep", "group_size"]
    return repeated.select(*columns).unionByName(single.select(*columns)).withColumn(
        "kept", (F.col("file") == F.col("keep.file")) & (F.col("place") == F.col("keep.place")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns."""
    rows = located(docs)
    stay = copies(rows).where("kept").select("file", "place")
    return rows.join(stay, ["file", "place"], "left_semi").select("record.*")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays."""
    return copies(located(read_table(spark, source_dir, "documents"))).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
