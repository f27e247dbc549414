"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.sources.schemas import RAW_SCHEMAS


def stream_raw(spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream: files, or folders of files, named ``<name>.parquet`` or
    ``<name>-*.parquet`` in ``landing_dir``, read with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink appending each micro-batch with its batch id.

    A batch replayed after a failure is appended again with the same id and the same
    rows; readers keep one copy per (key, batch id), so the replay changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def latest_from_changelog(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row per key from a changelog written by :func:`changelog_writer`."""
    log = spark.read.schema(f"{schema}, _batch_id bigint").parquet(path)
    values = [c for c in log.columns if c not in keys and c != "_batch_id"]
    newest = F.max_by(F.struct(*values), F.col("_batch_id")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
