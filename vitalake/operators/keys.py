"""Gap-free surrogate keys over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned on the full sort order (Spark samples the keys to pick the
boundaries, so a hot leading value is split across partitions by the later columns),
sorted within each partition, and numbered locally. The per-partition row counts, one
row per partition, are turned into running offsets and broadcast back; that table is
bounded by the partition count, not by the data.

The numbered partitions are checkpointed to the shared checkpoint folder first, so the
counts and the keys come from one computation of the input (and survive executor loss)
instead of recomputing every upstream join for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.sources.warehouse import reliable_checkpoint

_PART = "_seq_part"
_POS = "_seq_pos"


def sequence_key(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order``.

    ``order`` should be a total order over the distinct rows (end it with tie-breaking
    columns); rows that tie on all of it are interchangeable. ``partitions`` defaults to
    ``spark.sql.shuffle.partitions``; a fixed count keeps adaptive execution from
    re-slicing the numbered partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_seq_rows"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_seq_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_seq_offset"),
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_seq_offset") + local + 1).cast("bigint"))
        .drop(_PART, _POS, "_seq_offset")
    )
