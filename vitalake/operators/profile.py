"""Exact profile of every column of a table from one scan and one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """(column_name, row_count, null_count, distinct_values, characters) per column.

    Rows are turned into (column, value) pairs that are counted before they are shuffled; long
    texts travel as their SHA-256. ``characters`` is null for columns that hold no text.
    """
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    cells = []
    for name in df.columns:
        value = F.col(name).cast("string")
        short = F.when(F.octet_length(value) > 72, F.concat(F.lit("sha256:"), F.sha2(value, 256))).otherwise(value)
        size = F.length(value) if name in texts else F.lit(None).cast("int")
        cells.append(F.struct(F.lit(name).alias("column_name"), short.alias("value"), size.alias("size")))
    counted = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    totals = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_values"), F.sum("size").alias("characters"))
    # An empty table has columns too.
    names = df.sparkSession.createDataFrame([(c, 0 if c in texts else None) for c in df.columns], "column_name string, no_text bigint")
    zero = F.lit(0).cast("bigint")
    return names.join(totals, "column_name", "left").select(
        "column_name", *[F.coalesce(c, zero).alias(c) for c in ("row_count", "null_count", "distinct_values")],
        F.coalesce("characters", "no_text").alias("characters"))
