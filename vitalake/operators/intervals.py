"""Merging date ranges into continuous spells (gaps and islands).

Ranges are half-open ``[start, end)``; ranges that overlap or touch chain together.
Merging is associative, so it runs in two rounds: first per (key, start year), which
splits a key with very many ranges across tasks, then per key over the partial spells,
which are far fewer than the raw ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merge(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_spell = (reach.isNull() | (F.col("start") > reach)).cast("int")
    numbered = df.withColumn("_new", starts_spell).withColumn(
        "_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_spell").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    ).drop("_spell")


def merge_ranges(df: DataFrame, key: str, start: Column, end: Column) -> DataFrame:
    """(key, start, end, n): one row per spell, n = ranges merged (repeats count).

    Rows with a null key or date, or with end <= start, are ignored.
    """
    ranges = (
        df.select(F.col(key).alias("key"), start.alias("start"), end.alias("end"))
        .where(F.col("key").isNotNull() & F.col("start").isNotNull() & F.col("end").isNotNull()
               & (F.col("end") > F.col("start")))
        .withColumn("n", F.lit(1).cast("bigint"))
        .withColumn("_bucket", F.year("start"))
    )
    partial = _merge(ranges, ["key", "_bucket"]).drop("_bucket")
    return _merge(partial, ["key"]).withColumnRenamed("key", key)
