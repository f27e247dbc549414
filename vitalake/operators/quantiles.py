"""Exact quantiles of integer-valued measures from per-value histograms.

``percentile`` buffers every value of a group in one task. Here each group is first
reduced to (value, count) pairs with map-side combining, so a group's cost is bounded by
its number of distinct values (for day lags, a few thousand), then quantiles are read
off the cumulative counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group, the q-quantiles of ``value`` with linear interpolation between order
    statistics (position q*(n-1)), as doubles named by the keys of ``qs``."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value)
    ranked = hist.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*groups)))
    aggs = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_upto") - F.col("_c") <= rank) & (rank < F.col("_upto"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{name}_{side}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_frac"))
    out = ranked.groupBy(*groups).agg(*aggs)
    return out.select(*groups, *[
        (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_frac")).cast("double").alias(n)
        for n in qs
    ])
