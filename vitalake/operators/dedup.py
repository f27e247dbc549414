"""One row per key, chosen by a preference order, with map-side combining.

``groupBy(key).agg(max(row))`` is a partial aggregate: each task keeps
only its best row per key before the shuffle, so a key repeated millions of times costs
one row per task in the exchange, unlike a window over the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], preference: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest values (nulls lowest), compared in the order of
    ``preference`` and then of the remaining columns."""
    values = [*preference, *[c for c in df.columns if c not in keys and c not in preference]]
    best = df.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_winner"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_winner.{c}").alias(c) for c in df.columns])
