"""Data-quality checks as Spark aggregates.

Each check is one aggregate or one anti join over a whole table; a table's not-null
checks share a single scan. Checks return counts, never collected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, null_rows, total_rows) for each column, from one scan."""
    columns = columns or df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)
    ]))
    return counts.select(F.lit(table_name).alias("table_name"), stacked.alias("s"), "_total").select(
        "table_name", "s.column_name", "s.null_rows", F.col("_total").alias("total_rows")
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen in more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def repeated_value_count(df: DataFrame, column: str) -> DataFrame:
    """One row: how many distinct non-null values repeat."""
    return repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null child keys with no equal parent key, with the child rows holding each.

    The child is counted per key before the anti join, so a hot key crosses the shuffle as
    one partial count per task.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("key_value")).distinct()
    return keys.join(parents, "key_value", "left_anti")


def accepted_value_failures(df: DataFrame, table_name: str, column: str, accepted: list[str]) -> DataFrame:
    """Non-null values outside the accepted set (exact comparison), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    )


def rule_failures(df: DataFrame, rule: str, predicate: Column) -> DataFrame:
    """One row: rows where ``predicate`` is false (a null result passes)."""
    return df.agg(F.count_if(~predicate).alias("failures")).select(
        F.lit(rule).alias("rule"), "failures", (F.col("failures") == 0).alias("passed")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
