"""Lineage columns carried from bronze to silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ["_ingested_at", "_source_file"]


def stamp_lineage(df: DataFrame, source_file: str, run_ts: dt.datetime) -> DataFrame:
    """Keep every column unchanged and add the run timestamp and the source file name."""
    return df.withColumns(
        {"_ingested_at": F.lit(run_ts).cast("timestamp"), "_source_file": F.lit(source_file)}
    )
