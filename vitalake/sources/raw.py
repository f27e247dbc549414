"""Readers for the raw extracts: Parquet tables and delimited seed files (CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def read_raw_seed(spark: SparkSession, source_dir: str, name: str, sep: str) -> DataFrame:
    """The same table from its delimited file ``<name>.csv``, with the declared schema; empty fields are null."""
    return read_seed(spark, f"{source_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], sep)


# One dialect for reading and writing: every field may be quoted, quotes are doubled, lines end in a newline.
SEED_DIALECT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_seed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
) -> DataFrame:
    """Load a delimited seed file, or a folder of them, each with a header.

    Quoted fields may hold the separator, doubled quotes and newlines. Without a schema the
    column types are inferred; with one, values that do not fit fail the read instead of
    turning into nulls. Leading and trailing blanks are kept as delivered; an empty field is null.
    """
    reader = spark.read.options(**SEED_DIALECT, sep=sep, multiLine=True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    rows = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                         for f in schema])


def write_seed(rows: DataFrame, path: str, sep: str = ",", rows_per_file: int = 1_000_000) -> None:
    """Write a table as delimited files that :func:`read_seed` gives back unchanged, but for empty texts.

    Quoted line breaks keep such a file from being split, so ``rows_per_file`` sets how much one
    task reads.
    """
    rows.write.options(**SEED_DIALECT, sep=sep, quoteAll=True, maxRecordsPerFile=rows_per_file,
                       timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
