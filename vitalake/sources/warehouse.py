"""Layered table store: bronze, silver and gold tables as versioned Parquet directories.

Layout under a root folder (local, HDFS or an object store)::

    <root>/<layer>/run=<run_id>/<table>/   one Parquet table written by a run
    <root>/<layer>/_commits/<run_id>/      the run's commit rows, written last

A table becomes visible only when its run's commit rows exist, and readers always take
the newest committed version. A run that fails half-way therefore leaves nothing
visible, a rerun never overwrites a directory that a reader may be scanning, and two
runs over the same inputs publish identical rows. Old versions are kept; removing them
is left to the operator's retention policy.

Each commit row also records the table's schema, its partition columns and its bucketing,
so readers skip schema inference, keep the written column types and order, and see
bucketed tables as bucketed (through a session-catalog table defined over the files).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = ("layer string, table_name string, run_id string, row_count bigint, committed_at timestamp, "
                 "schema_json string, partition_by string, bucket_by string")


def new_run_id() -> str:
    """Sortable, unique id: wall-clock time of the write plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job scratch data and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``, else the context's checkpoint folder,
    else a folder beneath the SQL warehouse directory. On a cluster that folder must be
    shared: a local one is refused, since every executor would write to its own disk.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and root.startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root + "/_vitalake_scratch"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder when the cluster has not named one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark) + "/checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh scratch folder and return it read back.

    Used where a result feeds several consumers or filters: downstream plans then scan the
    stored rows instead of recomputing (or, through pushed-down filters, re-evaluating)
    the expressions that produced them.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder beneath the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{new_run_id()}"


class Warehouse:
    """Versioned bronze/silver/gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, dict[str, str]] = {}
        self._schemas: dict[tuple[str, str], tuple[str, str]] = {}
        self._written: dict[tuple[str, str, str], tuple[str, str, str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in the shared scratch folder."""
        return cls(spark, run_folder(spark, purpose))

    def table_path(self, layer: str, run_id: str, table: str) -> str:
        return f"{self.root}/{layer}/run={run_id}/{table}"

    def _commit_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}/_commits"

    def write(self, layer: str, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None,
              bucket_by: tuple[int, str] | None = None) -> str:
        """Write one table version; invisible to readers until :meth:`commit`.

        ``partition_by`` stores the table in one folder per value, so readers filtering on
        those columns skip the other folders. ``bucket_by=(n, column)`` hash-buckets and sorts
        the files on the column: tables bucketed alike join on it without a shuffle.
        """
        path = self.table_path(layer, run_id, table)
        if bucket_by:
            # One task per bucket, so each bucket is one file rather than one per writing task.
            df = df.repartition(bucket_by[0], bucket_by[1])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            n, column = bucket_by
            writer.format("parquet").bucketBy(n, column).sortBy(column).option("path", path).saveAsTable(
                _catalog_name(path))
        else:
            writer.parquet(path)
        spec = f"{bucket_by[0]}:{bucket_by[1]}" if bucket_by else None
        self._written[(layer, run_id, table)] = (df.schema.json(), ",".join(partition_by or []), spec)
        return path

    def row_counts(self, layer: str, run_id: str, tables: list[str]) -> dict[str, int]:
        """Row counts of tables a run wrote, in one job (Parquet footers answer the counts)."""
        parts = [self.spark.read.parquet(self.table_path(layer, run_id, t)).groupBy().count()
                 .select(F.lit(t).alias("table_name"), "count") for t in tables]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return {row.table_name: row["count"] for row in union.collect()}

    def commit(self, layer: str, run_id: str, tables: list[str], counts: dict[str, int] | None = None) -> DataFrame:
        """Publish the tables a run wrote; returns the commit rows (one per table)."""
        counts = counts or self.row_counts(layer, run_id, tables)
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(layer, table, run_id, counts[table], now,
                 *self._written.get((layer, run_id, table), (None, None, None))) for table in tables]
        commit = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self._commit_dir(layer)}/{run_id}")
        known = self.current_versions(layer)
        for table, row in zip(tables, rows):
            if run_id > known.get(table, ""):
                known[table] = run_id
                self._schemas[(layer, table)] = (row[5], row[7])
        return commit

    def publish(self, layer: str, tables: dict[str, DataFrame], run_id: str | None = None) -> DataFrame:
        """Write every table, then commit them together."""
        run_id = run_id or new_run_id()
        for name, df in tables.items():
            self.write(layer, name, df, run_id)
        return self.commit(layer, run_id, list(tables))

    def commits(self, layer: str) -> DataFrame:
        try:
            return self.spark.read.option("recursiveFileLookup", "true").schema(COMMIT_SCHEMA).parquet(
                self._commit_dir(layer)
            )
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def current_versions(self, layer: str) -> dict[str, str]:
        """Newest committed run per table (the commit log holds one row per table and run).

        Read once per layer and then kept up to date by this instance's own commits; call
        :meth:`reload` to see commits made by other writers.
        """
        if layer not in self._versions:
            newest = F.max_by(F.struct("run_id", "schema_json", "bucket_by"), F.col("run_id")).alias("v")
            latest = self.commits(layer).groupBy("table_name").agg(newest).collect()
            self._versions[layer] = {row.table_name: row.v.run_id for row in latest}
            for row in latest:
                self._schemas[(layer, row.table_name)] = (row.v.schema_json, row.v.bucket_by)
        return self._versions[layer]

    def superseded(self, layer: str) -> list[str]:
        """Folders of committed table versions that a newer one has replaced, oldest first."""
        current = self.current_versions(layer)
        old = [(row.run_id, row.table_name) for row in self.commits(layer).select("run_id", "table_name").collect()
               if row.run_id < current[row.table_name]]
        return [self.table_path(layer, run_id, table) for run_id, table in sorted(old)]

    def reload(self) -> None:
        self._versions.clear()
        self._schemas.clear()

    def exists(self, layer: str, table: str) -> bool:
        return table in self.current_versions(layer)

    def read(self, layer: str, table: str) -> DataFrame:
        versions = self.current_versions(layer)
        if table not in versions:
            raise FileNotFoundError(f"no committed table {layer}.{table} under {self.root}")
        schema_json, bucket_by = self._schemas.get((layer, table), (None, None))
        return self.read_version(layer, versions[table], table, schema_json, bucket_by)

    def read_version(self, layer: str, run_id: str, table: str, schema_json: str | None = None,
                     bucket_by: str | None = None) -> DataFrame:
        """One table version, read with its recorded schema (column types and order as written).

        A bucketed table is read through a session-catalog table defined over its files, so
        its bucketing is known to the planner.
        """
        if schema_json is None:
            schema_json, _, bucket_by = self._written.get((layer, run_id, table), (None, None, None))
        path = self.table_path(layer, run_id, table)
        if not schema_json:
            return self.spark.read.parquet(path)
        schema = T.StructType.fromJson(json.loads(schema_json))
        if bucket_by:
            return self._bucketed(path, schema, bucket_by).select(*schema.fieldNames())
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def _bucketed(self, path: str, schema: T.StructType, bucket_by: str) -> DataFrame:
        name = _catalog_name(path)
        if not self.spark.catalog.tableExists(name):
            n, column = bucket_by.split(":", 1)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{column}`) "
                f"SORTED BY (`{column}`) INTO {int(n)} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)


def _catalog_name(path: str) -> str:
    """Session-catalog name of the table stored at ``path``."""
    return "vitalake_" + hashlib.sha1(path.encode()).hexdigest()[:20]
