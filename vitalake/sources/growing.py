"""Tables that grow batch by batch, with all changes of a batch made visible together.

Layout under a root folder::

    <root>/data/<table>/<unique id>/[_part=<part>/]   rows that one batch wrote
    <root>/_log/<unique id>/                         one small file: what the batch changed

A table is a set of parts (one, unless a batch names a part column). A change either adds a folder
to a part or replaces the part, so a batch rewrites only the parts it touches. Readers follow the
log, which gets a batch's file after all its rows: a batch that stops half-way leaves nothing
visible, and one that is run again after it was logged is recognised by its id.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = ("batch_id bigint, table_name string, part string, folder string, row_count bigint, replaces boolean, "
       "schema_json string")
PART = "_part"


@dataclass(frozen=True)
class Change:
    batch_id: int
    table_name: str
    part: str
    folder: str
    row_count: int
    replaces: bool
    schema_json: str


class GrowingTables:
    """The tables under one root folder; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.batches: set[int] = set()
        self.parts: dict[str, dict[str, list[Change]]] = {}
        self.staged: list[Change] = []
        for change in sorted(self._logged(), key=lambda c: c.batch_id):
            self._apply(change)

    def _logged(self) -> list[Change]:
        try:
            log = self.spark.read.option("recursiveFileLookup", True).schema(LOG).parquet(f"{self.root}/_log")
            return [Change(*row) for row in log.collect()]
        except AnalysisException:
            return []

    def _apply(self, change: Change) -> None:
        self.batches.add(change.batch_id)
        held = self.parts.setdefault(change.table_name, {})
        held[change.part] = [change] if change.replaces else [*held.get(change.part, []), change]

    def begin(self, batch_id: int) -> bool:
        """Forget what an unfinished batch staged; False if ``batch_id`` was committed before."""
        self.staged = []
        return batch_id not in self.batches

    def stage(self, table: str, rows: DataFrame, part: str | None = None, replaces: bool = False) -> DataFrame:
        """Write rows of the current batch and return them read back; others see them after :meth:`commit`.

        ``part`` names a column of ``rows`` that deals them to parts; it is not stored.
        """
        folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        kept = rows.drop(part) if part else rows
        if part:
            rows.withColumnRenamed(part, PART).write.partitionBy(PART).parquet(folder)
            counts = self._counts(folder, kept.schema)
        else:
            rows.write.parquet(folder)
            counts = [("", folder, self.spark.read.schema(kept.schema).parquet(folder).count())]
        schema = kept.schema.json()
        changes = [Change(0, table, name, place, n, replaces, schema) for name, place, n in counts]
        self.staged += changes
        return self._read(changes, kept.schema)

    def _counts(self, folder: str, schema: T.StructType) -> list[tuple[str, str, int]]:
        """(part, folder, rows) of what was written; one row per part comes to the driver."""
        typed = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])
        rows = self.spark.read.schema(typed).parquet(folder).groupBy(PART).agg(F.count(F.lit(1)).alias("n")).collect()
        return [(row[PART], f"{folder}/{PART}={row[PART]}", row.n) for row in rows]

    def commit(self, batch_id: int) -> None:
        """Make everything staged since :meth:`begin` visible at once."""
        changes = [Change(batch_id, *list(vars(c).values())[1:]) for c in self.staged]
        log = self.spark.createDataFrame([tuple(vars(c).values()) for c in changes], LOG)
        log.coalesce(1).write.parquet(f"{self.root}/_log/{uuid.uuid4().hex}")
        for change in changes:
            self._apply(change)
        self.staged = []

    def row_counts(self, table: str) -> dict[str, int]:
        return {part: sum(c.row_count for c in changes) for part, changes in self.parts.get(table, {}).items()}

    def read(self, table: str, parts: set[str] | None = None) -> DataFrame:
        """The committed rows of a table, or of some of its parts."""
        held = self.parts[table]
        changes = [c for part, some in held.items() if parts is None or part in parts for c in some]
        schema = T.StructType.fromJson(json.loads(next(iter(held.values()))[0].schema_json))
        return self._read(changes, schema)

    def _read(self, changes: list[Change], schema: T.StructType) -> DataFrame:
        folders = [c.folder for c in changes if c.row_count]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def compact(self, table: str, batch_id: int) -> None:
        """Rewrite a table without parts as one folder, as a batch of its own."""
        if self.begin(batch_id):
            self.stage(table, self.read(table), replaces=True)
            self.commit(batch_id)
