"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

RAW_TABLES = ["certificates", "terms", "consultations", "claims", "pathologies", "model_replies", "coded_notes",
              "claims_manifest"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def assert_same(df, sql: str, source_dir: str) -> None:
    """The DataFrame holds exactly the rows the SQL returns (columns in the SQL's order)."""
    con = duck(source_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = rows(rel.fetchall())
    got = rows(df.select(*cols).collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
