"""Checks kept current through several loads against checks of all rows at once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitalake.plans.quality import RELATIONSHIPS
from vitalake.plans.running_checks import FIRST_COLUMNS, check_load, running_report
from vitalake.sources.growing import GrowingTables
from vitalake.sources.schemas import RAW_SCHEMAS


def made_up_tables(seed):
    """Rows of keys only; few different values, so that keys repeat and miss their parents."""
    rng = random.Random(seed)
    keys = {t: {FIRST_COLUMNS[t]} for t in RAW_SCHEMAS}
    for child, column, parent, key in RELATIONSHIPS:
        keys[child].add(column)
        keys[parent].add(key)
    return {t: [{c: rng.choice([None, *range(30)]) for c in sorted(columns)} for _ in range(40)] for t, columns in keys.items()}


def full_checks(tables):
    for t, c in FIRST_COLUMNS.items():
        values = [r[c] for r in tables[t]]
        yield t, c, "not_null", len(values), values.count(None)
        yield t, c, "unique", len(values), sum(values.count(v) > 1 for v in set(values) - {None})
    for child, column, parent, key in RELATIONSHIPS:
        parents = {r[key] for r in tables[parent]}
        yield child, column, "relationships", len(tables[child]), sum(r[column] is not None and r[column] not in parents for r in tables[child])


@pytest.mark.parametrize("seed", [1, 2])
def test_three_loads_equal_one_full_check(spark, tmp_path, seed):
    tables = made_up_tables(seed)
    rng = random.Random(seed)
    loads = [{t: [] for t in tables} for _ in range(3)]
    for t, rows in tables.items():
        for row in rows:
            loads[0 if t == "claims" else rng.randrange(3)][t].append(row)
    for number, load in [*enumerate(loads), (1, loads[1])]:
        frames = {}
        for t, rows in load.items():
            full = [tuple(None if f.name not in r or r[f.name] is None else str(r[f.name]) if f.dataType.typeName() == "string" else r[f.name]
                          for f in RAW_SCHEMAS[t]) for r in rows]
            if rows:
                frames[t] = spark.createDataFrame(full, RAW_SCHEMAS[t])
        # A new writer each time: everything it knows comes from the stored state.
        check_load(GrowingTables(spark, str(tmp_path)), frames, number)
    got = running_report(GrowingTables(spark, str(tmp_path))).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(full_checks(tables))
    assert all(r.passed == (r.failures == 0) for r in got)
