"""Removal of repeated lines against a plain count over all lines."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitalake.llm import repeated_lines


def expected(rows):
    holders = defaultdict(list)
    for doc_id, text in rows:
        for key in {line.encode().strip().lower() for line in (text or "").split("\n")}:
            if len(key.decode()) >= 20:
                holders[key].append(doc_id)
    keeper = {k: max((d for d in v if d is not None), default=None) for k, v in holders.items() if len(v) >= 3}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower() for line in lines]
        kept = [line for line, k in zip(lines, keys) if k not in keeper or keeper[k] == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("per_shard, per_task", [(1 << 18, 1 << 19), (3, 2)])
def test_shared_lines_stay_once(spark, odd_docs, monkeypatch, per_shard, per_task):
    monkeypatch.setattr(repeated_lines, "LINES_PER_SHARD", per_shard)
    monkeypatch.setattr(repeated_lines, "QUESTIONS_PER_TASK", per_task)
    common = "All rights RESERVED by somebody"
    texts = [f"{common}\nown line number {i} of this text\n  {common.upper()}\t\nshort\n" for i in range(9)]
    texts += ["ééééééééééééééééééé", "ééééééééééééééééééé", "ééééééééééééééééééé"]  # 19 characters, 38 bytes
    texts += ["éééééééééééééééééééé "] * 3 + ["in two documents only, so kept"] * 2 + [f"x\n{common}\n{common}"]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    got = repeated_lines.without_repeated_lines(docs).collect()
    want = list(expected([(r.doc_id, r.text) for r in docs.collect()]))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_copies_of_a_text_are_dealt_evenly():
    ids = [*range(8000), *[None] * 1000]
    batch = pa.RecordBatch.from_pydict({"a": [5] * 9000, "b": [6] * 9000, "doc_id": pa.array(ids, pa.int64()),
                                        "text_hash": [-7] * 9000})
    got = repeated_lines.dealt(batch, np.array([8]))
    assert sorted(got.column("doc_id").drop_null().to_pylist()) == ids[:8000] and got.num_rows == 8001
    assert np.bincount(got.column("task").to_numpy(), minlength=8).max() < 1200


def test_empty_table(no_docs):
    assert repeated_lines.without_repeated_lines(no_docs).count() == 0


def test_numbers_are_a_permutation():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (5000, 2))
    keys[:50, 0] = keys[0, 0]
    index = repeated_lines.MinimalHash.of(keys)
    assert sorted(index.number(keys).tolist()) == list(range(5000))
