"""Fill-in-middle texts against a plain search for every line."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from vitalake.llm import middle_filling


def example(doc_id, text, seed=7):
    text = text or ""
    ends = [0, *(m.end() for m in re.finditer(r"[^\n]*\n|[^\n]+", text))]
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(ends) - 1, "plain", None, None, text
    a, b = sorted(ends[x % len(ends)] for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 50:
        return doc_id, len(ends) - 1, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(ends) - 1, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, odd_docs, no_docs):
    texts = ["one\ntwo\nthree", "\n\n\n", "a<M>b\nc", "é\n中🙂\n\\E$1\n" * 9, "<P\n>\n<", "line\n" * 50_000]
    more = spark.createDataFrame(list(enumerate(texts * 6, 100)), "doc_id bigint, text string")
    docs = odd_docs.withColumn("n", F.lit("taken")).unionByName(more, allowMissingColumns=True)
    made = middle_filling.middle_last(docs)
    got = made.withColumn("back", middle_filling.restored(F.col("output"), F.col("form"))).collect()
    rows = docs.select("doc_id", "text").collect()
    assert sorted(repr(tuple(r)[:-1]) for r in got) == sorted(repr(example(*r)) for r in rows)
    assert sorted(repr((r.doc_id, r.back)) for r in got) == sorted(repr((r.doc_id, r.text or "")) for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert middle_filling.middle_last(no_docs).count() == 0


def test_units_markers_and_share(spark):
    docs = spark.createDataFrame([(i, "ab cd ef") for i in range(200)], "doc_id bigint, text string")
    made = middle_filling.middle_last(docs, unit=r"\w+ ?", markers=("{p}", "{s}", "{m}"), percent=50)
    forms = [r.form for r in made.collect()]
    assert made.where("n != 3").count() == 0 and 60 < forms.count("plain") < 140
    assert made.where(middle_filling.restored(F.col("output"), F.col("form"), ("{p}", "{s}", "{m}")) != "ab cd ef").count() == 0
    with pytest.raises(ValueError):
        middle_filling.middle_last(docs, markers=("ab", "ba", "cd"))


def test_query_digests(spark, sf0001):
    got = {r.doc_id: r for r in middle_filling.fill_in_middle(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc_id, text in docs:
        *about, output = example(doc_id, text)
        want = [*about, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or ""))]
        assert list(got[doc_id]) == want
