"""Rows that every document operator must survive."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, repeated and null ids."""
    texts = ["", None, "word", "a b\nc  'll don't 's ''\t ", "é中🙂 naïve ١٢٣ " * 3, "ab " * 40_000, "x" * 30_000,
             "the same text", "the same text", "The SAME text"]
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    rows += [(7, "the same text", "en", "s", None), (None, "no id", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
