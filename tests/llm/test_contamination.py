"""Benchmark overlap against a search for every window in every document."""

from __future__ import annotations

import random
import re

from vitalake.llm import contamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def expected(text, items, window):
    body, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        for w in {tuple(own[i:i + window]) for i in range(max(1, len(own) - window + 1))} - {()}:
            for i in range(len(body) - len(w) + 1):
                if tuple(body[i:i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add(item)
    return len(body), len(hit), sorted(x for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(body)


def test_every_window_is_found(spark, odd_docs):
    rng = random.Random(2)
    vocabulary = ["the", "of", "Año", "x1", "DON'T", "été", "a-b", "k"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 30])))) for i in range(12)]
    items += [("5", "the of the"), (None, "k k k k"), ("77", None), ("78", "?!"), ("79", "ab " * 20)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 400))) for _ in range(40)]
    texts += [items[k][1] + " " + texts[k] for k in range(12)] + ["", None, "the", items[0][1]]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id bigint, text string").withColumnRenamed("x", "y")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.contamination(docs, bench, window=5, slop=1).collect()
    want = [(r.doc_id, *expected(r.text, items, 5)) for r in docs.collect()]
    assert sorted(map(repr, want)) == sorted(
        repr((r.doc_id, r.n_words, r.n_hit, r.items, r.contaminated)) for r in got)


def test_proximity_allows_words_in_between(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two extra three four"), (3, "four three two one")],
                                 "doc_id bigint, text string")
    index = contamination.position_index(docs)
    found = contamination.find_phrases(index, [("q", "one two three four")], slop=1).collect()
    assert sorted((r.doc_id, r.first, r.past, r.distance) for r in found) == [(1, 0, 4, 0), (2, 0, 5, 1)]


def test_rows_that_stay(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(1, "same text")], "item_id bigint, text string")
    left = contamination.without_contaminated(odd_docs, bench)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.where("text is null or lower(text) != 'the same text'").count()
    assert contamination.without_contaminated(no_docs, bench).count() == 0
    assert contamination.without_contaminated(odd_docs, bench.limit(0)).count() == odd_docs.count()


def test_blocks_of_windows_give_the_same_matches(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 30))) for i in range(10)], "doc_id bigint, text string")
    bench = spark.createDataFrame([("a", " ".join(f"w{j}" for j in range(5, 25))), ("b", "w3 w4 w5")], "item_id string, text string")

    def found():
        return sorted(map(repr, contamination.contamination(docs, bench, window=4).collect()))

    whole = found()
    monkeypatch.setattr(contamination, "PHRASES_AT_ONCE", 5)
    assert found() == whole
