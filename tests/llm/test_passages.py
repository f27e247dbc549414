"""Removal of repeated words and bytes against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from vitalake.llm import repeated_bytes, repeated_words


def kept(sequences, window):
    """Per sequence, which units no repeated window covers."""
    counts = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        gone = np.zeros(len(s), bool)
        for i in range(len(s) - window + 1):
            if counts[tuple(s[i:i + window])] > 1:
                gone[i:i + window] = True
        yield gone


def corpus(spark, odd_docs, seed):
    """Texts with shared passages, near copies, exact copies and repeats inside one text."""
    rng = random.Random(seed)
    vocabulary = [f"wörd{i}" for i in range(60)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    passages = [prose(rng.randint(5, 60)) for _ in range(8)]
    texts = []
    for i in range(60):
        words = prose(rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[:4] + [t.replace("wörd1 ", "other ") for t in texts[:6]] + ["ab" * 300, "tick " * 70, "tick " * 11]
    rows = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id bigint, text string")
    small = odd_docs.where("text is null or length(text) < 1000")
    return rows.unionByName(small.select("doc_id", "text")).repartition(3)


@pytest.mark.parametrize("window", [12, 35])
def test_repeated_words_go(spark, odd_docs, window):
    docs = corpus(spark, odd_docs, window)
    rows = docs.collect()
    words = [(r.text or "").encode().split() for r in rows]
    want = [(r.doc_id, b" ".join(w for w, g in zip(s, gone) if not g).decode(), len(s), int(gone.sum()))
            for r, s, gone in zip(rows, words, kept(words, window))]
    got = repeated_words.without_repeated_words(docs, window).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


@pytest.mark.parametrize("per_anchor", [2, 1000])
def test_repeated_bytes_go(spark, odd_docs, monkeypatch, per_anchor):
    monkeypatch.setattr(repeated_bytes, "SPANS_PER_ANCHOR", per_anchor)
    docs = corpus(spark, odd_docs, 7)
    rows = docs.collect()
    bodies = [(r.text or "").encode() for r in rows]
    want = []
    for r, body, gone in zip(rows, bodies, kept(bodies, 50)):
        rest = bytes(b for b, g in zip(body, gone) if not g)
        want.append((r.doc_id, rest, len(body), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    got = repeated_bytes.without_repeated_bytes(docs, 50).collect()
    assert sorted(repr((r[0], bytes(r[1]), *r[2:])) for r in got) == sorted(map(repr, want))


def test_long_and_empty_tables(odd_docs, no_docs):
    assert repeated_words.without_repeated_words(odd_docs).count() == odd_docs.count()
    assert repeated_bytes.without_repeated_bytes(odd_docs).count() == odd_docs.count()
    assert repeated_words.without_repeated_words(no_docs).count() == 0
    assert repeated_bytes.without_repeated_bytes(no_docs).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    places = np.arange(380)
    order = repeated_bytes.SuffixOrder(data, 20)
    groups = places // 100
    text = data.tobytes()
    want = [p for g in range(4) for p in sorted(places[groups == g].tolist(), key=lambda p: text[p:p + 20])]
    assert order.sort(places, groups).tolist() == want


def test_colliding_hashes_change_nothing(monkeypatch):
    data = np.frombuffer(b"abcabcabdabcabd" * 2, np.uint8)
    places, groups = np.arange(20), np.arange(20) // 10
    want = repeated_bytes.SuffixOrder(data, 9).repeated(places, groups).tolist()
    monkeypatch.setattr(repeated_bytes.PrefixHash, "of", lambda self, start, stop: stop - start)
    assert repeated_bytes.SuffixOrder(data, 9).repeated(places, groups).tolist() == want


def test_patterned_words_stay_apart(spark):
    """The first words are a made-up pattern and its mirror image, whose polynomial hashes are equal."""
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    rest = " ".join(f"w{i}" for i in range(34))
    mirrored = pattern.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, f"{pattern} {rest}"), (2, f"{mirrored} {rest}")], "doc_id bigint, text string")
    assert {r.n_removed for r in repeated_words.without_repeated_words(docs).collect()} == {0}
