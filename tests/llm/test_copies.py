"""Exact and near copies against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from vitalake.llm import exact_copies, near_copies

SCHEMA = "doc_id bigint, text string, keep string, file string"


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return {(d, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(body).hexdigest())
            for body, ids in groups.items() for d in ids}


def found_groups(df):
    return {(r.doc_id, r.keep.doc_id, r.group_size, r.digest.hex()) for r in df.collect()}


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = exact_copies.located(odd_docs)
    found = exact_copies.copies(rows)
    assert found.count() == odd_docs.count()
    assert found_groups(found) == expected_groups([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert found.where("kept").count() == found.select("digest").distinct().count()
    assert exact_copies.without_copies(no_docs).count() == 0


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(["one", "ONE", "two", "two", "three", "six", "four"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_copies.copies(exact_copies.located(docs), digest=lambda body: bytes([len(body)])).collect()
    assert {r.doc_id: (r.keep.doc_id, r.group_size) for r in found} == {
        0: (1, 2), 1: (1, 2), 2: (3, 2), 3: (3, 2), 4: (4, 1), 5: (5, 1), 6: (6, 1)}
    assert sorted(r.doc_id for r in exact_copies.without_copies(docs).collect()) == [1, 3, 4, 5, 6]


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks: dict, distance: int) -> dict:
    least = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


def test_near_copies_match_all_pairs(spark, no_docs):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "One two", "one TWO", "a b c"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=200)
        for _ in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    marks = {i: plain_simhash(t) for i, t in enumerate(texts)}
    got = near_copies.near_copies(exact_copies.located(docs)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == plain_components(marks, 3)
    stay = sorted(r.doc_id for r in near_copies.without_near_copies(docs).collect())
    assert stay == sorted(set(plain_components(marks, 3).values()))
    assert near_copies.without_near_copies(no_docs).count() == 0


@pytest.mark.parametrize("cell", [3, 1024])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, cell):
    monkeypatch.setattr(near_copies, "CELL", cell)
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(20)]
    marks = set(base)
    for value in base:
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            marks.add(value)
    signed = np.array(sorted(marks), np.uint64).view(np.int64).tolist()
    links = near_copies.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), 3)
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links.collect():
        parent[root(a)] = root(b)
    want = plain_components({v: v % 2**64 for v in signed}, 3)
    assert {frozenset(v for v in signed if root(v) == r) for r in map(root, signed)} == {
        frozenset(v for v in signed if want[v] == w) for w in want.values()}


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 250_000.0) + np.eye(64) * 250_000
    for n in (10, 10**6, 10**10):
        parts = near_copies.plan_parts(n, both * n / 10**6, 3)
        assert sum(t + 1 for _, t in parts) == 4
