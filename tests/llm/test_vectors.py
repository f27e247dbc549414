"""Vector codes against plain integer clustering with every distance computed."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from vitalake.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def cluster(rows, parts=4, entries=256, rounds=4, scale=1024):
    """(rows kept in order, codes, errors, codebooks) without Spark, pivots or floats."""
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cells = np.array([[math.floor(np.float32(x).item() * scale) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = cells[:entries].swapaxes(0, 1).copy()

    def assign():
        gaps = ((cells[:, :, None, :] - books[None]) ** 2).sum(-1)
        return gaps.argmin(-1), gaps.min(-1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                near = cells[codes[:, p] == e, p]
                if len(near):
                    books[p, e] = near.sum(0) // len(near)
    codes, errors = assign()
    return rows, codes, errors.sum(1), books


def odd_vectors(n=700, size=16, grid=1):
    rng = np.random.default_rng(5)
    # A coarse grid gives many ties between entries.
    data = np.round(rng.normal(0, 0.1, (n, size)) * grid) / grid if grid > 1 else rng.normal(0, 0.1, (n, size))
    rows = [(i, [float(x) for x in v], None if i % 7 == 0 else i % 3, "taken") for i, v in enumerate(data.astype(np.float32))]
    rows += [rows[5], rows[5], (None, rows[9][1], 1, None), (900, None, 1, None), (901, [], 1, None),
             (902, [None] * size, 1, None), (903, [float("nan")] * size, 1, None), (904, [float("inf")] * size, None, None)]
    return rows


@pytest.mark.parametrize("grid,entries", [(1, 256), (16, 256), (1, 3)])
def test_codes_equal_plain_clustering(spark, grid, entries):
    rows = odd_vectors(grid=grid)
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries)
    kept, want, errors, want_books = cluster(rows, entries=entries)
    assert (books == want_books).all()
    label = [None if r[2] is None else str(r[2]) for r in kept]
    totals = Counter()
    for name, error in zip(label, errors.tolist()):
        totals[name] += error
    got = vector_codes.with_label_error(codes).collect()
    assert sorted(repr((r.vec_id, r.label, list(r.code), r.error, r.label_error)) for r in got) == sorted(
        repr((r[0], name, code, error, totals[name]))
        for r, name, code, error in zip(kept, label, want.tolist(), errors.tolist()))


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(2)
    for spread in (3, 1000, 200_000):
        cells, entries = rng.integers(-spread, spread, (500, 6)), rng.integers(-spread, spread, (200, 6))
        pivots = vector_codes.spread_pivots(entries)
        far, near = (vector_codes.distances(x, pivots).astype(np.float32) for x in (cells, entries))
        index, error = vector_codes.nearest(cells, far, entries, near)
        gaps = ((cells[:, None] - entries[None]) ** 2).sum(-1)
        assert (index == gaps.argmin(1)).all() and (error == gaps.min(1)).all()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(4, [0.5, -0.5, 0.25, 1.0], None, None), (5, [1.0, 2.0], None, None)], SCHEMA)
    codes, _ = vector_codes.compress(one)
    assert [(r.vec_id, bytes(r.code), r.error) for r in codes.collect()] == [(4, bytes(4), 0)]
    codes, _ = vector_codes.compress(one.limit(0))
    assert vector_codes.with_label_error(codes).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(one, parts=3)


def test_query_digests(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    kept, codes, errors, books = cluster(rows)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    got = vector_codes.compressed_vectors(spark, sf0001).collect()
    assert sorted((r.vec_id, r.code, r.error, r.codebooks_sha256) for r in got) == sorted(
        (r[0], bytes(code).hex(), error, digest) for r, code, error in zip(kept, codes.astype(np.uint8), errors.tolist()))
