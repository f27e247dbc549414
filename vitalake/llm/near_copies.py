"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

A fingerprint's 64 bits are grouped into parts, correlated bits together. If two fingerprints
differ in at most D bits, then for thresholds t1, t2, ... with sum(t + 1) = D + 1 they differ in
at most t bits of some part. Dynamic programming picks the number of parts and their unequal
thresholds that need the fewest probes and candidates by estimates over all fingerprints.
Each fingerprint is then filed under its part values (with every choice of t bits left out), and
fingerprints filed together are compared bit by bit.

Equal fingerprints are searched once, and a cell of fingerprints gives a spanning set of links,
never its pairs. A cell with too many fingerprints is cut into squares of bounded size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.exact_copies import LOCATOR, located
from vitalake.llm.texts import chunks, mixed, read_table
from vitalake.operators.components import min_label_components
from vitalake.sources.warehouse import stored

BITS = 64
CELL = 1024
PAIRS_AT_ONCE = 4_000_000


def simhash(text: str | None, shingle: int, seed: int) -> int:
    """Majority of each bit over the hashes of all word shingles, repeats included."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, seed)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0] + ends
    one = xxhash.xxh64_intdigest
    hashes = np.fromiter((one(line[a:b - 1], seed) for a, b in zip(starts, ends[shingle - 1:])), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(rows: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, file, place, fingerprint) of located rows; texts without words get zero."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([simhash(t, shingle, seed) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(found.view(np.int64))], [*columns, "fingerprint"])

    columns = ["doc_id", "file", "place"]
    narrow = rows.select(F.col("record.doc_id").cast("bigint").alias("doc_id"), "file", "place", "record.text")
    return narrow.mapInArrow(read, f"doc_id bigint, {LOCATOR}, fingerprint bigint")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j, for all i and j."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for part in np.array_split(values, len(values) // 65536 + 1):
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BITS * BITS), pa.int32()), pa.array(both.ravel().astype(np.int64))], ["cell", "n"])

    sums = distinct.select("fingerprint").mapInArrow(read, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in sums.collect():
        both[cell] = n
    return distinct.count(), both.reshape(BITS, BITS)


def group_bits(share: np.ndarray, correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of nearly equal size: each starts at the most one-sided bit left and takes its closest relatives."""
    left = sorted(range(BITS), key=lambda b: -abs(share[b] - 0.5))
    groups = []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [left.pop(0)]
        while len(group) < size:
            nearest = max(left, key=lambda b: correlation[b, group].max())
            left.remove(nearest)
            group.append(nearest)
        groups.append(group)
    return groups


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each part that is probed, at the least estimated work."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(share, correlation, parts):
            differ = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the part
            for b in bits:
                p = 2 * share[b] * (1 - share[b])
                differ = np.append(differ * (1 - p), 0) + np.append(0, differ * p)
            grown = dict(table)
            for used, (cost, chosen) in table.items():
                for t in range(distance + 1 - used):
                    files = float(np.prod([(len(bits) - i) / (i + 1) for i in range(t)]))
                    work = cost + n * files + n * n / 2 * differ[:t + 1].sum()
                    if work < grown.get(used + t + 1, (np.inf,))[0]:
                        grown[used + t + 1] = (work, chosen + [(bits, t)])
            table = grown
        best = min(best, table.get(distance + 1, best), key=lambda x: x[0])
    return best[1]


def filed(distinct: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """(cell, fingerprint): each fingerprint under its part values, every choice of t bits left out."""
    masks = [sum(1 << b for b in bits if b not in out)
             for bits, t in parts for out in itertools.combinations(bits, t)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for i, mask in enumerate(masks):
                # The mask's number keeps equal values of different parts apart.
                cells = mixed(mixed(values.view(np.uint64) & np.uint64(mask)) + np.uint64(i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.view(np.int64)), pa.array(values)], ["cell", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(read, "cell bigint, fingerprint bigint")


def spanning_links(values: np.ndarray, sizes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, smallest value) that connect what lies within ``distance`` bits inside each group."""
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    rank = np.arange(len(values)) - first
    a = np.repeat(np.arange(len(values)), rank)
    b = first[a] + np.arange(len(a)) - np.repeat(np.cumsum(rank) - rank, rank)
    near = np.bitwise_count((values[a] ^ values[b]).view(np.uint64)) <= distance
    a, b = a[near], b[near]
    label = np.arange(len(values))
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(node, value): links whose components are those of all pairs within ``distance`` bits."""
    n, both = bit_statistics(distinct)
    cells = filed(distinct, plan_parts(n, both, distance))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.hash("fingerprint"), blocks)
    # A crowded cell becomes a triangle of squares: every two of its blocks meet in one of them.
    squares = F.transform(F.sequence(F.lit(0), blocks - 1), lambda o: F.struct(F.least(own, o), F.greatest(own, o)))
    groups = (cells.join(shared, "cell").select("cell", F.explode(squares).alias("square"), "fingerprint")
              .groupBy("cell", "square").agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            values = members.flatten().to_numpy(zero_copy_only=False)
            ends, pairs = np.cumsum(sizes), np.cumsum(sizes.astype(np.int64) ** 2 // 2)
            cuts = np.unique(np.searchsorted(pairs, np.arange(PAIRS_AT_ONCE, pairs[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
                             + 1) if len(sizes) else []
            start = 0
            for stop in np.minimum(cuts, len(sizes)):
                if stop > start:
                    low = ends[start - 1] if start else 0
                    found = spanning_links(values[low:ends[stop - 1]], sizes[start:stop], distance)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "value"])
                start = stop

    return groups.mapInArrow(compare, "node bigint, value bigint").distinct()


def near_copies(rows: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Near-duplicate groups of located rows.

    Rows are linked when their fingerprints differ in at most ``distance`` bits. Returns doc_id, file,
    place, fingerprint, component (one number per group) and component_id, the smallest doc_id
    reachable over links, which is null only where no row of the group has an id. Null and empty
    texts share the fingerprint zero.
    """
    marks = stored(fingerprints(rows, shingle), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(close_links(distinct, distance), "fingerprint-links")
    both_ends = links.union(links.select("value", "value"))
    components = min_label_components(both_ends.select("node"), both_ends)
    member = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = member.join(least, "component").select("fingerprint", "component", "component_id")
    return marks.join(found, "fingerprint").select("doc_id", "file", "place", "fingerprint", "component", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the smallest id, null ids last."""
    rows = located(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "place")
    stay = near_copies(rows).groupBy("component").agg(F.min(order).alias("first")).select("first.file", "first.place")
    return rows.join(stay, ["file", "place"], "left_semi").select("record.*")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, at most three bits apart."""
    return near_copies(located(read_table(spark, source_dir, "documents"))).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
