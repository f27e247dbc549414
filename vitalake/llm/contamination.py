"""Benchmark texts inside training documents, found with a positional inverted index.

The index is distributed by document: each segment covers a few megabytes of texts and stores,
per term, the places where it occurs. A phrase is looked up in every segment by taking the
places of its rarest term there and keeping those that find each other term, from rare to
frequent, at its own distance. Terms may be up to ``slop`` words off (proximity); a match with
distance 0 is the exact phrase. Phrases visit the segments in blocks of bounded size, so
neither the documents nor the benchmark has to fit anywhere as a whole.

Words are maximal runs of letters a-z (A-Z lower-cased), digits and non-ASCII characters.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import chunks, flat_bytes, read_table
from vitalake.sources.warehouse import run_folder, stored

#: Free places between two documents of a segment; longer than any phrase and its slop.
GAP = 512
PHRASES_AT_ONCE = 20_000
TERM = 1 << 32
SEGMENT = "doc_ids array<bigint>, text_hashes array<bigint>, sizes array<int>, terms binary, counts binary, places binary"
MATCH = "doc_id bigint, text_hash bigint, item string, first int, past int, distance int"


def word_bytes() -> bytes:
    """Translation of UTF-8 bytes: words in lower case, everything between them blank."""
    return bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def keyed(docs: DataFrame) -> DataFrame:
    """The documents' ids and texts, with the hash that tells rows with the same id apart."""
    return docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))


def position_index(docs: DataFrame) -> DataFrame:
    """One row per segment: its documents and their word counts, its terms, and the terms' places."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_bytes()
        for batch in chunks(batches):
            data, limits = flat_bytes(batch.column("text"))
            body = data.tobytes().translate(table)
            words = [body[a:b].split() for a, b in zip(limits.tolist(), limits[1:].tolist())]
            sizes = np.array([len(w) for w in words])
            flat = list(itertools.chain.from_iterable(words))
            numbers = {term: i for i, term in enumerate(dict.fromkeys(flat))}
            ids = np.fromiter(map(numbers.__getitem__, flat), np.int32, len(flat))
            places = np.arange(len(flat)) + np.repeat(np.arange(len(words)) * GAP, sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([batch.column("text_hash").to_pylist()], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int32())), pa.array([b" ".join(numbers)], pa.binary()),
                pa.array([np.bincount(ids, minlength=len(numbers)).astype("<i4").tobytes()], pa.binary()),
                pa.array([places[np.argsort(ids, kind="stable")].astype("<i4").tobytes()], pa.binary()),
            ], ["doc_ids", "text_hashes", "sizes", "terms", "counts", "places"])

    return keyed(docs).mapInArrow(read, SEGMENT)


def match_phrases(terms: list[bytes], counts: np.ndarray, places: np.ndarray, phrases: list[list[bytes]],
                  slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, first place, place behind, distance) of every match in one segment."""
    wanted = set(itertools.chain.from_iterable(phrases))
    number = {term: i for i, term in enumerate(terms) if term in wanted}
    present = [i for i, p in enumerate(phrases) if all(t in number for t in p)]
    if not present:
        return (np.zeros(0, np.int64),) * 4
    width = max(len(phrases[i]) for i in present)
    grid = np.array([[number[t] for t in phrases[i]] + [-1] * (width - len(phrases[i])) for i in present])
    rarest_first = np.argsort(np.where(grid < 0, TERM, counts[grid]), axis=1, kind="stable")
    postings = np.repeat(np.arange(len(terms)), counts) * TERM + places
    starts = np.cumsum(counts) - counts
    rare = rarest_first[:, 0]
    term = grid[np.arange(len(grid)), rare]
    row = np.repeat(np.arange(len(grid)), counts[term])
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts[term]) - counts[term], counts[term])
    anchor = places[starts[term][row] + within]
    origin = anchor - rare[row]
    first, last, distance = anchor, anchor.copy(), np.zeros(len(row), np.int64)
    for column in rarest_first.T[1:]:
        offset = column[row]
        term = grid[row, offset]
        target = term * TERM + origin + offset
        after = np.minimum(np.searchsorted(postings, target), len(postings) - 1)
        before = np.maximum(after - 1, 0)
        nearest = np.where(np.abs(postings[after] - target) <= np.abs(postings[before] - target), after, before)
        off = np.abs(postings[nearest] - target)
        place = postings[nearest] - term * TERM
        padding = term < 0
        first = np.where(padding, first, np.minimum(first, place))
        last = np.where(padding, last, np.maximum(last, place))
        distance = np.where(padding, distance, np.maximum(distance, off))
        keep = distance <= slop
        row, origin, first, last, distance = (x[keep] for x in (row, origin, first, last, distance))
    return np.array(present)[row], first, last + 1, distance


def find_phrases(index: DataFrame, phrases: list[tuple[str | None, str]], slop: int = 0) -> DataFrame:
    """All matches of (item, phrase) pairs, phrases being words joined by blanks.

    Returns doc_id, text_hash, item, the first word and the word behind the match, and by how many
    words a term is out of place at most.
    """
    items = [item for item, _ in phrases]
    words = [phrase.encode().split() for _, phrase in phrases]
    if max(map(len, words), default=0) + 2 * slop >= GAP:
        raise ValueError(f"phrases with their slop must stay below {GAP} words")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in range(batch.num_rows):
                at = {name: batch.column(name)[segment] for name in batch.schema.names}
                counts, places = (np.frombuffer(at[c].as_py(), "<i4").astype(np.int64) for c in ("counts", "places"))
                phrase, first, past, distance = match_phrases(at["terms"].as_py().split(), counts, places, words, slop)
                sizes = at["sizes"].values.to_numpy()
                begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
                doc = np.searchsorted(begins, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    at["doc_ids"].values.take(pa.array(doc)), at["text_hashes"].values.take(pa.array(doc)),
                    pa.array([items[p] for p in phrase], pa.string()),
                    *(pa.array(x.astype(np.int32)) for x in (first - begins[doc], past - begins[doc], distance)),
                ], ["doc_id", "text_hash", "item", "first", "past", "distance"])

    return index.mapInArrow(read, MATCH)


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, phrase): every run of ``window`` words of each item; a shorter item is one phrase."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_bytes()
        for batch in chunks(batches):
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = (text or "").encode().translate(table).split()
                found = {b" ".join(words[i:i + window]).decode() for i in range(max(1, len(words) - window + 1))} - {""}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found), pa.string()), pa.array(found, pa.string())], ["item", "phrase"])

    return benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        read, "item string, phrase string")


def covered(spans: Column) -> Column:
    """Words inside any of the spans, which are sorted by their first word."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["past"] - F.greatest(s["first"], a["end"]))).alias("n"),
        F.greatest(a["end"], s["past"]).alias("end")), lambda a: a["n"].cast("bigint"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2) -> DataFrame:
    """Benchmark words and items per document.

    Returns doc_id, text_hash, n_words, n_hit (words inside exact windows), items (ids of the items
    with such windows, sorted as strings), near_items (items found only by proximity) and
    contaminated: at least a twentieth of the words is hit. Null and empty texts have no words;
    an item without an id can hit words but is not listed; repeated rows are judged alike.
    """
    index = stored(position_index(docs), "position-index")
    phrases = ((r.item, r.phrase) for r in item_windows(benchmark, window).toLocalIterator())
    blocks = iter(lambda: list(itertools.islice(phrases, PHRASES_AT_ONCE)), [])
    # Each block's matches are stored before the next block arrives, so the driver holds one block.
    folder = run_folder(docs.sparkSession, "phrase-matches")
    find_phrases(index, next(blocks, []), slop).write.parquet(folder)
    for block in blocks:
        find_phrases(index, block, slop).write.mode("append").parquet(folder)
    exact = F.col("distance") == 0
    found = docs.sparkSession.read.schema(MATCH).parquet(folder).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.when(exact, F.struct("first", "past")))).alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item")))).alias("items"),
        F.collect_set("item").alias("all_items"))
    rows = index.select(F.explode(F.arrays_zip("doc_ids", "text_hashes", "sizes")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.text_hashes").alias("text_hash"),
        F.col("d.sizes").cast("bigint").alias("n_words"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_hash"] == found["text_hash"])
    none = F.array().cast("array<string>")
    return rows.join(found, same, "left").select(
        rows["doc_id"], rows["text_hash"], "n_words", F.coalesce(covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("all_items", "items"), none).alias("near_items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("record"))
    same = F.col("record.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("record.text") == F.col("bad_hash"))
    return rows.join(bad, same, "left_anti").select("record.*")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark, in windows of thirteen words."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"))
