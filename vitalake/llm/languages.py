"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of the letter trigrams inside its words, hashed into a
fixed number of dimensions. Training clusters each language's vectors, so that one language can
have several centroids for its kinds of text. A text gets the language of the centroid with the
largest cosine. It is rejected when it lies farther from its centroid than nearly all taught texts
of that language and of about its length do, or when it has no letters. Short texts share few
trigrams with any centroid, so each length has a limit of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.llm.texts import chunks, flat_bytes, mixed, read_table

DIMENSIONS = 4096
UNKNOWN = "und"
BLANKS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
CHUNK = 1 << 20
#: Lengths are told apart by the power of two in a text's count of trigrams, cosines to a thousandth.
LENGTHS, STEPS = 32, 1000
SHORTEST = 8


@dataclass
class Model:
    """Unit centroids with their languages, the smallest cosine accepted for each length, and term weights."""

    languages: list[str]
    centroids: np.ndarray
    accepted: np.ndarray
    weights: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of hashed trigram counts per text; trigrams may begin or end, but not cross, a word."""
    joined = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", " ")
    data, limits = flat_bytes(joined)
    data = np.frombuffer(b" " + data.tobytes().translate(BLANKS), np.uint8).astype(np.uint64)
    middle = np.flatnonzero(data[1:-1] != 0x20) + 1
    grams = data[middle - 1] | data[middle] << np.uint64(8) | data[middle + 1] << np.uint64(16)
    row = np.searchsorted(limits, middle - 1, side="right") - 1
    cell = row * DIMENSIONS + (mixed(grams + np.uint64(1)) % np.uint64(DIMENSIONS)).astype(np.int64)
    return np.bincount(cell, minlength=len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of up to ``k`` groups of unit vectors by cosine; starts are mutually far apart."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centroids)) if (nearest == i).any()])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int64)


def own_cosines(docs: DataFrame, model: Model) -> dict[str, np.ndarray]:
    """For each language, how many labelled texts have each length class and cosine to their own centroids.

    Beside every whole text count its beginnings of 8, 16, 32 ... characters, so that short
    lengths are known even where hardly any whole text is short.
    """
    names = sorted(set(model.languages))
    owner = np.array([names.index(lang) for lang in model.languages])

    def cells(texts: pa.Array, lang: np.ndarray) -> np.ndarray:
        counts = trigram_counts(texts)
        cosine = unit_vectors(counts, model.weights) @ model.centroids.T
        own = np.where(owner == lang[:, None], cosine, 0).max(axis=1).clip(0, 1)
        cell = (lang * LENGTHS + length_class(counts)) * (STEPS + 1) + (own * STEPS).astype(np.int64)
        return cell[counts.any(axis=1)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            lang = pc.index_in(batch.column("lang"), pa.array(names, pa.string()))
            texts = batch.column("text").filter(lang.is_valid())
            lang = lang.drop_null().to_numpy().astype(np.int64)
            found, size = [cells(texts, lang)], SHORTEST
            length = pc.utf8_length(texts).to_numpy()
            while (longer := length > size).any():
                texts, lang, length = texts.filter(pa.array(longer)), lang[longer], length[longer]
                found.append(cells(pc.utf8_slice_codeunits(texts, 0, size), lang))
                size *= 2
            cell, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    table = np.zeros(len(names) * LENGTHS * (STEPS + 1), np.int64)
    for cell, n in docs.select("text", "lang").mapInArrow(read, "cell bigint, n bigint").groupBy("cell").agg(
            F.sum("n")).collect():
        table[cell] = n
    return dict(zip(names, table.reshape(-1, LENGTHS, STEPS + 1)))


def limits(seen: np.ndarray, quantile: float) -> np.ndarray:
    """The cosine at the quantile of each length class; classes with few texts count shorter ones in.

    Texts shorter than any that was seen have the limit 0.
    """
    found = np.zeros(len(seen))
    for i in range(len(seen)):
        first = i
        while first and seen[first:i + 1].sum() * quantile < 1:
            first -= 1
        below = np.cumsum(seen[first:i + 1].sum(axis=0))
        if below[-1]:
            found[i] = np.searchsorted(below, quantile * below[-1], side="right") / STEPS
    return found


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, max_per_language: int = 800, clusters: int = 3,
          quantile: float = 0.005) -> Model:
    """Fit a model on labelled documents outside the held-out fifth.

    At most ``max_per_language`` documents of each language shape its centroids, chosen by a hash
    of their ids. All of them set the limits: the share ``quantile`` with the smallest cosines of a
    language and length class lies below what is accepted.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, LENGTHS)), np.ones(DIMENSIONS, np.float32))
    # A generous share by hash first, so that the exact choice below ranks few rows.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * max_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    ranked = labelled.where(draw < share[F.col("lang")] * (1 << 20)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            counts = np.minimum(trigram_counts(batch.column("text")), 65535).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([row.tobytes() for row in counts], pa.binary())], ["lang", "counts"])

    rows = ranked.where(F.col("rank") <= max_per_language).select("text", "lang").mapInArrow(
        read, "lang string, counts binary").orderBy("lang", "counts").collect()
    label = np.array([r.lang for r in rows], object)
    counts = np.frombuffer(b"".join(r.counts for r in rows), "<u2").reshape(-1, DIMENSIONS)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = unit_vectors(counts, weights)
    languages, centroids = [], []
    for lang in sorted(sizes):
        own = vectors[(label == lang) & (counts.sum(axis=1) > 0)]
        if len(own):
            found = cluster(own, clusters)
            languages += [lang] * len(found)
            centroids.append(found)
    model = Model(languages, np.concatenate(centroids or [np.zeros((0, DIMENSIONS), np.float32)]),
                  np.zeros((len(languages), LENGTHS)), weights)
    if languages:
        accepted = {lang: limits(seen, quantile) for lang, seen in own_cosines(labelled, model).items()}
        model.accepted = np.array([accepted[lang] for lang in languages])
    return model


def predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine to the nearest centroid, and whether the text is accepted."""
    letters = has_letter(texts)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), letters
    counts = trigram_counts(texts)
    cosine = unit_vectors(counts, model.weights) @ model.centroids.T
    nearest = np.argmax(cosine, axis=1)
    score = np.where(letters, np.clip(cosine.max(axis=1).astype(np.float64), 0, 1), 0)
    found = [model.languages[i] if known else UNKNOWN for i, known in zip(nearest, letters)]
    return found, score, letters & (score >= model.accepted[nearest, length_class(counts)])


def small_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=CHUNK):
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every document, from its whole text alone.

    Null texts and texts without letters are ``und`` with score 0; so is everything when the
    model was trained without labelled rows, and then only letters decide acceptance.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = predict(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found)], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        read, "doc_id bigint, lang_pred string, score double, accepted boolean")


def in_known_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The rows whose texts the model accepts, with all their columns."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            yield batch.filter(pa.array(predict(model, batch.column("text"))[2]))

    return docs.mapInArrow(read, docs.schema)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, and whether training could not see it."""
    docs = read_table(spark, source_dir, "documents")
    return identify(docs, train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
