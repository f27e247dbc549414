"""Byte-level byte-pair encoding and decoding of whole documents.

Texts are cut into pieces (words with their leading blank, numbers, runs of symbols, runs of
white space, English contractions) without a regular expression. Each code point has a
class; each class is a transition function over eight scanner states. Functions compose
associatively, so equal blocks of the text are composed side by side with numpy, the block
results are chained, and a second pass marks where pieces start. Only distinct pieces
are merged by the vocabulary's ranks; all others are copied from them.

An encoded document keeps the byte offset of every token, so that decoding writes all
tokens to their places at once and any run of tokens can be cut out of a text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import PrefixHash, chunks, read_table

LETTER, NUMBER, SYMBOL, SHORT, LONG, BLANK, LAST_SPACE, SPACE, LIMIT = range(9)
FRESH, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, AFTER_BLANK, IN_SPACE, ONE_MORE, TWO_MORE = range(8)
SCHEMA = "doc_id bigint, ids binary, offsets binary"
DECODED = "doc_id bigint, ids binary, body binary"


def scanner() -> tuple[np.ndarray, np.ndarray]:
    """For each (state, class): the next state, and whether a piece starts at the character."""
    step = np.zeros((8, 9), np.uint8)
    starts = np.ones((8, 9), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (SYMBOL, IN_SYMBOLS)):
        step[:, kind] = inside
        starts[[inside, AFTER_BLANK], kind] = False
    # An apostrophe opens a contraction only where a piece can start; else it is a symbol.
    step[:, SHORT], step[:, LONG] = ONE_MORE, TWO_MORE
    for kind in (SHORT, LONG):
        step[[IN_SYMBOLS, AFTER_BLANK], kind] = IN_SYMBOLS
        starts[[IN_SYMBOLS, AFTER_BLANK], kind] = False
    step[:, BLANK] = AFTER_BLANK
    step[:, LAST_SPACE] = FRESH
    step[:, SPACE] = IN_SPACE
    starts[IN_SPACE, SPACE] = False
    step[:, LIMIT] = FRESH
    step[ONE_MORE], step[TWO_MORE] = FRESH, ONE_MORE
    starts[[ONE_MORE, TWO_MORE]] = False
    return step, starts


def code_point_classes() -> np.ndarray:
    """Letter, number, space or symbol for every code point."""
    import regex

    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(0x110000, SYMBOL, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for run in regex.finditer(pattern, every):
            table[run.start():run.end()] = kind
    return table


def classify(codes: np.ndarray, limits: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Classes of the characters, which for spaces and apostrophes depend on what follows."""
    kinds = classes[codes]
    kinds[limits] = LIMIT
    following = np.append(kinds[1:], LIMIT)
    last = (kinds == SPACE) & (following != SPACE) & (following != LIMIT)
    kinds[last] = np.where(codes[last] == ord(" "), BLANK, LAST_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    padded = np.append(codes, [0, 0])
    first, second = padded[marks + 1], padded[marks + 2]
    kinds[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    two = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (first == ord(a)) & (second == ord(b))
    kinds[marks[two]] = LONG
    return kinds


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions where pieces start, by a blocked scan of transition functions."""
    step, starts = scanner()
    n = len(kinds)
    length = max(1, int(np.sqrt(n) / 2))
    blocks = -(-n // length)
    padded = np.full(blocks * length, LIMIT, np.uint8)
    padded[:n] = kinds
    columns = np.ascontiguousarray(padded.reshape(blocks, length).T)
    flat_step, flat_starts = step.ravel(), starts.ravel()
    composed = np.repeat(np.arange(8, dtype=np.uint8)[:, None], blocks, axis=1)
    for column in columns:
        composed = flat_step[composed * np.uint8(9) + column]
    state = np.empty(blocks, np.uint8)
    current = FRESH
    for b, function in enumerate(composed.T.tolist()):
        state[b] = current
        current = function[current]
    found = np.empty((length, blocks), bool)
    for i, column in enumerate(columns):
        at = state * np.uint8(9) + column
        found[i] = flat_starts[at]
        state = flat_step[at]
    return np.flatnonzero(found.T.ravel()[:n])


def split_pieces(texts: list[str], classes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts as UTF-8 with a newline behind each, where pieces start, and which pieces are those newlines."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    limits = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(classify(codes, limits, classes))
    widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    return joined.encode(), (np.cumsum(widths) - widths)[starts], np.searchsorted(starts, limits)


def distinct_pieces(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One piece for each different content, and for every piece which of those it equals.

    Pieces are grouped by hash and then compared byte by byte; one that differs from its group's
    first piece stands for itself.
    """
    which, found = pd.factorize(PrefixHash(data + np.uint64(1)).of(starts, stops))
    first = np.empty(len(found), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    sizes = stops - starts
    source = np.arange(len(data)) + np.repeat(starts[first][which] - starts, sizes)
    differs = np.logical_or.reduceat(data != data[np.minimum(source, len(data) - 1)], starts)
    alone = np.flatnonzero(differs | (sizes != sizes[first][which]))
    which[alone] = len(first) + np.arange(len(alone))
    return np.append(first, alone), which


class PieceCache(dict):
    """Encoded pieces, made on first use and dropped all at once when ``limit`` are held."""

    def __init__(self, encode: Callable[[bytes], Sequence[int]], limit: int = 100_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.classes = code_point_classes()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        self[piece] = made = array("I", self.encode(piece)).tobytes()
        return made


def encode_texts(texts: list[str], cache: PieceCache) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts end to end, and where each text's ids end."""
    body, starts, limits = split_pieces(texts, cache.classes)
    stops = np.append(starts[1:], len(body))
    first, which = distinct_pieces(np.frombuffer(body, np.uint8), starts, stops)
    encoded = [cache[body[a:b]] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
    sizes = np.array([len(ids) // 4 for ids in encoded])
    counts = sizes[which]
    counts[limits] = 0
    ends = np.cumsum(counts)
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends + counts, counts) + np.arange(ends[-1])
    return np.frombuffer(b"".join(encoded), np.uint32)[source], ends[limits]


def binary_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per text: its part of ``values``, as little-endian 32-bit integers."""
    limits = np.append(0, ends * 4).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(limits), pa.py_buffer(np.ascontiguousarray(values, "<u4"))])


def piece_merger(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """Encoder of one piece: merges its bytes by rank, never across pieces."""
    import tiktoken

    pieces = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return lambda piece: pieces.encode_ordinary(piece.decode())


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids, offsets) of batches with doc_id and text."""
    sizes = np.zeros(max(ranks.values()) + 1, np.uint32)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    cache = PieceCache(piece_merger(ranks))
    for batch in chunks(batches):
        ids, ends = encode_texts([text or "" for text in batch.column("text").to_pylist()], cache)
        widths = sizes[ids]
        places = np.append(0, np.cumsum(widths, dtype=np.int64))
        starts = np.append(0, ends[:-1])
        offsets = places[:-1] - np.repeat(places[starts], ends - starts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), binary_rows(ids, ends), binary_rows(offsets, ends)], ["doc_id", "ids", "offsets"])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids, body) of encoded batches."""
    tokens = sorted(ranks, key=ranks.get)
    place = np.array([ranks[t] for t in tokens])
    sizes, starts = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
    sizes[place] = [len(t) for t in tokens]
    starts[place] = np.cumsum(sizes[place]) - sizes[place]
    letters = np.frombuffer(b"".join(tokens), np.uint8)
    for batch in chunks_of_ids(batches):
        bodies = []
        for ids, offsets in zip(batch.column("ids").to_pylist(), batch.column("offsets").to_pylist()):
            ids = np.frombuffer(ids, "<u4")
            shift = starts[ids] - np.frombuffer(offsets, "<u4")
            source = np.repeat(shift, sizes[ids])
            bodies.append(letters[source + np.arange(len(source))].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ids"), pa.array(bodies, pa.binary())], ["doc_id", "ids", "body"])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, offsets): token ids and their byte offsets, as little-endian 32-bit integers.

    ``ranks_path`` names the vocabulary on every executor. A null text is encoded like an empty
    one: no tokens. Every row of the input gives one row, repeated and null ids included.
    Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: encode_batches(batches, read_ranks(ranks_path)), SCHEMA)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, body): the decoded bytes of each encoded document."""
    return encoded.select("doc_id", "ids", "offsets").mapInArrow(
        lambda batches: decode_batches(batches, read_ranks(ranks_path)), DECODED)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, body): documents encoded and decoded again in one pass, by one worker per task."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        return decode_batches(encode_batches(batches, ranks), ranks)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(both, DECODED)


def chunks_of_ids(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def rank_file(tokenizer_dir: str | None) -> str:
    """The vocabulary's path; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids, text) per document, ``text`` being decoded from the ids."""
    path = rank_file(tokenizer_dir)
    return round_trip(docs, path).select(
        "doc_id", "ids", F.col("body").cast("string").alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded bytes, per document."""
    path = rank_file(tokenizer_dir)
    return round_trip(docs, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("body", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document."""
    return round_trip_digests(read_table(spark, source_dir, "documents"), tokenizer_dir)
