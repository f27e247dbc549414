"""Secrets in texts, found with column expressions only.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Beside them, candidate strings of each character class are scanned with a sliding window: the
counts of the characters in the window change by one character in and one out, and the Shannon
entropy follows from the counts. A candidate whose best window reaches its class's threshold
is reported unless the allow-list knows it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import read_table

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: A shorter run can hold no longer match further on, so the least length is part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"


class CharacterClass(NamedTuple):
    """Candidates of one class: their pattern, alphabet, and entropy in bits that gives them away."""

    name: str
    pattern: str
    alphabet: str
    bits: float


DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass("entropy_hex", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])", DIGITS + "ABCDEFabcdef", 3.0),
    CharacterClass("entropy_base64", r"[A-Za-z0-9+/_=-]{20,}", DIGITS + UPPER + UPPER.lower() + "+/_=-", 3.8),
)
#: Words and compound words, numbers, and universally unique identifiers are no secrets. Letters whose
#: case keeps changing, or seven consonants in a row, make no word: there the entropy decides.
ALLOWED = (r"^(?!.*[a-z][A-Z]{1,3}[a-z]{1,2}[A-Z])(?!.*(?i:[b-df-hj-np-tv-xz]{7}))[A-Za-z_/=-]+$", r"^[0-9+/_=-]+$",
           r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
WINDOW = 20


def spans(text: Column, kind: int, pattern: str, accept: Callable[[Column], Column] | None = None,
          group: int = 0) -> Column:
    """Array of (start, kind, end) of the pattern's matches, in code points.

    Matches follow each other without overlap, so the texts between them give the positions.
    ``accept`` judges the text of ``group``; refused matches still take their place.
    """
    expression = F.lit(pattern)
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, expression, F.lit(0))
    judged = F.regexp_extract_all(text, expression, F.lit(group)) if group else matches
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    pieces = F.zip_with(F.slice(between, 1, F.size(matches)), F.arrays_zip(matches.alias("m"), judged.alias("j")),
                        lambda gap, match: F.struct(
                            F.char_length(gap).alias("gap"), F.char_length(match["m"]).alias("size"),
                            (accept(match["j"]) if accept else F.lit(True)).alias("ok")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["size"]
        one = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["ok"], F.array_append(state["found"], one))
                        .otherwise(state["found"]).alias("found"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The entropy is log2(window) - sum(n * log2(n)) / window over the counts n in the window, so
    one character in and one out change two terms of the sum.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), window), entering), 1, F.size(entering))

    def step(state: Column, move: Column) -> Column:
        def count(place: Column) -> Column:
            return F.when(place > 0, F.get(state["counts"], place - 1)).otherwise(0)

        def changed(n: Column, by: int) -> Column:
            return F.get(terms, n + by) - F.get(terms, n)

        total = state["total"] + changed(count(move["i"]), 1) + F.when(move["o"] > 0, changed(count(move["o"]), -1)).otherwise(0.0)
        counts = F.transform(state["counts"], lambda n, k: n + (k + 1 == move["i"]).cast("int") - (k + 1 == move["o"]).cast("int"))
        # A character that comes in as an equal one goes out changes nothing.
        same = move["i"] == move["o"]
        after = F.when(same, state["total"]).otherwise(total)
        full = state["n"] + 1 >= window
        return F.struct(
            F.when(same, state["counts"]).otherwise(counts).alias("counts"), after.alias("total"), (state["n"] + 1).alias("n"),
            F.when(full, F.greatest(state["best"], math.log2(window) - after / window)).otherwise(state["best"]).alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("n"), F.lit(0.0).alias("best"))
    moves = F.zip_with(entering, leaving, lambda i, o: F.struct(i.alias("i"), o.alias("o")))
    return F.aggregate(moves, start, step, lambda s: s["best"])


def find_secrets(docs: DataFrame, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED,
                 window: int = WINDOW) -> DataFrame:
    """(doc_id, spans): the secrets of every document as (start, kind, end), sorted.

    ``kind`` counts the kinds in the order assign, access, hex and then the character classes.
    Positions are code points, ends exclusive. Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [spans(text, 0, ASSIGN, lambda value: F.char_length(value) >= 12, group=2),
             spans(text, 1, ACCESS), spans(text, 2, HEX)]
    for kind, one in enumerate(classes, 3):
        def unusual(value: Column, one: CharacterClass = one) -> Column:
            known = F.lit(False)
            for pattern in allowed:
                known = known | value.rlike(pattern)
            return F.when(known, F.lit(False)).otherwise(window_entropy(value, one.alphabet, window) >= one.bits)

        found.append(spans(text, kind, one.pattern, unusual))
    return docs.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    names = F.array(*[F.lit(n) for n in ("assign", "access", "hex", *(c.name for c in CLASSES))])

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
