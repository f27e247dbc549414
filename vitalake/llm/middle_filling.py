"""Fill-in-middle training texts: a document's middle moves behind its prefix and suffix.

A text is a row of units (lines, unless told otherwise). One match of a repeated group covers the
whole text and remembers where every repetition ended, which gives the number of units and the
place of any cut. Two draws from a digest of the document id choose the cuts, so a rerun makes
the same examples.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.texts import read_table

LINE = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 from a digest of the seed and a document id (null: no digits)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def cut_places(unit: str):
    """A column function: the number of units, and the two character offsets that the draws choose."""
    def cut(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        import regex

        # Atomic groups: a long text leaves no places to come back to.
        units = regex.compile(f"((?>{unit}))*+")
        found = []
        for text, *numbers in zip(texts, one, two):
            match = units.fullmatch(text)
            if match is None:
                raise ValueError("the units do not cover a text")
            ends = match.ends(1)
            places = sorted(number % (len(ends) + 1) for number in numbers)
            found.append((len(ends), *(ends[place - 1] if place else 0 for place in places)))
        return pd.DataFrame(found, columns=["n", "start", "stop"])

    return F.pandas_udf(cut, "n bigint, start bigint, stop bigint")


def check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must be found again: none may hold, or run into, another."""
    for a, b in [*permutations(markers, 2), *zip(markers, markers)]:
        if not a or (a is not b and a in b) or any(a.endswith(b[:n]) for n in range(1, len(b))):
            raise ValueError(f"markers {a!r} and {b!r} can overlap")


def middle_last(docs: DataFrame, unit: str = LINE, markers: tuple[str, str, str] = MARKERS, seed: int = 7,
                percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): one training text per document.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain (the text as it
    is: empty and null texts, texts that hold a marker, and those outside ``percent``). ``n`` counts
    units; the two lengths are in characters and null for plain rows. Repeated rows give equal
    results, and other columns are ignored.
    """
    check_markers(markers)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    one, two, used, order = draws(seed, F.col("doc_id"))
    marked = F.lit(False)
    for marker in markers:
        marked |= F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (used % 100 >= percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = texts.select("*", form.alias("form"), cut_places(unit)("text", one, two).alias("cut")).select(
        "doc_id", "text", "form", "cut.*")
    before, behind, inside = map(F.lit, markers)
    prefix = F.concat(before, F.substr("text", F.lit(1), F.col("start")))
    middle = F.concat(inside, F.substr("text", F.col("start") + 1, F.col("stop") - F.col("start")))
    suffix = F.concat(behind, F.substr("text", F.col("stop") + 1))
    cut_text = F.col("form") != "plain"
    return cut.select(
        "doc_id", "n", "form", F.when(cut_text, F.col("start")).alias("prefix_chars"),
        F.when(cut_text, F.col("stop") - F.col("start")).alias("middle_chars"),
        F.when(~cut_text, F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document's text, put together again from a training text and its form."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in markers), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(
        F.concat(second, middle, first))


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's cuts, and digests of its training text and of the text restored from it."""
    made = middle_last(read_table(spark, source_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
