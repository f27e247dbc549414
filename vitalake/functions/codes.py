"""ICD-10 code formats, normal forms and chapter groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CATEGORY = r"^[A-Z][0-9]{2}$"
_DOTTED = r"^[A-Z][0-9]{2}\.[0-9A-Z]{1,4}$"
_UNDOTTED = r"^[A-Z][0-9]{3,6}$"

# First letter of a normalised code -> chapter group; letters not listed are 'other'.
CHAPTER_GROUPS = {
    "A": "infectious", "B": "infectious",
    "C": "neoplasms", "D": "neoplasms",
    "E": "endocrine",
    "I": "circulatory",
    "J": "respiratory",
    "M": "musculoskeletal",
    "Z": "risk_factors",
}


def _clean(col: Column) -> Column:
    return F.upper(F.trim(col))


def code_format(col: Column) -> Column:
    """'category' (A00), 'dotted' (A00.1), 'undotted' (A001) or 'invalid', on trimmed upper text."""
    t = _clean(col)
    return (
        F.when(t.rlike(_CATEGORY), "category")
        .when(t.rlike(_DOTTED), "dotted")
        .when(t.rlike(_UNDOTTED), "undotted")
        .otherwise("invalid")
    )


def normalize_code(col: Column) -> Column:
    """Normal form: category and dotted kept, a dot inserted after three characters of an
    undotted code, null for anything invalid."""
    t = _clean(col)
    return (
        F.when(t.rlike(_CATEGORY) | t.rlike(_DOTTED), t)
        .when(t.rlike(_UNDOTTED), F.concat(F.substring(t, 1, 3), F.lit("."), F.substring(t, 4, 10)))
    )


def chapter_group(normalized: Column) -> Column:
    """Chapter group of a normalised code; null when the code is null."""
    letter = F.substring(normalized, 1, 1)
    expr = F.when(normalized.isNull(), None)
    for key, group in CHAPTER_GROUPS.items():
        expr = expr.when(letter == key, group)
    return expr.otherwise("other")


def code_category(normalized: Column) -> Column:
    """Three-character category of a normalised code."""
    return F.substring(normalized, 1, 3)
