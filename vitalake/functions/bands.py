"""Banding of ages and model confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_band(age: Column, unknown: str | None = None) -> Column:
    """'<65', '65-74', '75-84', else '85+'. A null age lands in '85+' unless ``unknown``
    names a label of its own for it."""
    bands = F.when(age.isNull() & F.lit(unknown is not None), F.lit(unknown))
    return (
        bands.when(age < 65, "<65")
        .when(age.between(65, 74), "65-74")
        .when(age.between(75, 84), "75-84")
        .otherwise("85+")
    )


def confidence_band(confidence: Column) -> Column:
    """'high' above 80, 'medium' 50..80, 'low' below 50, 'unknown' when null."""
    return (
        F.when(confidence.isNull(), "unknown")
        .when(confidence > 80, "high")
        .when(confidence >= 50, "medium")
        .otherwise("low")
    )


def confidence_bucket(confidence: Column) -> Column:
    """Deciles 0, 10, .., 90; a confidence of 100 joins bucket 90."""
    return F.least(F.floor(confidence / 10) * 10, F.lit(90)).cast("int")
