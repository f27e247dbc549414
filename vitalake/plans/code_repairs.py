"""Codes that were probably meant where a claim's diagnosis code is missing or unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.codes import normalize_code
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import stored

# 'Ñ' read in the wrong encoding.
DAMAGED, MEANT = "Ã‘", "Ñ"


def unknown_codes(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """(raw_code, diagnosis, claim_rows) for codes that are null or not in the catalog, even in normal form."""
    counts = claims.groupBy(F.col("CIE10").alias("raw_code"), F.col("DIAGNOSIS").alias("diagnosis")).agg(
        F.count(F.lit(1)).alias("claim_rows"))
    known = catalog.select("code").distinct()
    unmatched = counts.join(known, F.col("raw_code") == F.col("code"), "left_anti")
    return unmatched.withColumn("_normal", normalize_code(F.col("raw_code"))).join(
        known, F.col("_normal") == F.col("code"), "left_anti").drop("_normal")


def shortened(text: Column) -> Column:
    """A text and all texts that lack one of its characters."""
    less = F.transform(F.sequence(F.lit(1), F.length(text)),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, less).otherwise(F.array())))


def within_one_edit(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """(meant, similar_codes): catalog codes that a text becomes by at most one inserted, deleted or replaced character.

    Two such texts always share a text with at most one character less, so an equality join on
    these finds every pair without comparing all texts with all codes.
    """
    longest = catalog.agg(F.max(F.length("code"))).first()[0] or 0
    texts = codes.select("meant").where(F.length("meant") <= longest + 1).distinct()
    index = catalog.select("code").distinct().withColumn("key", F.explode(shortened(F.col("code"))))
    pairs = texts.withColumn("key", F.explode(shortened(F.col("meant")))).join(index, "key").where(F.levenshtein("meant", "code") <= 1)
    return pairs.groupBy("meant").agg(F.array_sort(F.collect_set("code")).alias("similar_codes"))


def plain_name(name: str) -> Column:
    return F.replace(F.upper(F.trim(F.col(name))), F.lit(DAMAGED), F.lit(MEANT))


def code_repairs(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per unknown code and diagnosis text: catalog codes with that description, and codes spelt almost alike."""
    catalog = catalog.where(F.col("code").isNotNull())
    meant = F.coalesce(normalize_code(F.col("raw_code")), F.upper(F.trim("raw_code")))
    unknown = stored(unknown_codes(claims, catalog).withColumns({"meant": meant, "name": plain_name("diagnosis")}), "unknown-codes")
    described = catalog.select(plain_name("name").alias("name"), "code").join(
        unknown.select("name").distinct(), "name", "left_semi").groupBy("name").agg(
        F.array_sort(F.collect_set("code")).alias("described_codes"))
    none = F.array().cast("array<string>")
    return unknown.join(described, "name", "left").join(within_one_edit(unknown, catalog), "meant", "left").select(
        "raw_code", "diagnosis", "claim_rows", F.coalesce("described_codes", none).alias("described_codes"),
        F.coalesce("similar_codes", none).alias("similar_codes"))


def suggest_code_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probable codes for all claims without a known one."""
    return code_repairs(read_raw(spark, source_dir, "claims"), read_raw(spark, source_dir, "pathologies"))
