"""Forecast of each member's claim cost for a year, from what was known when the year began.

A linear regression learns how cost follows from a member's history: features as of one year before
the cutoff are paired with the cost of the year that followed. The same features as of the cutoff
then give the forecast. Both steps see only claims booked, visits recorded and terms begun
before their day; a claim corrected later counts with its amount of that time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.amounts import AMOUNT_TYPE, parse_amount
from vitalake.functions.dates import completed_age, iso_date
from vitalake.plans.claims import claim_winners
from vitalake.sources.raw import read_raw
from vitalake.sources.warehouse import run_folder, stored

CUTOFF = dt.date(2024, 10, 1)
FEATURES = ["claims_a_year", "paid_a_year", "recent_claims", "recent_paid", "visits_a_year", "recent_visits",
            "terms_a_year", "covered", "age", "age_unknown"]


def years_later(day: dt.date, years: int) -> dt.date:
    """The same day of another year; 29 February becomes 1 March where there is none."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return dt.date(day.year + years, 3, 1)


def booked_before(claims: DataFrame, day: dt.date) -> DataFrame:
    """(certificate_number, occurred, paid): the claims as the books had them when the month of ``day`` began."""
    booked = claims.where(F.col("CVE_MES").rlike("^[0-9]{6}$") & (F.col("CVE_MES") < day.strftime("%Y%m")))
    return claim_winners(booked).where("certificate_number is not null and occurrence_date is not null").select(
        "certificate_number", F.col("occurrence_date").alias("occurred"), F.coalesce(parse_amount("PAGOS"), F.lit(0)).alias("paid"))


def cost_between(claims: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(certificate_number, cost) of claims that occurred from ``start`` until before ``end``."""
    return claims.where((F.col("occurred") >= F.lit(start)) & (F.col("occurred") < F.lit(end))).groupBy("certificate_number").agg(
        F.sum("paid").cast(AMOUNT_TYPE).alias("cost"))


def member_history(members: DataFrame, claims: DataFrame, visits: DataFrame, terms: DataFrame, day: dt.date) -> DataFrame:
    """One row of features per row of ``members``, from what was known when ``day`` began.

    ``claims`` come from :func:`booked_before`. Counts and money are per year since the first known
    claim, so that histories of different length compare. Each source is grouped before it meets the members.
    """
    since = F.lit(years_later(day, -1))
    known = claims.where(F.col("occurred") < F.lit(day))
    first = known.agg(F.min("occurred")).first()[0] or years_later(day, -1)
    years = max((day - first).days / 365.25, 1.0)
    recent = F.col("occurred") >= since
    billed = known.groupBy("certificate_number").agg(
        (F.count(F.lit(1)) / years).alias("claims_a_year"), (F.sum("paid").cast("double") / years).alias("paid_a_year"),
        F.count_if(recent).alias("recent_claims"), F.sum(F.when(recent, F.col("paid"))).cast("double").alias("recent_paid"))
    seen = visits.where(F.col("recorded_at") < F.lit(day).cast("timestamp")).select("id", "certificate_number", "recorded_at").distinct().groupBy(
        F.col("certificate_number").alias("member_id")).agg(
        (F.count(F.lit(1)) / years).alias("visits_a_year"), F.count_if(F.col("recorded_at") >= since).alias("recent_visits"))
    start, end = iso_date("fecha_inicio_vigencia"), iso_date("fecha_fin_periodo")
    insured = terms.where(start < F.lit(day)).groupBy(F.col("certificate_number").alias("member_id")).agg(
        (F.count_distinct("id") / years).alias("terms_a_year"), F.max((end > F.lit(day)).cast("int")).alias("covered"))
    joined = members.join(billed, "certificate_number", "left").join(seen, "member_id", "left").join(insured, "member_id", "left")
    age = completed_age(F.col("birth_date"), F.lit(day))
    return joined.withColumns({"age": age, "age_unknown": age.isNull().cast("int")}).select(
        "member_id", "certificate_number", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def train(examples: DataFrame) -> PipelineModel:
    """A regression from features to ``cost``; a little shrinkage keeps the weights of related features steady."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(labelCol="cost", regParam=0.1, elasticNetParam=0.0, predictionCol="forecast"),
    ]).fit(examples)


def forecast(members: DataFrame, claims: DataFrame, visits: DataFrame, terms: DataFrame, model_dir: str,
             cutoff: dt.date = CUTOFF) -> DataFrame:
    """(member_id, expected_paid) per member; the trained model is stored in ``model_dir``."""
    before = years_later(cutoff, -1)
    books = stored(booked_before(claims, cutoff), "claims-at-cutoff")
    target = cost_between(books, before, cutoff)
    examples = member_history(members, booked_before(claims, before), visits, terms, before).join(
        target, "certificate_number", "left").withColumn("cost", F.coalesce(F.col("cost").cast("double"), F.lit(0.0)))
    examples = stored(examples, "cost-examples")
    if examples.isEmpty():
        return members.select("member_id", F.lit(0.0).alias("expected_paid"))
    train(examples).write().save(model_dir)
    found = PipelineModel.load(model_dir).transform(member_history(members, books, visits, terms, cutoff))
    return found.select("member_id", F.greatest("forecast", F.lit(0.0)).alias("expected_paid"))


def member_cost_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date = CUTOFF, model_dir: str | None = None) -> DataFrame:
    """Expected cost of every member for the year from ``cutoff``, beside what the year really cost."""
    raw = {n: read_raw(spark, source_dir, n) for n in ("certificates", "claims", "consultations", "terms")}
    members = raw["certificates"].select(
        F.col("id").alias("member_id"), F.col("numero_certificado").alias("certificate_number"),
        iso_date("fecha_nacimiento").alias("birth_date"))
    expected = forecast(members, raw["claims"], raw["consultations"], raw["terms"], model_dir or run_folder(spark, "cost-model"), cutoff)
    occurred = claim_winners(raw["claims"]).select(
        "certificate_number", F.col("occurrence_date").alias("occurred"), parse_amount("PAGOS").alias("paid"))
    actual = members.join(cost_between(occurred, cutoff, years_later(cutoff, 1)), "certificate_number", "left").select(
        "member_id", F.coalesce("cost", F.lit(0)).cast(AMOUNT_TYPE).alias("actual_paid"))
    return expected.join(actual, "member_id")
