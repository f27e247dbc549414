"""Operators that split hot keys give the same answers as brute force when one member holds
a third of all rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitalake.operators.intervals import merge_ranges
from vitalake.plans.claims import repeat_claims
from vitalake.plans.timeline import journey
from vitalake.plans.visits import conversion

BASE = dt.date(2020, 1, 1)


def _events(spark, n=3000):
    # Made-up events: member 1 holds every third row, spread over several years; some dates are null.
    rows = []
    for i in range(n):
        member = 1 if i % 3 == 0 else 2 + i % 50
        date = None if i % 97 == 0 else BASE + dt.timedelta(days=(i * 37) % 1500)
        rows.append((member, i + 1, ["CONSULTA", "SINIESTRO", "INICIO_MEMBRESIA"][i % 3], date))
    return spark.createDataFrame(rows, "member_id bigint, interaction_key bigint, interaction_type string, "
                                       "interaction_date date")


def test_journey_matches_plain_window(spark):
    ev = _events(spark)
    w = Window.partitionBy("member_id").orderBy(F.col("interaction_date").asc_nulls_last(), "interaction_key")
    plain = ev.select("member_id", "interaction_key", "interaction_type", "interaction_date",
                      F.row_number().over(w).cast("bigint").alias("event_seq"),
                      F.lag("interaction_type").over(w).alias("prev_interaction_type"),
                      F.datediff("interaction_date", F.lag("interaction_date").over(w)).cast("bigint")
                      .alias("days_since_prev"))
    salted = journey(ev)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_repeat_claims_match_brute_force(spark):
    rows = [(f"C{i:05d}", 500 if i % 3 == 0 else 600 + i % 40, "J06.9" if i % 2 else "A01",
             BASE + dt.timedelta(days=(i * 7) % 900)) for i in range(2500)]
    winners = spark.createDataFrame(rows, "claim_id string, certificate_number bigint, cie10_code string, "
                                          "occurrence_date date")
    got = repeat_claims(winners)
    a, b = winners.alias("a"), winners.alias("b")
    pairs = a.join(b, (F.col("a.certificate_number") == F.col("b.certificate_number"))
                   & (F.col("a.cie10_code") == F.col("b.cie10_code"))
                   & (F.datediff("a.occurrence_date", "b.occurrence_date").between(0, 30))
                   & ((F.col("b.occurrence_date") < F.col("a.occurrence_date"))
                      | (F.col("b.claim_id") < F.col("a.claim_id")))).select(
        F.col("a.claim_id").alias("claim_id"), F.col("a.certificate_number").alias("certificate_number"),
        F.col("a.cie10_code").alias("cie10_code"), F.col("a.occurrence_date").alias("occurrence_date"),
        F.col("b.claim_id").alias("prior_claim_id"),
        F.datediff("a.occurrence_date", "b.occurrence_date").cast("bigint").alias("days_since_prior"))
    nearest = pairs.withColumn("r", F.row_number().over(
        Window.partitionBy("claim_id").orderBy("days_since_prior", "prior_claim_id"))).where("r = 1").drop("r")
    assert got.count() > 100
    assert got.exceptAll(nearest).count() == 0 and nearest.exceptAll(got).count() == 0


def test_conversion_matches_brute_force(spark):
    visits = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else 2 + i % 30, BASE + dt.timedelta(days=(i * 11) % 700), ["A", " b", None][i % 3])
         for i in range(1500)], "consulta_id bigint, member_id bigint, consultation_date date, specialty string")
    members = spark.createDataFrame([(m, 1000 + m) for m in range(1, 40)], "member_id bigint, certificate_number bigint")
    winners = spark.createDataFrame(
        [(1000 + (1 if i % 3 == 0 else 2 + i % 30), BASE + dt.timedelta(days=(i * 13) % 720)) for i in range(900)],
        "certificate_number bigint, occurrence_date date")
    got = conversion(visits, members, winners)
    c = winners.join(members, "certificate_number")
    conv = visits.alias("v").join(c.alias("c"), (F.col("v.member_id") == F.col("c.member_id")) & F.datediff(
        "c.occurrence_date", "v.consultation_date").between(0, 30), "left_semi").select("consulta_id").withColumn(
        "x", F.lit(True))
    want = visits.join(conv, "consulta_id", "left").groupBy(F.upper(F.trim("specialty")).alias("specialty")).agg(
        F.count_distinct("consulta_id").alias("visits"),
        F.count_distinct(F.when(F.col("x"), F.col("consulta_id"))).alias("converted")).withColumn(
        "rate", F.col("converted") / F.col("visits"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_range_merge_matches_single_round(spark):
    rows = [(1 if i % 3 == 0 else 2 + i % 20, BASE + dt.timedelta(days=(i * 53) % 2000),
             BASE + dt.timedelta(days=(i * 53) % 2000 + 30 + i % 200)) for i in range(2000)]
    terms = spark.createDataFrame(rows, "member_id bigint, start_date date, end_date date")
    got = merge_ranges(terms, "member_id", F.col("start_date"), F.col("end_date"))
    w = Window.partitionBy("member_id").orderBy("start_date", "end_date")
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = terms.withColumn("s", F.sum((reach.isNull() | (F.col("start_date") > reach)).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    want = flagged.groupBy("member_id", "s").agg(F.min("start_date").alias("start"), F.max("end_date").alias("end"),
                                                 F.count(F.lit(1)).alias("n")).drop("s")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_components_of_a_long_chain_and_a_hot_value(spark):
    from vitalake.operators.components import min_label_components

    # Made-up links: members 1..400 form one chain (i shares a value with i+1), members
    # 1000..1299 all share one value, members 2000.. are alone.
    links = [(i, f"c:{i}") for i in range(1, 401)] + [(i + 1, f"c:{i}") for i in range(1, 400)]
    links += [(i, "e:shared") for i in range(1000, 1300)]
    nodes = list(range(1, 401)) + list(range(1000, 1300)) + list(range(2000, 2050))
    comp = min_label_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                                spark.createDataFrame(links, "node bigint, value string"))
    got = {r.node: r.component for r in comp.collect()}
    by_value = {}
    for n, v in links:
        by_value.setdefault(v, []).append(n)
    neighbours = {n: set() for n in nodes}
    for group in by_value.values():
        for n in group:
            neighbours[n].update(group)
    want = {}
    for start in nodes:
        if start in want:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in neighbours[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        for n in seen:
            want[n] = min(seen)
    assert got == want


def test_diagnosis_statistics_with_a_hot_code(spark):
    import datetime as dt

    from vitalake.plans.gold import diagnosis_dimension

    # Made-up occurrences: code J06.9 holds a third of all claims.
    members = spark.createDataFrame([(m, 5000 + m, 40 + m % 50, None) for m in range(1, 300)],
                                    "member_id bigint, certificate_number bigint, age bigint, birth_date date")
    claims = spark.createDataFrame(
        [("J06.9" if i % 3 == 0 else f"A{i % 40:02d}", 5000 + 1 + i % 320, BASE + dt.timedelta(days=i % 900))
         for i in range(6000)], "cie10_code string, certificate_number bigint, occurrence_date date")
    catalog = spark.createDataFrame([("J06.9", "RESFRIADO")] + [(f"A{i:02d}", f"N{i}") for i in range(40)],
                                    "cie10_code string, diagnosis_name string")
    got = diagnosis_dimension(catalog, claims, None, members, dt.datetime(2025, 10, 1))
    occ = claims.join(members, "certificate_number", "left")
    want = occ.groupBy("cie10_code").agg(
        F.count_distinct("member_id").alias("total_patients"), F.count("member_id").alias("total_occurrences"),
        F.min("age").alias("min_age_at_diagnosis"), F.max("age").alias("max_age_at_diagnosis"),
        F.min("occurrence_date").alias("first_occurrence_date"), F.max("occurrence_date").alias("last_occurrence_date"))
    cols = ["cie10_code", "total_patients", "total_occurrences", "min_age_at_diagnosis", "max_age_at_diagnosis",
            "first_occurrence_date", "last_occurrence_date"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
