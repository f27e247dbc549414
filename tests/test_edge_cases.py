"""Hand-built rows for the rules most likely to go wrong: dates, ages, keys, joins, replies, checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vitalake.functions.amounts import parse_amount
from vitalake.functions.bands import age_band
from vitalake.functions.dates import claim_date, completed_age, day_of_week_sunday0
from vitalake.operators.keys import sequence_key
from vitalake.operators.quality import orphan_keys, repeated_value_count
from vitalake.plans import coverage, gold, inference, silver
from vitalake.sources.schemas import CERTIFICATES, CLAIMS, PATHOLOGIES, TERMS

RUN_TS = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 10, 1)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_claim_dates_accept_serials_and_day_month_year(spark):
    rows = one_column(spark, ["45491", "5/1/2020", " 05/01/2020 ", "1", "2958465"]).select(claim_date("v")).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 7, 18), dt.date(2020, 1, 5), dt.date(2020, 1, 5),
                                    dt.date(1899, 12, 31), dt.date(9999, 12, 31)]


def test_claim_dates_reject_everything_else(spark):
    bad = ["31/02/2020", "2020-01-05", "05/01/20", "40000.6", "20200105", "", "   ", None, "0", "2958466",
           "005/01/2020", "4e4", "-5"]
    assert all(r[0] is None for r in one_column(spark, bad).select(claim_date("v")).collect())


def test_bad_birth_date_fails_the_job(spark):
    certs = spark.createDataFrame([(1, "A", None, None, None, "x", 100, "M")], CERTIFICATES)
    with pytest.raises(PySparkException):
        silver.clean_members(certs.withColumns({"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("c")})).collect()


def test_ages_bands_and_weekdays(spark):
    df = spark.createDataFrame([(dt.date(1960, 12, 31), dt.date(2025, 10, 1)), (dt.date(1950, 6, 1), dt.date(2020, 1, 1)),
                                (dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1))],
                               "b date, on date")
    calendar = df.select((F.year("on") - F.year("b")).alias("a")).collect()
    assert calendar[0].a == 65
    done = [r[0] for r in df.select(completed_age(F.col("b"), F.col("on"))).collect()]
    assert done == [64, 69, 0, 1]
    bands = one_column(spark, [64, 65, 74, 75, 84, 85, None], "int").select(age_band(F.col("v"))).collect()
    assert [r[0] for r in bands] == ["<65", "65-74", "65-74", "75-84", "75-84", "85+", "85+"]
    labelled = one_column(spark, [64, None], "int").select(age_band(F.col("v"), "unknown")).collect()
    assert [r[0] for r in labelled] == ["<65", "unknown"]
    sunday = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date").select(day_of_week_sunday0(F.col("d")))
    assert sunday.first()[0] == 0


def test_term_duration(spark):
    terms = spark.createDataFrame([(1, 1, "2024-02-01", "2024-03-01"), (2, 1, "2024-03-01", "2024-02-01"),
                                   (3, 1, "2024-03-01", None)], TERMS)
    out = silver.clean_terms(terms.withColumns({"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("t")}))
    assert [r.duration_days for r in out.orderBy("term_id").collect()] == [29, -29, None]


def test_amounts(spark):
    vals = [" 12.345 ", "-700 ", "1234,5", "2819,89", "0", "", "abc", None]
    got = [r[0] for r in one_column(spark, vals).select(parse_amount("v")).collect()]
    from decimal import Decimal
    assert got == [Decimal("12345.00"), Decimal("-700.00"), Decimal("1234.50"), Decimal("2819.89"),
                   Decimal("0.00"), None, None, None]


def test_sequence_key_is_gap_free_in_text_order_with_null_dates_last(spark):
    d = dt.date(2024, 1, 1)
    events = spark.createDataFrame(
        [("CONSULTA", "9", d), ("CONSULTA", "10", d), ("INICIO_MEMBRESIA", "10", d), ("CONSULTA", "1", None)],
        "interaction_type string, interaction_id string, interaction_date date")
    order = [F.col("interaction_date").asc_nulls_last(), F.col("interaction_id"), F.col("interaction_type")]
    keyed = sequence_key(events, order, "k", partitions=3).orderBy("k").collect()
    assert [(r.k, r.interaction_type, r.interaction_id) for r in keyed] == [
        (1, "CONSULTA", "10"), (2, "INICIO_MEMBRESIA", "10"), (3, "CONSULTA", "9"), (4, "CONSULTA", "1")]


def test_sequence_key_matches_row_number_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    keyed = sequence_key(df, [F.col("a"), F.col("b")], "k", partitions=13)
    ranks = keyed.select("k", F.row_number().over(__import__("pyspark.sql").sql.Window.orderBy("a", "b")).alias("rn"))
    assert ranks.where("k != rn").count() == 0
    assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 5000, 5000)


def _members(spark, rows):
    certs = spark.createDataFrame(rows, CERTIFICATES).withColumns(
        {"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("certificates.parquet")})
    return silver.clean_members(certs, AS_OF)


def _claims(spark, rows):
    full = [(cid, None, code, None, occ, None, None, None, None, None, None, None, None, "202001", "31/01/2020",
             "PAGO DIRECTO", "P", cert) for cid, code, occ, cert in rows]
    raw = spark.createDataFrame(full, CLAIMS).withColumns(
        {"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("claims.parquet")})
    return silver.clean_claims(raw)


def _catalog(spark, rows):
    raw = spark.createDataFrame(rows, PATHOLOGIES).withColumns(
        {"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("pathologies.parquet")})
    return silver.clean_catalog(raw)


def test_shared_certificate_multiplies_claim_events(spark):
    members = _members(spark, [(1, "A", None, None, None, "1950-06-01", 500, "M"),
                               (2, "B", None, None, None, "1960-01-01", 500, "F")])
    claims = _claims(spark, [("AAA-00001", "J06.9", "01/01/2020", 500), ("AAA-00002", "J06.9", "02/01/2020", 999)])
    empty_visits = spark.createDataFrame([], "consulta_id bigint, member_id bigint, consultation_date date, "
                                             "specialty string, doctor_id string, closure_json string, "
                                             "_ingested_at timestamp, _source_file string")
    empty_terms = spark.createDataFrame([], "term_id bigint, member_id bigint, start_date date, end_date date, "
                                            "duration_days bigint, _ingested_at timestamp, _source_file string")
    fact = gold.clinical_interactions(empty_visits, claims, empty_terms, members)
    rows = fact.orderBy("interaction_key").collect()
    assert [(r.interaction_id, r.member_id) for r in rows] == [("AAA-00001", 1), ("AAA-00001", 2), ("AAA-00002", None)]


def test_diagnosis_dimension_statistics(spark):
    members = _members(spark, [(1, "A", None, None, None, "1955-01-01", 501, "M"),
                               (2, "B", None, None, None, "1945-01-01", 502, "F"),
                               (3, "C", None, None, None, "1950-06-01", 503, "F")])
    claims = _claims(spark, [
        ("AAA-00001", "A01", "01/01/2020", 501), ("AAA-00002", "A01", "01/02/2020", 501),
        ("AAA-00003", "A01", "01/03/2020", 502),
        ("AAA-00004", "B01", "05/05/2019", 999),
        ("AAA-00005", "B123", "01/01/2020", 503),
        ("AAA-00006", "C01", "01/01/2020", 503),
    ])
    catalog = _catalog(spark, [(1, "A01", "ALPHA"), (2, "B01", "BETA"), (3, "B12.3", "BETA SUB"), (4, "D01", "UNUSED"),
                               (5, "C01", "GAMMA"), (6, "C01", "Gamma"), (7, None, "NO CODE")])
    dim = {(r.cie10_code, r.diagnosis_name): r
           for r in gold.diagnosis_dimension(catalog, claims, None, members, RUN_TS).collect()}
    a = dim[("A01", "ALPHA")]
    assert (a.total_patients, a.total_occurrences, a.avg_age_at_diagnosis, a.min_age_at_diagnosis,
            a.max_age_at_diagnosis) == (2, 3, 73.3, 70, 80)
    orphan = dim[("B01", "BETA")]
    assert (orphan.total_patients, orphan.total_occurrences, orphan.avg_age_at_diagnosis) == (0, 0, None)
    assert orphan.first_occurrence_date == dt.date(2019, 5, 5)
    assert dim[("B12.3", "BETA SUB")].total_occurrences == 0
    unused = dim[("D01", "UNUSED")]
    assert (unused.total_patients, unused.first_occurrence_date) == (0, None)
    assert dim[("C01", "GAMMA")].total_patients == dim[("C01", "Gamma")].total_patients == 1
    assert sorted(r.diagnosis_key for r in dim.values()) == list(range(1, 7))
    true_age = gold.diagnosis_dimension(catalog, claims, None, members, RUN_TS, completed_ages=True)
    c = true_age.where("cie10_code = 'C01'").first()
    assert c.min_age_at_diagnosis == 69


# Made-up model replies, covering each shape a model can return.
REPLIES = [
    (1, '{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 85}', None),
    (2, '```json\n{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 85}\n```', None),
    (3, '```\n{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 85}\n```', None),
    (4, '```json\n{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 85}', None),
    (5, '{"diagnosis_text": "Gripe", "cie10_code": "J11"}', None),
    (6, '{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": null}', None),
    (7, '{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": "85%"}', None),
    (8, "The patient probably has influenza.", None),
    (9, '[{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 85}]', None),
    (10, "{'diagnosis_text': 'Gripe', 'cie10_code': 'J11', 'confidence': 85}", None),
    (11, '{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 85} Nota: revisar.', None),
    (12, None, "RateLimitError: too many requests"),
    (13, None, None),
    (14, '{"diagnosis_text": "Sin diagnostico", "cie10_code": "", "confidence": 71}', None),
    (15, '{"diagnosis_text": "Gripe", "cie10_code": "J11", "confidence": 70}', None),
]


def test_reply_shapes(spark):
    replies = spark.createDataFrame([(i, r, e, RUN_TS) for i, r, e in REPLIES],
                                    "consulta_id bigint, reply string, error string, replied_at timestamp")
    got = {r.consulta_id: r for r in inference.parse_reply_rows(replies).collect()}
    for i in (1, 2, 3, 4):
        assert (got[i].extracted_diagnosis, got[i].extracted_cie10, got[i].confidence_score,
                got[i].extraction_reasoning) == ("Gripe", "J11", 85, "model extraction")
    assert got[5].confidence_score == 70
    assert got[6].confidence_score is None and got[6].extracted_cie10 == "J11"
    assert got[7].confidence_score is None
    for i in (8, 9, 10, 11, 12, 13):
        assert (got[i].extracted_cie10, got[i].extracted_diagnosis, got[i].confidence_score) == (None, None, 0)
        assert got[i].extraction_reasoning
    assert got[12].extraction_reasoning == "RateLimitError: too many requests"
    assert got[14].extracted_cie10 == ""
    summary = inference.extraction_counts(inference.parse_reply_rows(replies)).first()
    assert summary.total_rows == 15
    assert summary.with_code == 8
    assert summary.high_confidence == 5


def test_checks_count_injected_faults(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id bigint")
    assert repeated_value_count(df, "id").first().failures == 1
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    orphans = orphan_keys(child, "k", parent, "id").collect()
    assert [(r.key_value, r.child_rows) for r in orphans] == [(3, 2)]


def test_overlapping_active_terms_give_one_member_row(spark):
    members = _members(spark, [(1, "A", None, None, None, "1950-01-01", 501, "M"),
                               (2, "B", None, None, None, "1950-01-01", 502, "M")])
    terms = spark.createDataFrame([(1, 1, "2025-01-01", "2026-01-01"), (2, 1, "2025-06-01", "2026-06-01"),
                                   (2, 1, "2025-06-01", "2026-06-01"), (3, 2, "2024-01-01", "2025-10-01")], TERMS)
    terms = silver.clean_terms(terms.withColumns({"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("t")}))
    got = {r.member_id: r for r in coverage.status(members, terms, AS_OF).collect()}
    assert len(got) == 2
    assert (got[1].is_active, got[1].active_terms) == (True, 2)
    assert (got[2].is_active, got[2].active_terms) == (False, 0)


def test_spells_chain_touching_and_overlapping_terms(spark):
    terms = spark.createDataFrame([
        (1, 1, "2020-01-01", "2021-01-01"), (2, 1, "2021-01-01", "2022-01-01"), (3, 1, "2021-06-01", "2021-07-01"),
        (4, 1, "2023-01-01", "2024-01-01"), (5, 1, "2024-05-01", "2024-04-01"), (6, 1, None, "2024-04-01"),
        (7, 2, "2020-01-01", "2020-02-01"), (7, 2, "2020-01-01", "2020-02-01"),
    ], TERMS)
    terms = silver.clean_terms(terms.withColumns({"_ingested_at": F.lit(RUN_TS), "_source_file": F.lit("t")}))
    spells = coverage.spells(terms).orderBy("member_id", "spell_no").collect()
    assert [(r.member_id, r.spell_no, str(r.spell_start), str(r.spell_end), r.terms) for r in spells] == [
        (1, 1, "2020-01-01", "2022-01-01", 3), (1, 2, "2023-01-01", "2024-01-01", 1),
        (2, 1, "2020-01-01", "2020-02-01", 2)]
    gaps = coverage.gaps(coverage.spells(terms)).collect()
    assert [(r.member_id, str(r.gap_start), str(r.gap_end), r.gap_days) for r in gaps] == [
        (1, "2022-01-01", "2023-01-01", 365)]


def test_text_behind_a_complete_reply_is_a_failure(spark):
    from vitalake.functions.replies import with_json_object

    bodies = ['{"a": 1}', '{"a": 1}][{"a":1}', '{"a": 1}},{"b":{}}', '{"a": 1}, {"b": 2}', '{"a": 1} {"b": 2}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.o for r in with_json_object(rows, "body", "o").collect()}
    assert got == {bodies[0]: {"a": "1"}, **{b: None for b in bodies[1:]}}


def test_keys_do_not_depend_on_exchange_reuse(spark, sf001):
    from vitalake.plans.gold import dim_diagnoses

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = [r.diagnosis_key for r in dim_diagnoses(spark, sf001).select("diagnosis_key").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(keys) == list(range(1, len(keys) + 1))
