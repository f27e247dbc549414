"""Claim versions, care episodes and open claims on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vitalake.plans import claim_history, claims, episodes, reserves
from vitalake.plans.reference_sql import OUTSTANDING_CLAIMS_ESTIMATE
from vitalake.sources.raw import read_raw
from vitalake.sources.schemas import CLAIMS


def claim_rows(spark, *rows):
    """Claims from (id, month, occurred, paid date, PAGOS, certificate); other columns are null."""
    names = ["SINIESTRO", "CVE_MES", "FECHA_OCURRIDO", "FECHA_PAGO", "PAGOS", "NumCertificado"]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in CLAIMS) for r in rows], CLAIMS)


def test_versions_follow_the_books(spark):
    received = claim_rows(
        spark, ("a", "202401", "01/01/2024", "05/01/2024", "100,5", 1), ("a", "202401", "01/01/2024", "05/01/2024", "100,5", 1),
        ("a", "202403", "01/01/2024", "05/01/2024", "80", 1), ("a", "202403", "01/01/2024", "06/01/2024", "90", 1),
        ("a", "202404", None, None, "?", 1), ("a", None, None, None, "1", 1), (None, "202401", None, None, "7", 1),
        ("b", "202402", None, None, "5", 2))
    versions = claim_history.history(received)
    got = [tuple(r)[:5] + tuple(r)[6:] for r in versions.orderBy("claim_id", "version").collect()]
    d = Decimal
    assert got == [
        ("a", 1, None, "202401", False, d("1.00"), None), ("a", 2, "202401", "202403", False, d("100.50"), d("99.50")),
        ("a", 3, "202403", "202404", False, d("90.00"), d("-10.50")), ("a", 4, "202404", None, True, None, None),
        ("b", 1, "202402", None, True, d("5.00"), None)]
    held = claim_history.valid_in(versions, "202402").collect()
    assert {(r.claim_id, r.version) for r in held} == {("a", 2), ("b", 1)}


def test_current_versions_are_the_deduplicated_claims(spark, sf0001):
    raw = read_raw(spark, sf0001, "claims")
    kept = {(r.claim_id, r.accounting_month, r.payment_date) for r in claims.claim_winners(raw).collect()}
    current = claim_history.history(raw).where("is_current").collect()
    assert {(r.claim_id, r.valid_from, r.payment_date) for r in current} == kept and len(current) == len(kept)


@pytest.mark.parametrize("gap", [0, 3, 30])
def test_episodes_of_a_busy_member(spark, gap):
    """One member has a third of all events; every event is compared with the one before."""
    rng = random.Random(gap)
    day = dt.date(2021, 1, 1)
    people = [1] * 500 + [rng.randint(2, 60) for _ in range(1000)]
    visits = [(i, p, day + dt.timedelta(rng.randint(0, 1500))) for i, p in enumerate(people)] + [(9000, 1, None), (9001, None, day), (9002, 777, day)]
    bills = [(f"c{i}", "202501", (day + dt.timedelta(rng.randint(0, 1500))).strftime("%d/%m/%Y"), None, rng.choice(["2,5", "x", "-1"]), p // 2)
             for i, p in enumerate(people)]
    members = [(p, p // 2) for p in range(1, 61)]
    events = {p: [] for p, _ in members}
    for _, p, d in visits:
        if d and p in events:
            events[p].append((d, 1, 0, Decimal(0)))
    for bill in bills:
        for p, certificate in members:
            if certificate == bill[5]:
                paid = {"2,5": Decimal("2.5"), "x": Decimal(0), "-1": Decimal(-1)}[bill[4]]
                events[p].append((dt.datetime.strptime(bill[2], "%d/%m/%Y").date(), 0, 1, paid))
    want = []
    for p, found in events.items():
        runs = []
        for event in sorted(found):
            if not runs or (event[0] - runs[-1][-1][0]).days > gap:
                runs.append([])
            runs[-1].append(event)
        want += [(p, n, run[0][0], run[-1][0], *(sum(e[i] for e in run) for i in (1, 2, 3))) for n, run in enumerate(runs, 1)]
    contacts = episodes.daily_contacts(
        spark.createDataFrame(visits, "consulta_id bigint, member_id bigint, consultation_date date"),
        claims.claim_winners(claim_rows(spark, *bills)), spark.createDataFrame(members, "member_id bigint, certificate_number bigint"))
    assert sorted(map(tuple, episodes.episodes(contacts, gap).collect())) == sorted(want)


def test_members_are_dealt_to_the_wanted_tasks(spark):
    """Small as the rows are, they are not put together in one task."""
    visits = spark.range(2000).selectExpr("id as consulta_id", "id % 50 as member_id", "date_add(date'2024-01-01', int(id % 90)) as consultation_date")
    bills = claims.claim_winners(claim_rows(spark, ("a", "202501", "01/02/2024", None, "1", 7)))
    members = spark.range(50).selectExpr("id as member_id", "id as certificate_number")
    runs = episodes.episodes(episodes.daily_contacts(visits, bills, members, 5))
    assert runs.rdd.getNumPartitions() == 5 and runs.agg({"visits": "sum"}).first()[0] == 2000


def test_triangle_by_hand(spark):
    """Quarters of 2024; factors: (150+220+30)/(100+200+30) after none, 165/150 after one... and 1 where nothing was paid."""
    booked = [("a", "202402", "01/02/2024", "100"), ("b", "202405", "01/02/2024", "50"), ("c", "202408", "01/02/2024", "15"),
              ("d", "202404", "01/04/2024", "200"), ("e", "202407", "01/04/2024", "20"), ("f", "202409", "01/07/2024", "30"),
              # Not counted: booked later, before it occurred, in no month, without date or amount.
              ("a", "202410", "01/02/2024", "999"), ("g", "202403", "01/04/2024", "999"), ("h", "2024-3", "01/02/2024", "999"),
              ("i", "202402", None, "999"), ("j", "202402", "01/02/2024", "n/a")]
    rows = claim_rows(spark, *[(i, m, o, None, p, 1) for i, m, o, p in booked])
    as_of = dt.date(2024, 10, 1)
    got = {r.occurrence_quarter: r for r in reserves.expected_payments(reserves.payments(rows, as_of), as_of).collect()}
    first, second = (150 + 220) / (100 + 200), 165 / 150
    want = {dt.date(2024, 1, 1): (165, 165), dt.date(2024, 4, 1): (220, 220 * second), dt.date(2024, 7, 1): (30, 30 * first * second)}
    assert {q: (r.paid, round(r.expected_total, 6), r.outstanding) for q, r in got.items()} == {
        q: (p, round(e, 6), round(e - p)) for q, (p, e) in want.items()}


def test_nothing_paid_early_leaves_the_factor_at_one(spark):
    rows = claim_rows(spark, ("a", "202404", "01/02/2024", None, "70", 1), ("b", "202409", "01/08/2024", None, "10", 1))
    as_of = dt.date(2024, 10, 1)
    got = reserves.expected_payments(reserves.payments(rows, as_of), as_of).orderBy("occurrence_quarter").collect()
    assert [(r.paid, r.expected_total, r.outstanding) for r in got] == [(70, 70.0, 0), (10, 10.0, 0)]
    assert reserves.expected_payments(reserves.payments(rows.limit(0), as_of), as_of).count() == 0


def test_estimate_matches_reference_sql(spark, sf001):
    cents = reserves.outstanding_claims_estimate(spark, sf001).withColumn("expected_total", F.round("expected_total", 2))
    assert_same(cents, f"SELECT * REPLACE (round(expected_total, 2) AS expected_total) FROM ({OUTSTANDING_CLAIMS_ESTIMATE})", sf001)
