"""Suggested codes against a comparison of every text with every code; seasons against planted ones."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from vitalake.plans import code_repairs, seasons
from vitalake.sources.raw import read_raw


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_code_within_one_edit_is_found(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("AB1.", k=rng.randint(0, 5))) for _ in range(300)] + ["Ñ1", "Ñ", "", "X" * 5000]
    codes = sorted({w for w in words[:150]} | {"Ñ1", "A"})
    got = code_repairs.within_one_edit(spark.createDataFrame([(w,) for w in words], "meant string"),
                                       spark.createDataFrame([(c,) for c in codes], "code string"))
    want = {w: near for w in set(words) if (near := [c for c in codes if distance(w, c) <= 1])}
    assert {r.meant: r.similar_codes for r in got.collect()} == want


def test_only_unknown_codes_get_suggestions(spark):
    """Made-up claims: known, known in normal form, misspelt, missing, and with a damaged description."""
    catalog = spark.createDataFrame([(1, "A00.1", "NIÑO "), (2, "A00", "Fiebre"), (3, "B01", "niño"), (4, None, "x")], "id bigint, code string, name string")
    rows = [("A00", "x"), ("a001 ", "x"), ("A0.1", "fiebre"), ("A0.1", "fiebre"), (None, " NIÃ‘O"), (None, None), ("", "x")]
    claims = spark.createDataFrame(rows, "CIE10 string, DIAGNOSIS string")
    got = {(r.raw_code, r.diagnosis): (r.claim_rows, r.described_codes, r.similar_codes) for r in code_repairs.code_repairs(claims, catalog).collect()}
    assert got == {("A0.1", "fiebre"): (2, ["A00"], ["A00.1"]), (None, " NIÃ‘O"): (1, ["A00.1", "B01"], []),
                   (None, None): (1, [], []), ("", "x"): (1, [], [])}


def test_rows_add_up_to_the_unmatched_claims(spark, sf0001):
    from vitalake.plans.claims import normalized_code_matching

    counts = {r.match_status: r.rows for r in normalized_code_matching(spark, sf0001).collect()}
    assert code_repairs.suggest_code_repairs(spark, sf0001).agg(F.sum("claim_rows")).first()[0] == counts["null"] + counts["unmatched"]


def test_planted_seasons_come_back(spark):
    """A straight line plus a fixed yearly pattern that adds up to nothing leaves no remainder."""
    pattern = [round(20 * math.sin(m)) for m in range(11)]
    pattern.append(-sum(pattern))
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(40)]
    rows = [("J", m, 500 + 3 * i + pattern[m.month - 1]) for i, m in enumerate(months)] + [("K", m, 7) for m in months[:20]]
    got = seasons.decompose(spark.createDataFrame(rows, "category string, month date, claims bigint")).orderBy("category", "month").collect()
    for i, r in enumerate(got[:40]):
        inside = 6 <= i < 34
        assert r.trend == (500 + 3 * i if inside else None) and r.seasonal == pattern[r.month.month - 1]
        assert r.remainder == (0 if inside else None)
    # Eight months with a trend do not make a yearly pattern.
    assert {(r.seasonal, r.remainder) for r in got[40:]} == {(None, None)}
    assert [r.trend for r in got[40:]].count(7) == 8


def test_months_without_claims_are_zero(spark, sf0001):
    from vitalake.plans.claims import claim_winners

    series = seasons.monthly_claims(claim_winners(read_raw(spark, sf0001, "claims")))
    sizes = {r["count"] for r in series.groupBy("category").count().collect()}
    assert len(sizes) == 1
    assert seasons.monthly_claims(claim_winners(read_raw(spark, sf0001, "claims").limit(0))).count() == 0
