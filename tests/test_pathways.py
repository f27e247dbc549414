"""Care pathways against a search that tries every sequence, on small made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from vitalake.plans import pathways

DAY = dt.date(2024, 1, 1)


def follow(events: set[tuple[int, str]]) -> set[tuple[str, ...]]:
    """All sequences of two or more steps on strictly later days."""
    events = sorted(events)
    return {tuple(step for _, step in chosen) for n in range(2, len(events) + 1) for chosen in combinations(events, n)
            if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:]))}


@pytest.mark.parametrize("share", [0.1, 0.25, 1.0])
def test_every_frequent_sequence_is_found(spark, share):
    rng = random.Random(7)
    histories = {m: {(rng.randint(0, 6), rng.choice("AAABBCD")) for _ in range(rng.randint(1, 9))} for m in range(40)}
    steps = [(m, DAY + dt.timedelta(day), step) for m, events in histories.items() for day, step in events]
    found = pathways.frequent_pathways(spark.createDataFrame(steps, "member_id bigint, day date, step string"), share)
    counts = Counter(path for events in histories.values() for path in follow(events))
    want = {(" > ".join(path), len(path), n, n / 40) for path, n in counts.items() if n >= share * 40}
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_without_steps_there_are_no_pathways(spark):
    none = spark.createDataFrame([], "member_id bigint, day date, step string")
    assert pathways.frequent_pathways(none).columns == ["pathway", "steps", "members", "share"]
    assert pathways.frequent_pathways(none).count() == 0


def test_steps_of_visits_and_claims(spark):
    visits = spark.createDataFrame(
        [(1, DAY, " cardiologia"), (1, DAY, "CARDIOLOGIA"), (1, None, "X"), (1, DAY, None), (9, DAY, "X"), (None, DAY, "X")],
        "member_id bigint, consultation_date date, specialty string")
    claims = spark.createDataFrame(
        [(5, DAY, "j069"), (5, DAY, "J06.1"), (5, DAY, "?"), (None, DAY, "J06"), (5, None, "J06"), (6, DAY, "A00")],
        "certificate_number bigint, occurrence_date date, cie10_code string")
    members = spark.createDataFrame([(1, 5), (2, 5)], "member_id bigint, certificate_number bigint")
    got = sorted((r.member_id, r.step) for r in pathways.care_steps(visits, claims, members).collect())
    assert got == [(1, "CONSULTA CARDIOLOGIA"), (1, "SINIESTRO J06"), (2, "SINIESTRO J06")]
