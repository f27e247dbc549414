"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from tests.compare import duck
from vitalake.plans import claims, reference_sql as R


def test_distinct_certificates_per_code_within_bounds(spark, sf001):
    exact = {code: (rows, n) for code, rows, n in duck(sf001).execute(R.APPROX_PATIENTS_PER_CODE_EXACT).fetchall()}
    got = {r.cie10_code: (r.rows, r.est_certificates) for r in claims.approx_patients_per_code(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, (rows, est) in got.items():
        true_rows, true_n = exact[code]
        assert rows == true_rows
        bound = 0.05 * true_n if true_n >= 1000 else max(0.10 * true_n, 3)
        assert abs(est - true_n) <= bound, (code, est, true_n)


def test_lag_quantiles_are_observed_lags_of_the_right_rank(spark, sf001):
    lags = {}
    for provider, lag in duck(sf001).execute(R.LAGS).fetchall():
        lags.setdefault(provider, []).append(lag)
    for row in claims.approx_payment_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[row.provider_classification])
        n = len(values)
        assert row.claims == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert est in values
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks), (row.provider_classification, q, est)
