"""Every query with a SQL statement of its result must return exactly those rows at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from vitalake.plans import (
    bronze, claim_history, claims, costs, coverage, episodes, gold, inference, members, premiums, quality, reference_sql as R,
    refresh, retention, silver, timeline, visits,
)
from vitalake.streaming import claims_warehouse, jobs as streaming

CASES = [
    (bronze.ingest_certificates, R.INGEST_CERTIFICATES),
    (bronze.ingest_claims, R.INGEST_CLAIMS),
    (bronze.load_bronze, R.LOAD_BRONZE),
    (bronze.load_seed_files, R.LOAD_SEED_FILES),
    (silver.silver_members, R.SILVER_MEMBERS),
    (silver.silver_terms, R.SILVER_TERMS),
    (silver.silver_consultations, R.SILVER_VISITS),
    (silver.silver_claims, R.SILVER_CLAIMS),
    (silver.silver_diagnoses, R.SILVER_DIAGNOSES),
    (gold.dim_members, R.DIM_MEMBERS),
    (gold.fact_clinical_interactions, R.FACT_CLINICAL_INTERACTIONS),
    (gold.dim_diagnoses, R.DIM_DIAGNOSES),
    (gold.dim_diagnoses_true_age, R.DIM_DIAGNOSES_TRUE_AGE),
    (inference.parse_replies, R.PARSE_REPLIES),
    (inference.infer_diagnoses, R.INFER_DIAGNOSES),
    (inference.extraction_summary, R.EXTRACTION_SUMMARY),
    (inference.catalog_context, R.CATALOG_CONTEXT),
    (inference.resume_extraction, R.INFER_DIAGNOSES),
    (inference.validate_inferred, R.VALIDATE_INFERRED),
    (inference.extraction_agreement, R.EXTRACTION_AGREEMENT),
    (inference.confidence_calibration, R.CONFIDENCE_CALIBRATION),
    (inference.specialty_diagnosis_mix, R.SPECIALTY_DIAGNOSIS_MIX),
    (quality.check_unique, R.CHECK_UNIQUE),
    (quality.check_relationships, R.CHECK_RELATIONSHIPS),
    (quality.check_non_empty, R.CHECK_NON_EMPTY),
    (quality.check_accepted_values, R.CHECK_ACCEPTED_VALUES),
    (quality.check_business_rules, R.CHECK_BUSINESS_RULES),
    (quality.key_coverage, R.KEY_COVERAGE),
    (quality.reconcile_counts, R.RECONCILE_COUNTS),
    (quality.quarantine_claims, R.QUARANTINE_CLAIMS),
    (coverage.coverage_spells, R.COVERAGE_SPELLS),
    (coverage.coverage_gaps, R.COVERAGE_GAPS),
    (coverage.claims_outside_coverage, R.CLAIMS_OUTSIDE_COVERAGE),
    (coverage.renewal_cohorts, R.RENEWAL_COHORTS),
    (coverage.member_status, R.MEMBER_STATUS),
    (members.member_360, R.MEMBER_360),
    (members.age_at_event, R.AGE_AT_EVENT),
    (members.age_band_utilization, R.AGE_BAND_UTILIZATION),
    (members.diagnosis_incidence, R.DIAGNOSIS_INCIDENCE),
    (members.comorbidity_pairs, R.COMORBIDITY_PAIRS),
    (claims.deduplicate_claims, R.DEDUPLICATE_CLAIMS),
    (claims.merge_claims_batch, R.DEDUPLICATE_CLAIMS),
    (claim_history.claim_history, R.CLAIM_HISTORY),
    (episodes.care_episodes, R.CARE_EPISODES),
    (claims_warehouse.stream_claims_warehouse, R.CLAIM_EVENTS),
    (claims.payment_lag_stats, R.PAYMENT_LAG_STATS),
    (claims.late_claims, R.LATE_CLAIMS),
    (claims.top_codes_by_state, R.TOP_CODES_BY_STATE),
    (claims.provider_monthly_paid, R.PROVIDER_MONTHLY_PAID),
    (claims.claim_utilization, R.CLAIM_UTILIZATION),
    (claims.orphan_claims, R.ORPHAN_CLAIMS),
    (claims.duplicate_certificates, R.DUPLICATE_CERTIFICATES),
    (claims.classify_codes, R.CLASSIFY_CODES),
    (claims.normalized_code_matching, R.NORMALIZED_CODE_MATCHING),
    (claims.repeat_claims_30d, R.REPEAT_CLAIMS_30D),
    (visits.deduplicate_consultations, R.DEDUPLICATE_CONSULTATIONS),
    (visits.doctor_workload, R.DOCTOR_WORKLOAD),
    (visits.visit_to_claim_conversion, R.VISIT_TO_CLAIM_CONVERSION),
    (timeline.patient_journey, R.PATIENT_JOURNEY),
    (timeline.seasonality, R.SEASONALITY),
    (quality.check_not_null, R.CHECK_NOT_NULL),
    (claims.standardize_claim_columns, R.STANDARDIZE_CLAIM_COLUMNS),
    (claims.approx_frequent_codes, R.APPROX_FREQUENT_CODES),
    (refresh.full_refresh, R.FULL_REFRESH),
    (quality.enforce_quality_policy, R.ENFORCE_QUALITY_POLICY),
    (members.member_identity_resolution, R.MEMBER_IDENTITY_RESOLUTION),
    (visits.expand_closure_notes, R.EXPAND_CLOSURE_NOTES),
    (inference.upsert_inferred_diagnoses, R.UPSERT_INFERRED_DIAGNOSES),
    (streaming.stream_note_extraction, R.STREAM_NOTE_EXTRACTION),
    (streaming.stream_daily_consultations, R.STREAM_DAILY_CONSULTATIONS),
    (coverage.claim_coverage_context, R.CLAIM_COVERAGE_CONTEXT),
    (claims.provider_paid_trend, R.PROVIDER_PAID_TREND),
    (bronze.claims_ingest_reconciliation, R.CLAIMS_INGEST_RECONCILIATION),
    (costs.provider_cost_outliers, R.PROVIDER_COST_OUTLIERS),
    (costs.member_cost_concentration, R.MEMBER_COST_CONCENTRATION),
    (premiums.cost_per_member_month, R.COST_PER_MEMBER_MONTH),
    (retention.purge_expired_members, R.PURGE_EXPIRED_MEMBERS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)
