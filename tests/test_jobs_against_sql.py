"""Tests that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from tests.support import assert_same_rows, run_sql
from wardcast.plans import (
    cohorts,
    cohorts_sql,
    features,
    features_sql,
    learning,
    learning_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    outcomes,
    outcomes_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    seeding,
    seeding_sql,
    streams,
    streams_sql,
    wards,
    wards_sql,
)

EXPECTED_SQL_BY_JOB = {
    loading.create_admissions_table: loading_sql.CREATED_TABLE,
    loading.append_admissions: loading_sql.TABLE_AFTER_INSERTS,
    loading.merge_admission_feed: loading_sql.TABLE_AFTER_MERGE,
    loading.lookup_stays_by_key: loading_sql.REQUESTED_STAYS,
    loading.write_back_risk: loading_sql.TABLE_AFTER_WRITE_BACK,
    loading.stay_version_history: loading_sql.STAY_VERSIONS,
    loading.views_follow_table: loading_sql.VIEW_TOTALS_BY_STAGE,
    loading.load_admissions_export: loading_sql.EXPORTED_STAYS,
    quality.export_rejected_lines: quality_sql.REJECTED_LINES,
    quality.feed_constraint_violations: quality_sql.FEED_VIOLATIONS,
    quality.score_run_violations: quality_sql.SCORE_RUN_VIOLATIONS,
    quality.stay_anomalies: quality_sql.STAY_ANOMALIES,
    features.subject_features: features_sql.SUBJECT_FEATURES,
    features.stay_history_features: features_sql.STAY_FEATURES,
    features.incremental_feature_refresh: features_sql.CHANGED_FEATURES,
    features.late_history_audit: features_sql.HISTORY_AS_FIRST_KNOWN,
    features.readmission_labels: features_sql.READMISSION_LABELS,
    features.discharge_based_labels: features_sql.DISCHARGE_BASED_LABELS,
    features.prior_stays: features_sql.PRIOR_STAYS,
    features.later_stays: features_sql.LATER_STAYS,
    cohorts.live_postcodes: cohorts_sql.LIVE_POSTCODES,
    cohorts.fanout_count_audit: cohorts_sql.INFLATED_COUNTS,
    cohorts.training_candidates: cohorts_sql.TRAINING_CANDIDATES,
    wards.overlapping_stays: wards_sql.ENDPOINT_OVERLAPS,
    wards.candidates_without_open_stay: wards_sql.CANDIDATES_NOT_IN_HOSPITAL,
    wards.screen_incoming_stays: wards_sql.SCREENING_VERDICTS,
    wards.allocate_beds: wards_sql.BED_ALLOCATION,
    wards.daily_bed_occupancy: wards_sql.DAILY_OCCUPANCY,
    wards.continuous_spells: wards_sql.CONTINUOUS_SPELLS,
    wards.approx_stay_length_quantiles: wards_sql.STAY_LENGTH_QUANTILES,
    seeding.health_bias: seeding_sql.HEALTH_BIAS,
    reports.risk_report: reports_sql.RISK_REPORT,
    reports.risk_by_age: reports_sql.RISK_BY_AGE,
    reports.risk_by_postcode: reports_sql.RISK_BY_POSTCODE,
    reports.publish_views: reports_sql.VIEW_SIZES,
    reports.risk_rollup_by_area: reports_sql.RISK_ROLLUP,
    reports.top_risk_per_postcode: reports_sql.TOP_RISKS,
    reports.risk_by_postcode_history: reports_sql.POSTCODE_RISK_BY_DAY,
    reports.rag_changes: reports_sql.RAG_CHANGES,
    outcomes.readmission_rate_by_month: outcomes_sql.RATE_BY_MONTH,
    outcomes.readmission_rate_by_predictor: outcomes_sql.RATE_BY_PREDICTOR,
    outcomes.standardised_readmission_ratio: outcomes_sql.STANDARDISED_RATIOS,
    outcomes.condition_combinations: outcomes_sql.CONDITION_SETS,
    outcomes.readmission_chains: outcomes_sql.READMISSION_CHAINS,
    outcomes.time_to_readmission: outcomes_sql.SURVIVAL_CURVES,
    monitoring.rag_outcomes: monitoring_sql.RAG_OUTCOMES,
    monitoring.score_calibration: monitoring_sql.CALIBRATION_BINS,
    monitoring.score_roc_area: monitoring_sql.ROC_AREA_BY_YEAR,
    monitoring.roc_area_by_patient_group: monitoring_sql.ROC_AREA_BY_PATIENT_GROUP,
    monitoring.compare_scorers: monitoring_sql.SCORER_COMPARISON,
    monitoring.risk_threshold_tradeoffs: monitoring_sql.THRESHOLD_METRICS,
    monitoring.predictor_drift: monitoring_sql.PREDICTOR_DRIFT,
    learning.encode_predictors: learning_sql.ENCODED_SUBJECTS,
    learning.postcode_outcome_encoding: learning_sql.POSTCODE_RATES,
    streams.stream_ingest_admissions: streams_sql.LANDED_MESSAGES,
    streams.stream_upsert_admissions: streams_sql.REPORTED_STAYS,
    streams.stream_live_postcodes: streams_sql.CENSUS_BY_POSTCODE,
    streams.stream_subject_features: streams_sql.SUBJECTS_AFTER_FEED,
    streams.stream_readmission_alerts: streams_sql.READMISSION_ALERTS,
    streams.stream_risk_by_postcode: streams_sql.CURRENT_RISK_BY_POSTCODE,
    streams.stream_score_windows: streams_sql.SCORE_WINDOWS,
    streams.stream_score_outcomes: streams_sql.SCORE_OUTCOMES,
    streams.stream_unscored_admissions: streams_sql.UNSCORED_ADMISSIONS,
}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, EXPECTED_SQL_BY_JOB[job]))
