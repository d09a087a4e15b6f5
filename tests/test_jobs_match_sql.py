"""Compare each job that has an exact SQL equivalent with its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendlens.plans import (
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    drills,
    drills_sql,
    ensembles,
    ensembles_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    register,
    register_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
    uploads,
    uploads_sql,
)
from lendlens.streaming import loans as loan_streams
from lendlens.streaming import predictions as prediction_streams
from lendlens.streaming import streams_sql
from lendlens.streaming import uploads as upload_streams
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, run_sql, settings

SQL_BY_JOB = {
    register.raw_data_check: register_sql.OUTCOME_COUNTS,
    register.raw_column_types: register_sql.COLUMN_TYPES,
    register.numeric_parse_audit: register_sql.PARSE_FAILURES,
    register.lender_summary: register_sql.LENDER_STATS,
    register.table_profile: register_sql.QUALITY_COUNTS,
    register.duplicate_filings: register_sql.DUPLICATE_FILINGS,
    register.similar_column_pairs: register_sql.SIMILAR_COLUMNS,
    register.constant_column_check: register_sql.COLUMN_VERDICTS,
    ingest.csv_header_check: ingest_sql.HEADER_CHECKS,
    ingest.raw_csv_ingest: ingest_sql.PARSED_LINES,
    ingest.typed_csv_handoff: ingest_sql.LOANS_AFTER_ROUND_TRIP,
    cleaning.clean_for_exploration: cleaning_sql.DECIDED_APPLICATIONS,
    cleaning.clean_for_model: cleaning_sql.VALID_LOANS,
    cleaning.rejected_loans_audit: cleaning_sql.REJECTED_LOANS,
    cleaning.cleaning_shift_report: cleaning_sql.CLEANING_DRIFT,
    exploration.exploration_report: exploration_sql.COLUMN_OVERVIEW,
    exploration.missing_summary: exploration_sql.MISSING_VALUES,
    exploration.numeric_summary: exploration_sql.NUMERIC_STATISTICS,
    exploration.zero_summary: exploration_sql.ZERO_VALUES,
    exploration.outlier_summary: exploration_sql.OUTLIERS,
    exploration.trimmed_histograms: exploration_sql.TRIMMED_HISTOGRAMS,
    exploration.log_histograms: exploration_sql.LOG_HISTOGRAMS,
    exploration.numeric_by_outcome: exploration_sql.MEASURES_BY_OUTCOME,
    exploration.box_statistics: exploration_sql.BOXPLOT_STATS,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.outcome_and_co_applicant_shares: exploration_sql.FLAG_SHARES,
    exploration.category_distribution: exploration_sql.CODE_FREQUENCIES,
    exploration.approval_rate_by_category: exploration_sql.APPROVAL_RATES,
    exploration.category_value_check: exploration_sql.CODE_DESCRIPTIONS,
    features.prepare_training_data: features_sql.APPLICATION_FEATURES,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.feature_encoding: features_sql.ENCODING_SLOTS,
    features.encode_uploads: features_sql.ENCODED_UPLOADS,
    features.unseen_categories: features_sql.UNSEEN_CODES,
    tracking.run_comparison: tracking_sql.RUN_COMPARISON,
    evaluation.prediction_summary: evaluation_sql.BATCH_SUMMARIES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.best_threshold_report: evaluation_sql.BEST_THRESHOLDS,
    evaluation.metrics_by_county: evaluation_sql.COUNTY_METRICS,
    ensembles.attach_candidate_scores: ensembles_sql.JOINED_SCORES,
    ensembles.model_leaderboard: ensembles_sql.LEADERBOARD,
    ensembles.fold_metrics: ensembles_sql.FOLD_METRICS,
    scoring.score_uploads: scoring_sql.PREDICTIONS,
    scoring.upload_prediction_summary: scoring_sql.UPLOAD_SUMMARIES,
    scoring.compare_saved_models: scoring_sql.MODEL_COMPARISON,
    scoring.score_with_outside_model: scoring_sql.FULL_PREDICTIONS,
    serving.serve_csv_files: serving_sql.SCORED_FILE_LINES,
    deliveries.stage_version_diff: deliveries_sql.STAGE_DIFFERENCES,
    deliveries.apply_deliveries: deliveries_sql.CURRENT_REGISTER,
    drills.make_changed_data: drills_sql.SWAPPED_ROWS,
    drills.swap_summary: drills_sql.SWAP_STATS,
    drills.swap_drift_check: drills_sql.SWAP_DRIFT,
    drills.swap_decision_impact: drills_sql.DECISION_CHANGES,
    monitoring.baseline_report: monitoring_sql.BASELINE_PROFILE,
    monitoring.drift_report: monitoring_sql.BATCH_DRIFT,
    monitoring.batch_numeric_profiles: monitoring_sql.BATCH_PROFILES,
    monitoring.batch_category_shares: monitoring_sql.CATEGORY_SHARES,
    monitoring.drift_by_state: monitoring_sql.STATE_DRIFT,
    monitoring.training_serving_drift: monitoring_sql.SERVING_DRIFT,
    uploads.upload_validation: uploads_sql.UPLOAD_VERDICTS,
    uploads.monitor_uploads: uploads_sql.UPLOAD_LEDGER,
    loan_streams.stream_clean_applications: cleaning_sql.VALID_APPLICATIONS,
    loan_streams.stream_score_uploads: streams_sql.STREAMED_PREDICTIONS,
    prediction_streams.stream_prediction_summary: streams_sql.RUNNING_SUMMARY,
    prediction_streams.stream_category_drift: streams_sql.RUNNING_CATEGORY_DRIFT,
    upload_streams.stream_monitor_uploads: streams_sql.UPLOAD_DRIFT,
}


@pytest.fixture(scope="module", params=["sample", "odd_as_if_huge", "mostly_null"])
def results(request, spark):
    """Return the data directory and a future per selected job. Jobs run concurrently for speed."""
    dir_fixtures = {
        "sample": "sample_dir",
        "odd_as_if_huge": "odd_dir",
        "mostly_null": "null_dir",
    }
    data_dir = request.getfixturevalue(dir_fixtures[request.param])
    tests = [item for item in request.session.items if item.module is request.module]

    def run_job(job):
        df = job(spark, data_dir)
        return df.columns, df.collect()

    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "odd_as_if_huge" else {}
    ):
        with ThreadPoolExecutor(4) as pool:
            jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
            return data_dir, {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, job):
    data_dir, futures = results
    columns, rows = futures[job].result()
    expected_columns, expected_rows = run_sql(data_dir, SQL_BY_JOB[job])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
