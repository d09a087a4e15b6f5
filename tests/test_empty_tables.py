"""Test that per-column and per-rule reports still return their rows for empty input tables."""

import pytest

from lendlens.plans import (
    cleaning,
    deliveries,
    exploration,
    features,
    monitoring,
    register,
    serving,
)
from tests.odd_tables import LOAN_TABLES, write_tables

EXPECTED_ROW_COUNTS = {
    register.raw_column_types: 99,
    register.constant_column_check: 99,
    register.approx_column_cardinality: 99,
    register.table_profile: 1,
    cleaning.cleaning_funnel: 18,
    exploration.exploration_report: 29,
    exploration.correlation_matrix: 25,
    exploration.numeric_by_outcome: 4,
    exploration.numeric_summary: 10,
    exploration.zero_summary: 10,
    exploration.outlier_summary: 10,
    exploration.approx_numeric_quantiles: 50,
    exploration.log_histograms: 0,
    features.feature_encoding: 10,
    features.build_features_and_holdout: 0,
    monitoring.baseline_report: 10,
    monitoring.drift_report: 0,
    monitoring.approx_numeric_drift: 0,
    serving.serve_csv_files: 0,
    deliveries.stage_version_diff: 0,
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    transforms = dict.fromkeys(set(LOAN_TABLES) - {"saved_models"}, lambda rows: [])
    return write_tables(tiny_dir, tmp_path_factory.mktemp("empty"), **transforms)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS, ids=lambda job: job.__name__)
def test_job_returns_expected_row_count(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS[job]


def test_all_columns_are_reported_as_empty(spark, empty_dir):
    assert register.table_profile(spark, empty_dir).first().empty_columns == 99
    verdicts = register.constant_column_check(spark, empty_dir).collect()
    assert {row.verdict for row in verdicts} == {"empty"}
