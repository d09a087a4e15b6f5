"""Tests for the scoring service's per-request state transitions and failure recovery."""

import pytest
from pyspark.sql import functions as F

from lendlens.plans import drills, scoring, scoring_sql, serving, uploads
from lendlens.plans.scoring import ServedModel
from lendlens.plans.uploads import UploadMonitor
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from lendlens.streaming.loans import stream_score_uploads
from lendlens.streaming.uploads import stream_monitor_uploads
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.odd_tables import write_tables

# Upload IDs of requests in the sample tables.
BASELINE = 102
LATER = 103
NOT_CSV = 106
LATEST = 105
RESET = 109
AFTER_RESET = 111


@pytest.fixture
def send(spark, tiny_dir, tmp_path):
    """Submit requests in duplicate to a new monitor instance that reuses the state directory."""
    requests, rows = (
        read_table(spark, tiny_dir, name) for name in ("uploads", "upload_rows")
    )
    model = ServedModel.load(spark, tiny_dir, rows)

    def submit(*upload_ids):
        monitor = UploadMonitor(spark, tmp_path)
        batch_df = requests.where(F.col("upload_id").isin(*upload_ids))
        monitor.handle(batch_df.union(batch_df), rows, model)
        return monitor

    return submit


def upload_ids(df):
    return None if df is None else {row.upload_id for row in df.collect()}


def get_reported_upload_ids(monitor):
    return [upload_ids(monitor.drift_history()), upload_ids(monitor.reports())]


def held(monitor):
    state_dfs = [monitor.baseline(), monitor.baseline_profile()]
    state_dfs += [monitor.current(), monitor.current_drift()]
    return list(map(upload_ids, state_dfs))


def test_monitor_state_after_each_request_type(send):
    assert held(send(BASELINE)) == [{BASELINE}, {BASELINE}, None, None]
    assert held(send(LATER)) == [{BASELINE}, {BASELINE}, {LATER}, {LATER}]
    assert held(send(NOT_CSV)) == [{BASELINE}, {BASELINE}, {LATER}, {LATER}]
    monitor = send(BASELINE, LATEST)
    assert held(monitor) == [{BASELINE}, {BASELINE}, {LATEST}, {LATEST}]
    assert get_reported_upload_ids(monitor) == [
        {LATER, LATEST},
        {BASELINE, LATER, LATEST},
    ]
    written = [
        monitor.steps.version().read(monitor.spark, name)
        for name in ("ledger", "drift")
    ]
    assert list(map(upload_ids, written)) == [{LATEST}] * 2
    assert held(send(RESET)) == [None] * 4
    assert get_reported_upload_ids(monitor) == [set(), set()]
    monitor = send(AFTER_RESET)
    assert held(monitor) == [{AFTER_RESET}, {AFTER_RESET}, None, None]
    assert get_reported_upload_ids(monitor) == [set(), {AFTER_RESET}]
    ledger = {row.upload_id: row for row in monitor.ledger().collect()}
    assert monitor.ledger().count() == 6
    # LATER includes ground-truth labels; LATEST does not.
    assert ledger[LATER].accuracy > 0 and ledger[LATEST].accuracy is None


def test_failed_step_leaves_state_unchanged_and_can_be_retried(send, monkeypatch):
    monitor = send(BASELINE)
    with monkeypatch.context() as patch:
        patch.setattr(uploads, "drift_verdict", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            send(LATER)
    assert held(monitor) == [{BASELINE}, {BASELINE}, None, None]
    assert send(LATER).drift_history().count() == 9


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_uploads,
        scoring.compare_saved_models,
        scoring.score_with_outside_model,
        serving.serve_csv_files,
        drills.swap_drift_check,
        drills.swap_decision_impact,
        uploads.monitor_uploads,
        stream_score_uploads,
        stream_monitor_uploads,
    ],
)
def test_job_returns_no_rows_without_saved_model(spark, tiny_dir, tmp_path, job):
    def keep_invalid_models(rows):
        return [
            row
            for row in rows
            if not row["is_file"] or row["file_name"].startswith(".")
        ]

    assert job(
        spark, write_tables(tiny_dir, tmp_path, saved_models=keep_invalid_models)
    ).isEmpty()


def test_many_saved_models_are_compared_in_several_passes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 4)
    comparison = scoring.compare_saved_models(spark, odd_dir)
    assert get_physical_plan(comparison).count("Generate inline") == 1
    assert_matches_sql(comparison, odd_dir, scoring_sql.MODEL_COMPARISON)


def test_scoring_avoids_shuffle_and_preserves_input_rows_and_columns(
    spark, tiny_dir, tmp_path
):
    df = read_table(spark, tiny_dir, "upload_rows")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        ServedModel.load(spark, tiny_dir, df)(df)
    )
    scoring.score_uploads(spark, tiny_dir, tmp_path)
    stored_df = Outputs(spark, tmp_path).table("predictions").read()
    assert (stored_df.columns[:-3], stored_df.count()) == (df.columns, df.count())
