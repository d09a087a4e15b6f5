"""Tests that streams match batch results after restarting with their last commit missing."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlens.plans import cleaning_sql
from lendlens.plans.scoring import ServedModel
from lendlens.plans.uploads import MONITOR
from lendlens.sources.tables import read_table
from lendlens.sources.versions import VersionedTable
from lendlens.streaming import loans, predictions, streams_sql, uploads
from lendlens.streaming.inbox import Inbox
from tests.helpers import assert_matches_sql, run_sql
from tests.odd_tables import write_tables


@pytest.fixture
def run_with_crashes(spark, odd_dir, tmp_path):
    """Stream a table as three files, simulating a crash before each of the first two commits."""

    def run(start_stream, table_name, sort_keys):
        rows = pq.read_table(Path(odd_dir, f"{table_name}.parquet")).sort_by(sort_keys)
        inbox = tmp_path / "inbox"
        output = tmp_path / "output"
        inbox.mkdir()
        chunk_size = len(rows) // 3 + 1
        for i in range(3):
            for commit in output.glob(f"progress/*/commits/*{i - 1}*"):
                commit.unlink()
            pq.write_table(
                rows.slice(i * chunk_size, chunk_size), inbox / f"piece-{i}.parquet"
            )
            start_stream(spark, Inbox(str(inbox)), str(output)).awaitTermination()
        return str(output)

    return run


def test_cleaning_stream_matches_batch_after_restarts(spark, odd_dir, run_with_crashes):
    output = run_with_crashes(loans.start_cleaning, "applications", "lei")
    stored_df = loans.read_cleaned_loans(spark, output)
    assert_matches_sql(stored_df, odd_dir, cleaning_sql.VALID_APPLICATIONS)
    n_raw, n_decided, n_valid = (
        len(run_sql(odd_dir, sql)[1])
        for sql in (
            "FROM applications",
            cleaning_sql.DECIDED_APPLICATIONS,
            cleaning_sql.VALID_APPLICATIONS,
        )
    )
    assert loans.cleaning_progress(spark, output) == {
        "arrived": n_raw,
        "undecided": n_raw - n_decided,
        "screened_out": n_decided - n_valid,
        "usable": n_valid,
    }


def test_scoring_stream_matches_batch_after_restarts(
    spark, odd_dir, run_with_crashes, at_any_size
):
    model = ServedModel.load(spark, odd_dir, read_table(spark, odd_dir, "upload_rows"))
    start = partial(loans.start_scoring, score=lambda df: model.sign(model(df)))
    stored_df = loans.streamed_predictions(
        spark, run_with_crashes(start, "upload_rows", "income")
    )
    columns, _ = run_sql(odd_dir, streams_sql.STREAMED_PREDICTIONS)
    assert_matches_sql(
        stored_df.select(columns), odd_dir, streams_sql.STREAMED_PREDICTIONS
    )


def test_summary_deduplicates_across_micro_batches(spark, odd_dir, run_with_crashes):
    output = run_with_crashes(
        predictions.start_summary, "scored_loans", "occupancy_type"
    )
    stored_df = predictions.get_summary_table(spark, output).read()
    assert_matches_sql(stored_df, odd_dir, streams_sql.RUNNING_SUMMARY)


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_category_drift_handles_early_or_late_baseline(
    spark, odd_dir, run_with_crashes, order
):
    sort_keys = [("batch_id", order)]
    output = run_with_crashes(
        predictions.start_category_drift, "scored_loans", sort_keys
    )
    stored_df = predictions.get_category_drift_table(spark, output).read()
    assert_matches_sql(stored_df, odd_dir, streams_sql.RUNNING_CATEGORY_DRIFT)


def test_monitoring_skips_replayed_uploads(spark, odd_dir, run_with_crashes):
    df = read_table(spark, odd_dir, "upload_rows")
    model = ServedModel.load(spark, odd_dir, df)
    start = partial(uploads.start_monitoring, read_rows=lambda: df, score=model)
    sort_keys = [("received_at", "ascending"), ("upload_id", "ascending")]
    steps_dir = Path(run_with_crashes(start, "uploads", sort_keys), MONITOR)
    columns, _ = run_sql(odd_dir, streams_sql.UPLOAD_DRIFT)
    history = uploads.drift_log(spark, steps_dir.parent)
    assert_matches_sql(history.select(columns), odd_dir, streams_sql.UPLOAD_DRIFT)
    assert len(list(steps_dir.iterdir())) == 3


def test_polling_stream_processes_new_files_while_running(spark, tiny_dir, tmp_path):
    df = read_table(spark, tiny_dir, "scored_loans")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = predictions.start_summary(
        spark, Inbox(str(inbox), poll_every="1 second"), tmp_path
    )
    try:
        for batch_df in (df.where("batch_id > 505"), df):
            batch_df.write.mode("append").parquet(str(inbox))
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = predictions.get_summary_table(spark, tmp_path).read()
    assert_matches_sql(stored_df, tiny_dir, streams_sql.RUNNING_SUMMARY)
    last_write = VersionedTable(spark, tmp_path, predictions.SUMMARY).read()
    assert last_write.where("batch_id > 505").isEmpty()
    assert "RocksDB" in next(tmp_path.glob("progress/*/offsets/0")).read_text()


def test_backfill_is_idempotent(spark, tiny_dir, tmp_path):
    counts = [
        loans.stream_score_uploads(spark, tiny_dir, tmp_path).count() for _ in range(2)
    ]
    assert counts == [read_table(spark, tiny_dir, "upload_rows").count()] * 2


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (
            loans.stream_clean_applications,
            "applications",
            cleaning_sql.VALID_APPLICATIONS,
        ),
        (loans.stream_score_uploads, "upload_rows", streams_sql.STREAMED_PREDICTIONS),
        (
            predictions.stream_prediction_summary,
            "scored_loans",
            streams_sql.RUNNING_SUMMARY,
        ),
        (
            predictions.stream_category_drift,
            "scored_loans",
            streams_sql.RUNNING_CATEGORY_DRIFT,
        ),
    ],
    ids=["cleaning", "scoring", "summary", "category_drift"],
)
def test_backfill_resumes_after_source_table_grows_or_is_rewritten(
    spark, tiny_dir, tmp_path, job, name, sql
):
    for transform in (lambda rows: rows[::2], list, lambda rows: rows[::-1]):
        data_dir = write_tables(tiny_dir, tmp_path / "tables", **{name: transform})
        assert_matches_sql(job(spark, data_dir, tmp_path / "output"), data_dir, sql)
