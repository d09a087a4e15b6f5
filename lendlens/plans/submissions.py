"""Submit individual CSV files to the scoring service, which uses the latest trained model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.text import strip
from lendlens.loans import (
    DECISION,
    FILE_MONITORED_COLUMNS,
    NUMERIC_FIELDS,
    OUTCOME,
    PROBABILITY,
    THRESHOLD,
)
from lendlens.operators.cleaning import coerce_numbers, nullify_tokens
from lendlens.operators.columns import map_columns, standardize_names
from lendlens.plans.features import derive_features
from lendlens.plans.scoring import ServedModel, make_model_scorer
from lendlens.plans.training import get_model_folder
from lendlens.plans.uploads import BASELINE, MONITOR, ROLE, UPLOAD, UploadMonitor
from lendlens.sources import files, schemas
from lendlens.sources.csv_files import NULL_TOKENS, read_text_csv
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import create_literal_df

_INVALID_OUTCOME = -1
_RESERVED_COLUMNS = ("row_id", UPLOAD, ROLE, BASELINE, PROBABILITY, DECISION, THRESHOLD)


def submit_upload(
    spark: SparkSession,
    csv_path: str,
    service_dir: str,
    monitored: Sequence[str] = FILE_MONITORED_COLUMNS,
) -> DataFrame:
    """Score a CSV file and check it for drift; return its ledger entry and the scored CSV path.

    ``service_dir`` is the directory where training saved its models. The first file becomes the
    baseline, and subsequent files are compared against it.
    """
    scorer = make_model_scorer(get_model_folder(Outputs(spark, service_dir)).load())
    monitor = UploadMonitor(spark, files.join(service_dir, MONITOR), monitored)
    upload_id = monitor.next_upload_id()
    file_name = PurePosixPath(csv_path).name
    is_csv = file_name.lower().endswith(".csv")
    upload_df = (
        _read_upload(spark, csv_path, upload_id)
        if is_csv
        else _create_empty_upload_df(spark)
    )
    monitor.handle(
        _create_request_df(spark, upload_id, "upload", file_name), upload_df, scorer
    )
    step = monitor.steps.version()
    scored_dir = files.join(step.path, "scored_csv", f"{UPLOAD}={upload_id}")
    scored_path_col = F.when(F.isnotnull("n_rows"), scored_dir)
    return step.read(spark, "ledger").withColumn("scored_csv", scored_path_col)


def reset_baseline(spark: SparkSession, service_dir: str) -> DataFrame:
    """Clear the baseline so that the next upload replaces it, and return the ledger entry."""
    monitor = UploadMonitor(spark, files.join(service_dir, MONITOR))
    request_id = monitor.next_upload_id()
    monitor.handle(
        _create_request_df(spark, request_id, "reset", None),
        _create_empty_upload_df(spark),
        ServedModel(None),
    )
    return monitor.steps.version().read(spark, "ledger")


def _read_upload(spark: SparkSession, csv_path: str, upload_id: int) -> DataFrame:
    """Read a CSV file as upload rows, preserving all source columns.

    Unknown columns pass through unchanged, and columns with a reserved name are prefixed with
    ``sent_``. Missing derived features are computed; any other missing input column is filled
    with nulls.
    """
    template_df = _create_empty_upload_df(spark)
    raw_df = standardize_names(read_text_csv(spark, csv_path, number_as="_row_number"))
    raw_df = raw_df.withColumnsRenamed(
        {name: f"sent_{name}" for name in _RESERVED_COLUMNS}
    )
    known_columns = [*template_df.columns, *FILE_MONITORED_COLUMNS]
    df = nullify_tokens(
        map_columns(raw_df, known_columns, strip), known_columns, NULL_TOKENS
    )
    if OUTCOME in df.columns:
        # Flag supplied outcomes other than 0 or 1 so they fail validation instead of becoming null.
        df = coerce_numbers(df.withColumn("_sent", F.isnotnull(OUTCOME)), [OUTCOME])
        outcome = F.when(F.col(OUTCOME).isin(0, 1), F.col(OUTCOME).cast("int"))
        df = df.withColumn(OUTCOME, outcome.when(F.col("_sent"), _INVALID_OUTCOME))
    typed_df = coerce_numbers(df, NUMERIC_FIELDS).withColumnRenamed(
        "_row_number", "row_id"
    )
    aligned_df = template_df.unionByName(typed_df, allowMissingColumns=True)
    missing_features = {
        name: c for name, c in derive_features().items() if name not in raw_df.columns
    }
    return checkpoint(
        aligned_df.withColumns(
            {**missing_features, UPLOAD: F.lit(upload_id).cast("long")}
        )
    )


def _create_empty_upload_df(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [], schemas.UPLOAD_ROWS)


def _create_request_df(
    spark: SparkSession, upload_id: int, kind: str, file_name: str | None
) -> DataFrame:
    record = (upload_id, datetime.now(timezone.utc), kind, file_name)
    return create_literal_df(spark, [record], schemas.UPLOAD_REQUESTS)
