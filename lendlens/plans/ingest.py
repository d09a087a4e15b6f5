"""CSV ingestion and export for loan data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.loans import (
    ACTION,
    APPLICATION_ID,
    CODE_DESCRIPTIONS,
    KEPT_COLUMNS,
    UNUSED_COLUMNS,
)
from lendlens.operators.columns import require_columns, standardize_names
from lendlens.operators.csv_lines import (
    STATUS_OK,
    check_headers,
    count_by_status,
    parse_lines,
)
from lendlens.session import run_concurrently
from lendlens.sources import schemas
from lendlens.sources.csv_files import read_lines, read_text_csv, read_typed_csv
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import create_literal_df, read_loans, read_table


def import_register(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load register CSV files with a common header into ``applications`` as string columns.

    Each record is assigned an ``application_id`` based on its position in the files. The standard
    code descriptions are also written to the ``code_labels`` lookup table.
    """
    raw_df = standardize_names(read_text_csv(spark, csv_path, number_as=APPLICATION_ID))
    applications_df = require_columns(raw_df, [ACTION])
    outputs = Outputs(spark, output_dir)
    label_rows = [
        (name, *entry)
        for name, codes in CODE_DESCRIPTIONS.items()
        for entry in codes.items()
    ]
    outputs.publish(
        "code_labels", create_literal_df(spark, label_rows, schemas.CODE_LABELS)
    )
    return outputs.publish("applications", applications_df)


def import_lines(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Stage files with inconsistent headers or malformed lines in ``csv_lines`` for validation."""
    return Outputs(spark, output_dir).publish("csv_lines", read_lines(spark, csv_path))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each register file's header for missing, extra and duplicate columns before loading."""
    return check_headers(
        read_table(spark, data_dir, "csv_lines"), KEPT_COLUMNS, UNUSED_COLUMNS
    )


def raw_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest register files with inconsistent headers and assign each line a parse status.

    All parsed lines are written to ``parsed_lines``. Valid lines are also written to
    ``applications`` as string columns, using the line ID as the application ID. The ``not_loaded``
    report counts rejected lines by file and status.
    """
    outputs = Outputs(spark, output_dir)
    parsed_df = parse_lines(
        read_table(spark, data_dir, "csv_lines"), KEPT_COLUMNS, ACTION
    )
    lines_df = outputs.publish("parsed_lines", parsed_df)
    valid_df = lines_df.where(F.col("status") == STATUS_OK).select(
        F.col("line_id").alias(APPLICATION_ID), *KEPT_COLUMNS
    )
    rejected_counts = count_by_status(lines_df.where(F.col("status") != STATUS_OK))
    run_concurrently(
        spark,
        [
            lambda: outputs.publish("applications", valid_df),
            lambda: outputs.write_json("not_loaded", rejected_counts),
        ],
    )
    return lines_df


def typed_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``explored_loans`` to CSV for other tools and read it back with the same schema."""
    loans_df = read_loans(spark, data_dir, "explored_loans")
    csv_dir = Outputs(spark, output_dir).write_csv("explored_loans_csv", loans_df)
    return read_typed_csv(spark, csv_dir, loans_df.schema)
