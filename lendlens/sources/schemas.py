"""Explicit schemas for inputs read without schema inference, such as streams and uploads."""

from __future__ import annotations

from collections.abc import Iterable

from lendlens import loans
from lendlens.loans import OUTCOME, PROBABILITY


def _columns(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_FEATURE_CODES = [name for name in loans.CODES if name not in loans.NON_FEATURE_CODES]

# Register files have additional columns; only those declared here are read.
APPLICATIONS = (
    f"{loans.APPLICATION_ID} bigint, {_columns(loans.KEPT_COLUMNS, 'string')}"
)

USABLE_APPLICATIONS = ", ".join(
    [
        f"{loans.APPLICATION_ID} bigint, {OUTCOME} int",
        _columns(loans.MEASURES, "double"),
        _columns([*loans.CODES, loans.HAS_CO_APPLICANT], "string"),
    ]
)

CODE_LABELS = "column_name string, code string, meaning string"

UPLOAD_REQUESTS = (
    "upload_id bigint, received_at timestamp, kind string, file_name string"
)

UPLOAD_ROWS = ", ".join(
    [
        f"row_id bigint, upload_id bigint, {OUTCOME} int",
        _columns(loans.MEASURES, "double"),
        _columns([*_FEATURE_CODES, loans.HAS_CO_APPLICANT], "string"),
        _columns(loans.DERIVED_FEATURES, "double"),
    ]
)

SCORED_LOANS = (
    f"score_id bigint, batch_id bigint, {OUTCOME} int,"
    f" loan_purpose string, occupancy_type string, {PROBABILITY} double"
)
