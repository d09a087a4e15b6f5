"""The two cleaning stages: parsing the raw register and validating loans for modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.names import column
from lendlens.functions.text import parse_decimal, strip
from lendlens.loans import ACTION, APPLICATION_ID, HAS_CO_APPLICANT, LOAN_ID, OUTCOME
from lendlens.operators import cleaning, screening
from lendlens.operators.columns import (
    ColumnRoles,
    describe_schema,
    drop_columns,
    map_columns,
    require_columns,
    standardize_names,
    get_string_columns,
)
from lendlens.operators.drift import compare_subsets
from lendlens.operators.summaries import missing_values
from lendlens.session import run_concurrently
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_loans, read_table

FIRST_STEP = "first_step"

# Columns checked by the validation rules, in rule order.
_SCORE_TYPES = ("co_applicant_credit_score_type", "applicant_credit_score_type")
_APPLICABLE_COLUMNS = ("co_applicant_age", "applicant_age", "loan_purpose")
_NON_NULL_COLUMNS = ("conforming_loan_limit", "state_code", "county_code")
_NON_ZERO_COLUMNS = ("tract_median_age_of_housing_units", "tract_owner_occupied_units")
_NON_NEGATIVE_COLUMNS = (
    "tract_median_age_of_housing_units",
    "tract_owner_occupied_units",
    "tract_to_msa_income_percentage",
    "ffiec_msa_md_median_family_income",
    "tract_minority_population_percent",
    "tract_population",
    "income",
    "property_value",
    "loan_term",
    "loan_amount",
)


def parse_applications(raw: DataFrame) -> DataFrame:
    """Parse raw register records into typed rows; undecided applications get a null outcome.

    Unused columns are pruned before any values are transformed, so they are never read.
    Unrecognized columns pass through as cleaned strings.
    """
    standardized = require_columns(standardize_names(raw), [ACTION])
    pruned = drop_columns(standardized, loans.UNUSED_COLUMNS).rows
    value_cols = [name for name in pruned.columns if name != APPLICATION_ID]
    non_string_cols = set(value_cols) - set(get_string_columns(pruned))
    stripped = cleaning.strip_text(
        map_columns(pruned, non_string_cols, lambda c: c.cast("string"))
    )

    # Derive the flag before the sentinel codes are recoded to labels.
    no_co_applicant = cleaning.any_equals(stripped, loans.NO_CO_APPLICANT_CODES)
    df = stripped.withColumns(
        {
            ACTION: parse_decimal(F.col(ACTION)),
            HAS_CO_APPLICANT: F.when(no_co_applicant, "0").otherwise("1"),
        }
    )
    # NA is a valid conforming_loan_limit category, meaning that no limit applies.
    code_cols = [
        c
        for c in value_cols
        if c not in (ACTION, *loans.MEASURES, "conforming_loan_limit")
    ]
    df = cleaning.nullify_tokens(df, code_cols, loans.BLANK_TOKENS)
    df = cleaning.nullify_tokens(df, loans.ZERO_CODED_MEASURES, ["0"])
    df = cleaning.recode_columns(df, loans.SENTINEL_LABELS)
    df = cleaning.coerce_numbers(df, loans.MEASURES)

    outcome = cleaning.to_binary_label(
        F.col(ACTION), loans.APPROVED_ACTIONS, loans.DENIED_ACTIONS
    )
    df = df.withColumns({OUTCOME: outcome, ACTION: F.col(ACTION).try_cast("int")})
    known_cols = (
        APPLICATION_ID,
        ACTION,
        OUTCOME,
        *loans.MEASURES,
        *loans.CODES,
        HAS_CO_APPLICANT,
    )
    ordered_cols = dict.fromkeys(
        name for name in (*known_cols, *df.columns) if name in df.columns
    )
    return df.select(*map(column, ordered_cols))


def decided_applications(raw: DataFrame) -> DataFrame:
    """Parse applications and keep those that were approved or denied (first cleaning stage)."""
    return parse_applications(raw).where(F.isnotnull(OUTCOME))


def build_validation_rules() -> list[screening.ValidationRule]:
    """Build the 18 rules a loan must pass to be used for modelling, in funnel order."""
    return [
        *[
            screening.forbid_values(name, loans.INVALID_SCORE_TYPES)
            for name in _SCORE_TYPES
        ],
        *[
            screening.forbid_values(name, [loans.NOT_APPLICABLE])
            for name in _APPLICABLE_COLUMNS
        ],
        screening.forbid_missing(_NON_NULL_COLUMNS),
        *[screening.forbid_zero(name) for name in _NON_ZERO_COLUMNS],
        *[screening.require_non_negative(name) for name in _NON_NEGATIVE_COLUMNS],
    ]


def normalize_codes(explored: DataFrame, spare: Sequence[str] = ()) -> DataFrame:
    """Strip string columns and replace unknown values with null, as the validation rules expect.

    Columns listed in ``spare`` are left unchanged.
    """
    require_columns(
        explored,
        [*_SCORE_TYPES, *_APPLICABLE_COLUMNS, *_NON_NULL_COLUMNS, *loans.MEASURES],
    )
    code_cols = [name for name in get_string_columns(explored) if name not in spare]
    return cleaning.nullify_tokens(
        map_columns(explored, code_cols, strip), code_cols, loans.UNKNOWN_TOKENS
    )


def flag_invalid_loans(explored: DataFrame, spare: Sequence[str] = ()) -> DataFrame:
    """Normalize loans and add ``first_step``, the first failed rule (null for valid loans)."""
    first_step = screening.first_failed_step(build_validation_rules())
    return (
        normalize_codes(explored, spare).drop(ACTION).withColumn(FIRST_STEP, first_step)
    )


def filter_valid_loans(explored: DataFrame) -> DataFrame:
    """Normalize loans and keep those that pass every validation rule (second cleaning stage)."""
    return screening.filter_valid_rows(
        normalize_codes(explored), build_validation_rules()
    ).drop(ACTION)


def usable_stored_loans(explored: DataFrame) -> DataFrame:
    """Run ``filter_valid_loans`` on a stored table, pushing numeric filters below normalization."""
    typed = require_columns(explored, loans.MEASURES)
    return filter_valid_loans(
        screening.apply_pushdown_filters(typed, build_validation_rules())
    )


def clean_for_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw register's decided applications as the typed table ``explored_loans``.

    The summary reports row counts, dropped and missing columns, and each column's role.
    """
    outputs = Outputs(spark, output_dir)
    raw = standardize_names(read_table(spark, data_dir, "applications", spread=True))
    explored = outputs.publish("explored_loans", decided_applications(raw))
    _, dropped, not_found = drop_columns(raw, loans.UNUSED_COLUMNS)
    summary = {
        "rows_before": raw.count(),
        "rows_after": explored.count(),
        "dropped_columns": dropped,
        "columns_not_found": not_found,
        "columns": describe_schema(explored, APPLICATION_ID, OUTCOME),
    }
    outputs.write_summary("typing_summary", summary)
    return explored


def clean_for_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rows of ``explored_loans`` that pass validation as ``model_loans``.

    The summary reports how many rows each rule removed and how many missing values remain.
    """
    outputs = Outputs(spark, output_dir)
    explored = read_loans(spark, data_dir, "explored_loans", spread=True)
    valid_loans = usable_stored_loans(require_columns(explored, [ACTION, OUTCOME]))
    published, steps = run_concurrently(
        spark,
        [
            lambda: outputs.publish("model_loans", valid_loans),
            lambda: cleaning_funnel(spark, data_dir).collect(),
        ],
    )
    missing = missing_values(
        published, ColumnRoles.of(published, without=loans.MEASURES)
    ).collect()
    summary = {
        "steps": [step.asDict() for step in steps],
        "missing_values": {row.column_name: row.missing_count for row in missing},
    }
    outputs.write_summary("screening_summary", summary)
    return published


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans removed by each validation rule, in rule order."""
    explored = read_loans(spark, data_dir, "explored_loans")
    return screening.build_funnel(normalize_codes(explored), build_validation_rules())


def rejected_loans_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected loan with all the validation rules it fails."""
    normalized = normalize_codes(read_loans(spark, data_dir, "explored_loans"))
    return screening.get_rejected_rows(
        normalized, build_validation_rules(), [LOAN_ID, OUTCOME]
    )


def cleaning_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift caused by dropping invalid loans in each column, including the outcome."""
    flagged = flag_invalid_loans(
        read_loans(spark, data_dir, "explored_loans", spread=True)
    )
    roles = ColumnRoles.of(flagged, without=[LOAN_ID, FIRST_STEP])
    drift = compare_subsets(flagged, roles, F.lit(True), F.isnull(FIRST_STEP))
    return drift.withColumnsRenamed({"n_baseline": "n_before", "n_current": "n_after"})
