"""DuckDB reference queries for the cleaning stages."""

from lendlens.loans import BLANK_TOKENS, CODES, MEASURES, UNKNOWN_TOKENS
from lendlens.plans.common_sql import (
    parse_decimal,
    drift_distances,
    finite_or_null,
    strip_whitespace,
    null_if_in,
)

_TEXT_COLUMNS = (*CODES, "has_co_applicant")
_AGE = "WHEN '8888' THEN 'Not_applicable' WHEN '9999' THEN 'No_co_applicant'"
_EXEMPT = "WHEN '1111' THEN 'Exempt'"
_LABELS = {
    "reverse_mortgage": _EXEMPT,
    "open_end_line_of_credit": _EXEMPT,
    "business_or_commercial_purpose": _EXEMPT,
    "applicant_credit_score_type": _EXEMPT,
    "co_applicant_credit_score_type": f"{_EXEMPT} WHEN '10' THEN 'No_co_applicant'",
    "applicant_age": _AGE,
    "co_applicant_age": _AGE,
}


def _parse_column(name: str) -> str:
    if name in ("ffiec_msa_md_median_family_income", "tract_to_msa_income_percentage"):
        return parse_decimal(f"nullif({name}, '0')")
    if name in MEASURES:
        return parse_decimal(name)
    if name == "conforming_loan_limit":
        return name
    cleaned = null_if_in(name, BLANK_TOKENS)
    return (
        f"CASE {name} {_LABELS[name]} ELSE {cleaned} END"
        if name in _LABELS
        else cleaned
    )


_FAILURE_CONDITIONS = (
    "co_applicant_credit_score_type IN ('11', '12', '13', '14', '15')",
    "applicant_credit_score_type IN ('11', '12', '13', '14', '15')",
    "co_applicant_age = 'Not_applicable'",
    "applicant_age = 'Not_applicable'",
    "loan_purpose = 'Not_applicable'",
    "conforming_loan_limit IS NULL OR state_code IS NULL OR county_code IS NULL",
    "tract_median_age_of_housing_units = 0",
    "tract_owner_occupied_units = 0",
    *(
        f"coalesce({finite_or_null(name)}, -1) < 0"
        for name in (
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
    ),
)


def _with_failed_steps(table: str) -> str:
    """Build a subquery that normalizes rows and lists their failed rule numbers in ``failed``."""
    normalized = ", ".join(
        f"{null_if_in(strip_whitespace(c), UNKNOWN_TOKENS)} AS {c}"
        for c in _TEXT_COLUMNS
    )
    failed = " || ".join(
        f"if({condition}, [{step}], [])"
        for step, condition in enumerate(_FAILURE_CONDITIONS, 1)
    )
    return f"(SELECT *, {failed} AS failed FROM (SELECT * REPLACE ({normalized}) FROM {table}))"


def _select_valid(table: str) -> str:
    return f"SELECT * EXCLUDE (action_taken, failed) FROM {_with_failed_steps(table)} WHERE len(failed) = 0"


DECIDED_APPLICATIONS = f"""
SELECT application_id, ({parse_decimal("action_taken")})::INT AS action_taken,
    ({parse_decimal("raw.action_taken")} < 3)::INT AS loan_approved,
    {", ".join(f"{_parse_column(name)} AS {name}" for name in (*MEASURES, *CODES))},
    if(raw.co_applicant_age = '9999' OR raw.co_applicant_credit_score_type = '10', '0', '1')
        AS has_co_applicant
FROM (SELECT application_id, {strip_whitespace("COLUMNS(* EXCLUDE application_id)")} FROM applications) raw
WHERE {parse_decimal("raw.action_taken")} IN (1, 2, 3)
"""

VALID_LOANS = _select_valid("explored_loans")

VALID_APPLICATIONS = (
    f"WITH decided AS MATERIALIZED ({DECIDED_APPLICATIONS}) {_select_valid('decided')}"
)

REJECTED_LOANS = f"""
SELECT loan_id, loan_approved, failed[1] AS first_step, len(failed)::INT AS n_failed,
    array_to_string(failed, ',') AS failed_steps
FROM {_with_failed_steps("explored_loans")} WHERE len(failed) > 0
"""

# Omits the free-text description column.
FUNNEL_COUNTS = f"""
SELECT step::INT AS step,
    count(loan_id) FILTER (coalesce(failed[1], 99) >= step) AS n_before,
    count(loan_id) FILTER (failed[1] = step) AS n_removed,
    n_before - n_removed AS n_after
FROM range(1, 19) steps(step) LEFT JOIN {_with_failed_steps("explored_loans")} ON true
GROUP BY steps.step
"""

CLEANING_DRIFT = f"""
WITH judged AS MATERIALIZED {_with_failed_steps("explored_loans")},
sides AS (
    SELECT 0 AS pair, true AS in_baseline, * FROM judged
    UNION ALL SELECT 0, false, * FROM judged WHERE len(failed) = 0)
SELECT column_name, n_baseline AS n_before, n_current AS n_after, measure, distance, drifted
FROM {drift_distances("sides", MEASURES, ("loan_approved", *_TEXT_COLUMNS))}
"""
