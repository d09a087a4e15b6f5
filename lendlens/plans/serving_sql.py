"""DuckDB SQL for scoring and monitoring CSV files of any schema."""

from lendlens.plans.common_sql import (
    parse_decimal,
    decision,
    drift_distances,
    finite_or_null,
    strip_whitespace,
    null_if_in,
)
from lendlens.plans.features_sql import with_features
from lendlens.plans.ingest_sql import NULL_TOKENS, SPLIT_LINES
from lendlens.plans.scoring_sql import USABLE_MODELS

_NUMERIC_COLUMNS = (
    "loan_amount",
    "property_value",
    "income",
    "loan_to_value_ratio",
    "interest_rate",
)
_CATEGORICAL_COLUMNS = (
    "loan_approved",
    "loan_purpose",
    "occupancy_type",
    "property_type",
)
_DISTANCES = drift_distances(
    "sides",
    (*_NUMERIC_COLUMNS, "predicted_probability_approved"),
    (*_CATEGORICAL_COLUMNS, "predicted_label_custom_threshold"),
)


def _build_pivot_sql(value_column: str, field_names: tuple[str, ...]) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (name = '{name}') AS {name}"
        for name in field_names
    )


SCORED_FILE_LINES = f"""
WITH {SPLIT_LINES},
loaded AS MATERIALIZED (
    SELECT l.*, names FROM split_lines l JOIN headers h USING (file_id)
    WHERE list_unique(names) = len(names) AND len(l.fields) = len(names)
        AND l.line_text NOT IN ('', h.line_text)),
sent AS MATERIALIZED (
    SELECT line_id, name, {parse_decimal(strip_whitespace("field"))} AS x,
        {null_if_in("field", NULL_TOKENS)} AS code
    FROM (SELECT line_id, unnest(names) AS name, unnest(fields) AS field FROM loaded)),
measures AS (
    SELECT line_id, 0 AS preapproval, 0 AS reverse_mortgage, {_build_pivot_sql("x", _NUMERIC_COLUMNS[:3])}
    FROM sent GROUP BY line_id),
computed AS (
    UNPIVOT ({with_features("measures")})
    ON log_loan_amount, log_property_value, log_income, loan_to_value_ratio INTO NAME name VALUE x),
all_fields AS MATERIALIZED (
    FROM sent UNION ALL BY NAME FROM computed ANTI JOIN sent USING (line_id, name)),
model AS (FROM {USABLE_MODELS} WHERE in_service),
terms AS (
    SELECT *, translate(lower({strip_whitespace("feature")}), '- ', '__') AS name
    FROM model_terms JOIN model USING (model_id) WHERE name <> 'loan_approved'),
addends AS (
    SELECT line_id, weight * (x - center) AS addend
    FROM all_fields JOIN terms USING (name) WHERE category IS NULL
    UNION ALL SELECT line_id, weight FROM all_fields JOIN terms USING (name) WHERE category = code),
scored AS MATERIALIZED (
    SELECT *, 1 / (1 + exp(-(coalesce({finite_or_null("intercept")}, 0) + coalesce(z, 0))))
            AS predicted_probability_approved,
        {decision("predicted_probability_approved")} AS predicted_label_custom_threshold,
        file_id = min(file_id) OVER () AS in_baseline
    FROM loaded JOIN model ON true
    JOIN (
        SELECT line_id, {_build_pivot_sql("x", _NUMERIC_COLUMNS)}, {_build_pivot_sql("code", _CATEGORICAL_COLUMNS)}
        FROM all_fields GROUP BY line_id) USING (line_id)
    LEFT JOIN (
        SELECT line_id, sum({finite_or_null("addend")}) AS z FROM addends GROUP BY ALL) USING (line_id)),
sides AS MATERIALIZED (
    FROM (SELECT DISTINCT file_id AS pair FROM scored WHERE NOT in_baseline)
    JOIN scored ON in_baseline OR file_id = pair),
verdicts AS (
    SELECT pair AS file_id, string_agg(column_name, '|' ORDER BY column_name) AS compared,
        string_agg(column_name, '|' ORDER BY column_name) FILTER (drifted) AS drifting
    FROM {_DISTANCES} GROUP BY pair)
SELECT line_id, file_id, array_to_string(fields, '|') AS sent_fields,
    predicted_probability_approved, predicted_label_custom_threshold,
    if(in_baseline, NULL, coalesce(compared, '')) AS compared_columns,
    if(in_baseline, NULL, coalesce(drifting, '')) AS drifted_columns
FROM scored LEFT JOIN verdicts USING (file_id)
"""
