"""DuckDB SQL for scoring with the exported models."""

from lendlens.loans import MEASURES
from lendlens.plans.common_sql import decision, finite_or_null, log_loss, numbers, texts
from lendlens.plans.evaluation_sql import summaries
from lendlens.plans.features_sql import UPLOAD_CODES

_NUMERIC_FEATURES = (
    *MEASURES,
    "log_loan_amount",
    "log_property_value",
    "log_income",
    "loan_to_value_ratio",
)

USABLE_MODELS = """(
    SELECT *, row_number() OVER (ORDER BY modified_at DESC, model_id DESC) = 1 AS in_service
    FROM saved_models WHERE is_file AND NOT starts_with(file_name, '.'))"""


def build_scoring_sql(table: str, model_filter: str = "in_service") -> str:
    """Build a subquery with a probability and decision per row of ``table`` and selected model."""
    return f"""(
        WITH addends AS (
            SELECT row_id, model_id, weight * (x - center) AS addend
            FROM {numbers(table, _NUMERIC_FEATURES, "row_id")}
            JOIN model_terms ON feature = column_name AND category IS NULL
            UNION ALL SELECT row_id, model_id, weight FROM {texts(table, UPLOAD_CODES, "row_id")}
            JOIN model_terms ON feature = column_name AND category = code),
        sums AS (SELECT row_id, model_id, sum({finite_or_null("addend")}) AS z FROM addends GROUP BY ALL)
        SELECT {table}.*, model_id, in_service,
            1 / (1 + exp(-(coalesce({finite_or_null("intercept")}, 0) + coalesce(z, 0))))
                AS predicted_probability_approved,
            {decision("predicted_probability_approved")} AS predicted_label_custom_threshold
        FROM {table} JOIN {USABLE_MODELS} ON {model_filter}
        LEFT JOIN sums USING (row_id, model_id))"""


PREDICTIONS = f"""
SELECT row_id, upload_id, loan_approved, model_id, predicted_probability_approved,
    predicted_label_custom_threshold, 0.65::DOUBLE AS custom_threshold
FROM {build_scoring_sql("upload_rows")}
"""

FULL_PREDICTIONS = f"""
SELECT * EXCLUDE (model_id, in_service), 0.65::DOUBLE AS custom_threshold
FROM {build_scoring_sql("upload_rows")}
"""

UPLOAD_SUMMARIES = f"""
WITH predictions AS MATERIALIZED (
    SELECT upload_id, loan_approved AS y, predicted_probability_approved AS p,
        predicted_label_custom_threshold AS decision
    FROM {build_scoring_sql("upload_rows")})
{summaries("predictions", "upload_id")}
"""

MODEL_COMPARISON = f"""
SELECT model_id, in_service, avg(decision) AS approved_rate,
    count(*) FILTER (decision <> served) AS n_disagreements,
    avg((decision = loan_approved)::INT) FILTER (loan_approved IN (0, 1)) AS accuracy,
    avg({log_loss("loan_approved", "predicted_probability_approved")}) AS logloss
FROM (
    SELECT *, predicted_label_custom_threshold AS decision,
        max(decision) FILTER (in_service) OVER (PARTITION BY row_id) AS served
    FROM {build_scoring_sql("upload_rows", "true")})
GROUP BY ALL
"""
