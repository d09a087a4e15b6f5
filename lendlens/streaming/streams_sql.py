"""DuckDB reference queries for the expected streaming output once all input is processed."""

from lendlens.plans.common_sql import drift_distances, finite_or_null
from lendlens.plans.monitoring_sql import DECISION_LOG, MONITORED_CODES, batch_pairs
from lendlens.plans.scoring_sql import PREDICTIONS
from lendlens.plans.uploads_sql import MONITORING_TABLES

_DEDUPLICATED_LOG = f"(SELECT DISTINCT * FROM {DECISION_LOG})"

STREAMED_PREDICTIONS = (
    f"SELECT * EXCLUDE (loan_approved, custom_threshold) FROM ({PREDICTIONS})"
)

UPLOAD_DRIFT = f"WITH {MONITORING_TABLES} FROM drift"

RUNNING_SUMMARY = f"""
SELECT batch_id, count(*) AS n_loans, avg(predicted_label_custom_threshold) AS approved_rate,
    avg({finite_or_null("predicted_probability_approved")}) AS mean_probability,
    count(*) FILTER (loan_approved = 1 AND predicted_label_custom_threshold = 1) AS tp,
    count(*) FILTER (loan_approved = 0 AND predicted_label_custom_threshold = 1) AS fp,
    count(*) FILTER (loan_approved = 1 AND predicted_label_custom_threshold = 0) AS fn,
    count(*) FILTER (loan_approved = 0 AND predicted_label_custom_threshold = 0) AS tn
FROM {_DEDUPLICATED_LOG} GROUP BY ALL
"""

RUNNING_CATEGORY_DRIFT = f"""
WITH sides AS {batch_pairs(_DEDUPLICATED_LOG)}
SELECT pair AS batch_id, column_name, n_current AS n_values, distance, drifted
FROM {drift_distances("sides", (), MONITORED_CODES)}
"""
