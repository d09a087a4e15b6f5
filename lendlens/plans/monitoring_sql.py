"""DuckDB SQL for the profiles and drift of the scored batches."""

from lendlens.loans import MEASURES
from lendlens.plans.common_sql import (
    decision,
    drift_distances,
    numbers,
    safe_divide,
    texts,
)
from lendlens.plans.features_sql import UPLOAD_CODES

MONITORED_NUMERIC_COLUMNS = (
    "loan_amount",
    "property_value",
    "income",
    "loan_to_value_ratio",
    "predicted_probability_approved",
)
MONITORED_CODES = (
    "loan_approved",
    "loan_purpose",
    "occupancy_type",
    "predicted_label_custom_threshold",
)
_PROFILED_CODES = (
    "loan_approved",
    "loan_purpose",
    "occupancy_type",
    "state_code",
    "county_code",
)

DECISION_LOG = f"""(
    SELECT *, {decision("predicted_probability_approved")} AS predicted_label_custom_threshold,
        batch_id = min(batch_id) OVER () AS in_baseline
    FROM scored_loans)"""

_NUMERIC_STATS = """
    count(*) - count(x) AS missing_count, missing_count / count(*) AS missing_share,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS std,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75"""


def batch_pairs(log_table: str) -> str:
    """Build a subquery of each later batch's rows plus the baseline rows, keyed by ``pair``."""
    return f"""(
        FROM (SELECT DISTINCT batch_id AS pair FROM {log_table} WHERE NOT in_baseline)
        JOIN {log_table} ON in_baseline OR batch_id = pair)"""


BASELINE_PROFILE = f"""
WITH baseline AS (FROM {DECISION_LOG} WHERE in_baseline)
SELECT column_name, 'numeric' AS column_role, count(*) AS n_rows, {_NUMERIC_STATS}
FROM {numbers("baseline", MONITORED_NUMERIC_COLUMNS)} GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'categorical' AS column_role, sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (code IS NULL), 0)::BIGINT AS missing_count,
    missing_count / n_rows AS missing_share, count(code) AS distinct_count,
    first(code ORDER BY n DESC, code) FILTER (code NOT NULL) AS top_value,
    max(n) FILTER (code NOT NULL) AS top_count
FROM (SELECT *, count(*) AS n FROM {texts("baseline", _PROFILED_CODES)} GROUP BY ALL)
GROUP BY column_name
"""

BATCH_DISTANCES = f"""
WITH sides AS {batch_pairs(DECISION_LOG)}
SELECT pair AS batch_id, * EXCLUDE pair
FROM {drift_distances("sides", MONITORED_NUMERIC_COLUMNS, MONITORED_CODES)}
"""

BATCH_DRIFT = f"""
SELECT batch_id, column_name, measure, distance, drifted,
    avg(drifted::INT) OVER (PARTITION BY batch_id) AS drifted_share,
    drifted_share >= 0.5 AS dataset_drift
FROM ({BATCH_DISTANCES})
"""

BATCH_PROFILES = f"""
SELECT batch_id, column_name, {_NUMERIC_STATS}
FROM {numbers("scored_loans", MONITORED_NUMERIC_COLUMNS, "batch_id")} GROUP BY batch_id, column_name
"""

CATEGORY_SHARES = f"""
WITH log AS {DECISION_LOG},
counts AS (
    SELECT shown, column_name, code, count(*) FILTER (batch_id = shown) AS n_rows,
        count(*) FILTER (in_baseline) AS n_baseline
    FROM (SELECT DISTINCT batch_id AS shown FROM log)
    JOIN {texts("log", MONITORED_CODES, "batch_id", "in_baseline")}
        ON in_baseline OR batch_id = shown
    WHERE code NOT NULL GROUP BY ALL)
SELECT shown AS batch_id, column_name, code AS category, n_rows,
    {safe_divide("n_rows", "sum(n_rows) OVER own")} AS share,
    {safe_divide("n_baseline", "sum(n_baseline) OVER own")} AS baseline_share
FROM counts WINDOW own AS (PARTITION BY shown, column_name)
"""

STATE_DRIFT = f"""
WITH sides AS (SELECT *, state_code AS pair FROM {DECISION_LOG} WHERE state_code NOT NULL)
SELECT pair AS state_code, column_name, n_baseline, n_current, distance, drifted
FROM {drift_distances("sides", MONITORED_NUMERIC_COLUMNS, ())}
"""

SERVING_DRIFT = f"""
WITH sides AS (
    SELECT *, upload_id AS pair, false AS in_baseline FROM upload_rows
    UNION ALL BY NAME
    SELECT *, true AS in_baseline
    FROM model_loans, (SELECT DISTINCT upload_id AS pair FROM upload_rows))
SELECT pair AS upload_id, column_name, measure, distance, drifted
FROM {drift_distances("sides", MEASURES, UPLOAD_CODES)}
"""
