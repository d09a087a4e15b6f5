"""DuckDB SQL implementation of the scoring service's upload validation and drift monitoring."""

from lendlens.loans import MONITORED_INPUTS
from lendlens.plans.common_sql import drift_distances, finite_or_null
from lendlens.plans.monitoring_sql import MONITORED_CODES, MONITORED_NUMERIC_COLUMNS
from lendlens.plans.scoring_sql import build_scoring_sql

_POPULATED_COLUMNS = ", ".join(
    f"if(count({finite_or_null(name) if name in MONITORED_NUMERIC_COLUMNS else name}) > 0, '{name}', NULL)"
    for name in MONITORED_INPUTS
)

UPLOAD_VERDICTS = f"""
SELECT upload_id, count(row_id) AS n_rows, count(loan_approved) > 0 AS has_outcome,
    if(has_outcome, count(*) FILTER (coalesce(loan_approved, -1) NOT IN (0, 1)), 0)
        AS n_bad_outcomes,
    CASE WHEN file_name IS NULL THEN 'no_file' WHEN file_name NOT ILIKE '%.csv' THEN 'not_csv'
        WHEN n_rows = 0 THEN 'empty' WHEN n_bad_outcomes > 0 THEN 'bad_outcome'
        ELSE 'ok' END AS verdict,
    concat_ws(',', {_POPULATED_COLUMNS}) AS monitored_columns
FROM uploads LEFT JOIN upload_rows USING (upload_id) WHERE kind <> 'reset'
GROUP BY upload_id, file_name
"""

# Common table expressions that process the requests sequentially.
MONITORING_TABLES = f"""
RECURSIVE queue AS MATERIALIZED (
    SELECT upload_id, kind, verdict, row_number() OVER (ORDER BY received_at, upload_id) AS turn
    FROM uploads LEFT JOIN ({UPLOAD_VERDICTS}) USING (upload_id)
    WHERE EXISTS (FROM saved_models WHERE is_file AND NOT starts_with(file_name, '.'))),
handled(turn, upload_id, upload_role, held) AS (
    SELECT 0::BIGINT, NULL::BIGINT, '', NULL::BIGINT
    UNION ALL
    SELECT queue.turn, queue.upload_id,
        CASE WHEN kind = 'reset' THEN 'reset' WHEN verdict <> 'ok' THEN 'rejected'
            WHEN held IS NULL THEN 'baseline' ELSE 'current' END,
        CASE WHEN kind = 'reset' THEN NULL WHEN verdict <> 'ok' THEN held
            ELSE coalesce(held, queue.upload_id) END
    FROM handled JOIN queue ON queue.turn = handled.turn + 1),
predictions AS MATERIALIZED {build_scoring_sql("upload_rows")},
sides AS MATERIALIZED (
    SELECT h.upload_id AS pair, p.upload_id = held AS in_baseline, p.*
    FROM handled h JOIN predictions p ON p.upload_id IN (h.upload_id, held)
    WHERE upload_role = 'current'),
drift AS (
    SELECT upload_id, column_name, held AS baseline_upload_id, measure, distance, drifted
    FROM {drift_distances("sides", MONITORED_NUMERIC_COLUMNS, MONITORED_CODES)} JOIN handled ON upload_id = pair)
"""

UPLOAD_LEDGER = f"""
WITH {MONITORING_TABLES}
SELECT upload_id, upload_role, n_rows, approved_rate, mean_probability, baseline_upload_id,
    n_compared, n_drifted, 2 * n_drifted >= n_compared AS dataset_drift
FROM handled
LEFT JOIN (
    SELECT upload_id, count(*) AS n_rows, avg(predicted_label_custom_threshold) AS approved_rate,
        avg(predicted_probability_approved) AS mean_probability
    FROM predictions JOIN queue USING (upload_id) WHERE verdict = 'ok' GROUP BY ALL
) USING (upload_id)
LEFT JOIN (
    SELECT upload_id, baseline_upload_id, count(*)::INT AS n_compared,
        count(*) FILTER (drifted)::INT AS n_drifted
    FROM drift GROUP BY ALL
) USING (upload_id)
WHERE turn > 0
"""
