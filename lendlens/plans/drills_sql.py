"""DuckDB reference queries for the monitoring drills."""

from lendlens.plans.common_sql import drift_distances, numbers
from lendlens.plans.monitoring_sql import MONITORED_CODES, MONITORED_NUMERIC_COLUMNS
from lendlens.plans.scoring_sql import build_scoring_sql

_SWAP_PAIR = ("loan_amount", "property_value")

SWAPPED_ROWS = """
SELECT * REPLACE (property_value AS loan_amount, loan_amount AS property_value) FROM upload_rows
"""

SWAP_STATS = f"""
WITH changed AS ({SWAPPED_ROWS})
SELECT upload_id, column_name, count(*) AS n_rows, avg(a.x) AS original_mean,
    avg(b.x) AS changed_mean, first(a.x ORDER BY row_id) AS original_first,
    first(b.x ORDER BY row_id) AS changed_first
FROM {numbers("upload_rows", _SWAP_PAIR, "row_id", "upload_id")} a
JOIN {numbers("changed", _SWAP_PAIR, "row_id")} b USING (row_id, column_name)
GROUP BY ALL
"""

SWAP_DRIFT = f"""
WITH changed AS ({SWAPPED_ROWS}),
sides AS MATERIALIZED (
    SELECT 0 AS pair, true AS in_baseline, * FROM {build_scoring_sql("upload_rows")}
    UNION ALL SELECT 0, false, * FROM {build_scoring_sql("changed")})
SELECT column_name, measure, distance, drifted
FROM {drift_distances("sides", MONITORED_NUMERIC_COLUMNS, MONITORED_CODES)}
"""

DECISION_CHANGES = f"""
WITH changed AS ({SWAPPED_ROWS}),
both_ways AS (
    SELECT a.upload_id, a.loan_approved AS y, a.predicted_probability_approved AS p_before,
        b.predicted_probability_approved AS p_after,
        a.predicted_label_custom_threshold AS label_before,
        b.predicted_label_custom_threshold AS label_after
    FROM {build_scoring_sql("upload_rows")} a JOIN {build_scoring_sql("changed")} b USING (row_id))
SELECT upload_id, count(*) AS n_rows, avg(p_before) AS mean_probability_before,
    avg(p_after) AS mean_probability_after,
    count(*) FILTER (label_before = 1 AND label_after = 0) AS n_newly_denied,
    count(*) FILTER (label_before = 0 AND label_after = 1) AS n_newly_approved,
    avg((y = label_before)::INT) FILTER (y IN (0, 1)) AS accuracy_before,
    avg((y = label_after)::INT) FILTER (y IN (0, 1)) AS accuracy_after
FROM both_ways GROUP BY ALL
"""
