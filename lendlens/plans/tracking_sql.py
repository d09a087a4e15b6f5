"""DuckDB SQL implementation of the training run comparison."""

from lendlens.plans.common_sql import parse_decimal

RUN_COMPARISON = f"""
WITH latest AS (
    SELECT *, kind || '/' || entry_name AS name, {parse_decimal("entry_value")} AS number
    FROM run_log WHERE kind <> 'metric' OR number NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1),
runs AS (
    SELECT run_id, max(entry_value) FILTER (name = 'param/dataset_path') AS dataset_path,
        max(entry_value) FILTER (name = 'param/leader_model_id') AS leader_model_id,
        max(entry_value) FILTER (name = 'artifact/model_path') AS model_path,
        max(number) FILTER (name = 'metric/test_auc') AS test_auc,
        max(number) FILTER (name = 'metric/test_logloss') AS test_logloss
    FROM (SELECT DISTINCT run_id FROM run_log) LEFT JOIN latest USING (run_id) GROUP BY run_id)
SELECT *,
    dataset_path NOT NULL AND test_auc NOT NULL AND row_number() OVER (
        PARTITION BY dataset_path ORDER BY test_auc DESC NULLS LAST, run_id) = 1
        AS best_for_dataset,
    run_id IS NOT DISTINCT FROM (
        SELECT run_id FROM latest WHERE name = 'artifact/model_path' AND entry_value NOT NULL
        ORDER BY logged_at DESC, entry_id DESC LIMIT 1) AS newest_model
FROM runs
"""
