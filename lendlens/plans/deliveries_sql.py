"""DuckDB reference queries for per-delivery register snapshots and full-table diffs."""

from lendlens.plans.cleaning_sql import DECIDED_APPLICATIONS, VALID_APPLICATIONS
from lendlens.plans.features_sql import APPLICATION_FEATURES

_RECORD_STATES = """(
    SELECT 1 AS load_number, 0 AS change_id, false AS retracted, * FROM main.applications
    UNION ALL BY NAME
    SELECT 1 + dense_rank() OVER (ORDER BY delivery_id) AS load_number, * EXCLUDE delivery_id
    FROM application_changes)"""

CURRENT_REGISTER = f"""
SELECT * EXCLUDE (load_number, change_id, retracted) FROM {_RECORD_STATES}
QUALIFY NOT retracted AND row_number() OVER (
    PARTITION BY application_id ORDER BY load_number DESC, change_id DESC) = 1
"""


def _unpivot_stage(stage: str, query: str) -> str:
    # Encode nulls as '' so UNPIVOT keeps them; the '=' prefix distinguishes non-null values.
    cols = "COLUMNS(* EXCLUDE application_id)"
    is_negative_zero = f"typeof({cols}) = 'DOUBLE' AND {cols}::VARCHAR = '-0.0'"
    encoded = f"coalesce('=' || if({is_negative_zero}, '0.0', {cols}::VARCHAR), '')"
    return f"""
        SELECT '{stage}' AS stage, application_id.load AS load, application_id.id AS id, name, value
        FROM (UNPIVOT (SELECT application_id, {encoded} FROM ({query})) ON {cols})"""


# The stage queries read ``applications``, shadowed here by a CTE with one full snapshot per load.
STAGE_DIFFERENCES = f"""
WITH loads AS (SELECT DISTINCT load_number AS load FROM {_RECORD_STATES}),
applications AS MATERIALIZED (
    SELECT {{'load': load, 'id': s.application_id}} AS application_id,
        s.* EXCLUDE (load_number, change_id, retracted, application_id)
    FROM loads JOIN {_RECORD_STATES} s ON load_number <= load
    QUALIFY NOT retracted AND row_number() OVER (
        PARTITION BY load, s.application_id ORDER BY load_number DESC, change_id DESC) = 1),
cells AS MATERIALIZED (
    {_unpivot_stage("raw", "FROM applications")}
    UNION ALL {_unpivot_stage("explored", DECIDED_APPLICATIONS)}
    UNION ALL {_unpivot_stage("screened", VALID_APPLICATIONS)}
    UNION ALL {_unpivot_stage("features", APPLICATION_FEATURES)}),
earlier AS (SELECT * REPLACE (load + 1 AS load) FROM cells)
SELECT load::INT AS load_number, stage, id AS application_id,
    CASE WHEN count(earlier.value) = 0 THEN 'added' WHEN count(cells.value) = 0 THEN 'removed'
        ELSE 'altered' END AS change_kind,
    if(change_kind = 'altered', string_agg(name, '|' ORDER BY name), NULL) AS altered_columns
FROM cells FULL JOIN earlier USING (stage, load, id, name)
WHERE cells.value IS DISTINCT FROM earlier.value
    AND load BETWEEN 2 AND (SELECT max(load) FROM loads)
GROUP BY load, stage, id
"""
