"""DuckDB SQL for the data quality checks on the raw register."""

from lendlens.loans import BLANK_TOKENS, MEASURES
from lendlens.plans.cleaning_sql import DECIDED_APPLICATIONS, VALID_APPLICATIONS
from lendlens.plans.common_sql import (
    parse_decimal,
    safe_divide,
    strip_whitespace,
    texts,
    null_if_in,
)

_LENDER = f"coalesce({null_if_in(strip_whitespace('lei'), BLANK_TOKENS)}, '(none)')"

_BASE_CTES = """
ordinals AS (
    SELECT name AS column_name, cid::INT AS ordinal FROM pragma_table_info('applications')
    WHERE name <> 'application_id'),
records AS (
    SELECT application_id,
        list_transform([*COLUMNS(* EXCLUDE application_id)],
            lambda cell: nullif(nullif(cell, ''), 'NA')) AS cells
    FROM applications),
cells AS (SELECT application_id, column_name, cells[ordinal] AS cell FROM records, ordinals)
"""

_COLUMN_PAIR_CTES = """
whole_columns AS MATERIALIZED (
    SELECT column_name, list(hash(cell) ORDER BY application_id) AS hashes FROM cells GROUP BY ALL),
pairs AS (
    SELECT a.column_name AS earlier, b.column_name AS later, len(a.hashes) AS n_rows,
        len(list_filter(list_zip(a.hashes, b.hashes), lambda two: two[1] = two[2])) AS n_equal
    FROM (FROM whole_columns NATURAL JOIN ordinals) a
    JOIN (FROM whole_columns NATURAL JOIN ordinals) b ON a.ordinal < b.ordinal),
similar_pairs AS (FROM pairs WHERE n_equal * 20 >= n_rows * 19)
"""

_VERDICTS_CTE = """
verdicts AS (
    SELECT column_name, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
        count(cell) AS distinct_count,
        first(cell ORDER BY n DESC, cell) FILTER (cell NOT NULL) AS top_value,
        coalesce(max(n) FILTER (cell NOT NULL), 0) / sum(n) AS top_share,
        CASE WHEN distinct_count = 0 THEN 'empty' WHEN distinct_count = 1 THEN 'constant'
            WHEN top_share >= 0.95 THEN 'almost_constant' ELSE 'varied' END AS verdict
    FROM (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL) GROUP BY column_name)
"""

OUTCOME_COUNTS = f"""
WITH actions AS (SELECT {parse_decimal(strip_whitespace("action_taken"))} AS action FROM applications),
counts AS (
    SELECT 'approve' AS outcome, count(*) AS n_applications FROM actions WHERE action IN (1, 2)
    UNION ALL SELECT 'deny', count(*) FROM actions WHERE action = 3)
SELECT *, {safe_divide("n_applications", "sum(n_applications) OVER ()")} AS share,
    (SELECT count(*) FROM applications) AS total_rows,
    (SELECT count(*) - 1 FROM (DESCRIBE applications))::INT AS total_columns
FROM counts
"""

COLUMN_TYPES = f"""
WITH {_BASE_CTES},
kinds AS (
    SELECT column_name, {null_if_in(strip_whitespace("cell"), BLANK_TOKENS)} AS value,
        CASE WHEN value IS NULL THEN 'missing'
            WHEN regexp_full_match(value, '[+-]?[0-9]{{1,18}}') THEN 'whole'
            WHEN {parse_decimal("value")} NOT NULL THEN 'decimal' ELSE 'text' END AS kind
    FROM cells)
SELECT column_name, ordinal, count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'whole') AS n_whole, count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
        WHEN n_whole > 0 THEN 'bigint' ELSE 'empty' END AS inferred_type
FROM kinds NATURAL JOIN ordinals GROUP BY column_name, ordinal
"""

PARSE_FAILURES = f"""
WITH kinds AS (
    SELECT {_LENDER} AS lender, column_name, {null_if_in(strip_whitespace("code"), BLANK_TOKENS)} AS value,
        CASE WHEN value IS NULL THEN 'blank'
            WHEN value IN ('Exempt', 'exempt', 'EXEMPT') THEN 'exempt'
            WHEN value = '0' AND column_name IN
                ('ffiec_msa_md_median_family_income', 'tract_to_msa_income_percentage') THEN 'zero'
            WHEN {parse_decimal("value")} IS NULL THEN 'unreadable'
            WHEN {parse_decimal("value")} < 0 THEN 'negative' ELSE 'usable' END AS kind
    FROM {texts("applications", MEASURES, "lei")})
SELECT lender, column_name, count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'exempt') AS n_exempt, count(*) FILTER (kind = 'zero') AS n_zero_code,
    count(*) FILTER (kind = 'unreadable') AS n_unreadable,
    count(*) FILTER (kind = 'negative') AS n_negative, count(*) FILTER (kind = 'usable') AS n_usable
FROM kinds GROUP BY ALL
"""

LENDER_STATS = f"""
SELECT {_LENDER} AS lender, count(*) AS n_filed, count(d.application_id) AS n_decided,
    avg(d.loan_approved) AS approval_rate, median(d.loan_amount) AS median_loan_amount,
    count(u.application_id) AS n_usable
FROM applications a
LEFT JOIN ({DECIDED_APPLICATIONS}) d ON d.application_id = a.application_id
LEFT JOIN ({VALID_APPLICATIONS}) u ON u.application_id = a.application_id
GROUP BY ALL
"""

DUPLICATE_FILINGS = f"""
WITH {_BASE_CTES}
SELECT application_id, min(application_id) OVER copies AS first_application_id,
    count(*) OVER copies AS n_copies
FROM records WINDOW copies AS (PARTITION BY cells) QUALIFY application_id > first_application_id
"""

SIMILAR_COLUMNS = f"""
WITH {_BASE_CTES}, {_COLUMN_PAIR_CTES}
SELECT least(earlier, later) AS column_a, greatest(earlier, later) AS column_b, n_equal,
    n_equal / n_rows AS equal_share, n_equal = n_rows AS identical
FROM similar_pairs
"""

COLUMN_VERDICTS = f"WITH {_BASE_CTES}, {_VERDICTS_CTE} FROM verdicts"

QUALITY_COUNTS = f"""
WITH {_BASE_CTES}, {_COLUMN_PAIR_CTES}, {_VERDICTS_CTE}
SELECT n_rows, n_columns, duplicated_rows, empty_rows, empty_columns, constant_columns,
    almost_constant_columns, duplicated_columns, almost_duplicated_columns, missing_cells,
    missing_cells / (n_rows * n_columns) AS missing_share
FROM (
    SELECT count(*) AS n_rows, count(*) - count(DISTINCT cells) AS duplicated_rows,
        count(*) FILTER (list_count(cells) = 0) AS empty_rows
    FROM records
), (
    SELECT count(*)::INT AS n_columns, sum(missing_count)::BIGINT AS missing_cells,
        count(*) FILTER (distinct_count = 0)::INT AS empty_columns,
        count(*) FILTER (distinct_count = 1)::INT AS constant_columns,
        count(*) FILTER (top_share >= 0.95)::INT AS almost_constant_columns
    FROM verdicts
), (
    SELECT count(DISTINCT later) FILTER (n_equal = n_rows)::INT AS duplicated_columns,
        count(DISTINCT later)::INT AS almost_duplicated_columns
    FROM similar_pairs
)
"""
