"""DuckDB SQL equivalents of the CSV ingestion and export plans."""

from lendlens.loans import CODES, KEPT_COLUMNS, MEASURES, UNUSED_COLUMNS
from lendlens.plans.common_sql import (
    finite_or_null,
    format_literals,
    strip_whitespace,
    null_if_in,
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'

SPLIT_LINES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN},)+') THEN list_transform(
        regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM csv_lines),
headers AS (
    SELECT *, list_transform(
        fields, lambda field: translate(lower({strip_whitespace("field")}), '- ', '__')) AS names
    FROM split_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY file_id))
"""


def _join_names(names_expr: str, condition: str) -> str:
    matching_names = (
        f"list_sort(list_distinct(list_filter({names_expr}, lambda name: {condition})))"
    )
    return f"CASE WHEN names NOT NULL THEN coalesce(array_to_string({matching_names}, '|'), '') END"


HEADER_CHECKS = f"""
WITH {SPLIT_LINES}
SELECT file_id, len(names)::INT AS n_columns,
    len(list_filter(names, lambda name, i: name <> fields[i]))::INT AS n_renamed,
    len(list_filter(list_distinct(names), lambda name: name IN ({format_literals(UNUSED_COLUMNS)})))::INT
        AS n_dropped,
    72 - n_dropped AS n_skipped,
    {_join_names(f"[{format_literals(KEPT_COLUMNS)}]", "NOT list_contains(names, name)")} AS missing_names,
    {_join_names("names", f"name NOT IN ({format_literals(KEPT_COLUMNS + UNUSED_COLUMNS)})")} AS extra_names,
    {_join_names("names", "len(list_filter(names, lambda other: other = name)) > 1")} AS clashing_names
FROM headers
"""

_COLUMN_EXPRESSIONS = ", ".join(
    f"if(status = 'ok', fields[list_position(names, '{name}')], NULL) AS {name}"
    for name in KEPT_COLUMNS
)

PARSED_LINES = f"""
WITH {SPLIT_LINES},
judged AS (
    SELECT l.*, names, CASE
        WHEN names IS NULL OR list_unique(names) < len(names)
            OR NOT list_contains(names, 'action_taken') THEN 'bad_file'
        WHEN l.line_text = '' THEN 'blank'
        WHEN l.line_text = h.line_text THEN 'repeated_header'
        WHEN l.fields IS NULL OR len(l.fields) <> len(names) THEN 'malformed'
        ELSE 'ok' END AS status
    FROM split_lines l JOIN headers h ON l.file_id = h.file_id AND l.line_id <> h.line_id)
SELECT line_id, file_id, status, {_COLUMN_EXPRESSIONS} FROM judged
"""

NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN")

LOANS_AFTER_ROUND_TRIP = f"""
SELECT * REPLACE (
    {", ".join(f"{finite_or_null(name)} AS {name}" for name in MEASURES)},
    {", ".join(f"{null_if_in(c, NULL_TOKENS)} AS {c}" for c in (*CODES, "has_co_applicant"))})
FROM explored_loans
"""
