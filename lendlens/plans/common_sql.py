"""DuckDB SQL fragment builders shared by the other ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable


def format_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def strip_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def null_if_in(expr: str, tokens: Iterable[str]) -> str:
    """Replace values that match any of ``tokens`` with null."""
    return f"CASE WHEN {expr} NOT IN ({format_literals(tokens)}) THEN {expr} END"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_probability(expr: str) -> str:
    """Check that a value is in [0, 1].

    ``isfinite`` is needed because DuckDB resolves a plain range check using column statistics,
    which ignore NaN.
    """
    return f"(isfinite({expr}) AND {expr} BETWEEN 0 AND 1)"


def parse_decimal(expr: str) -> str:
    """Parse a string as a double, yielding null unless it is a finite ASCII decimal."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = finite_or_null(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def numbers(table: str, names: Iterable[str], *id_cols: str) -> str:
    """Unpivot columns into ``id_cols``, ``column_name`` and a double ``x`` (null if not finite)."""
    return _unpivot(
        table,
        {name: f"{finite_or_null(f'{name}::DOUBLE')} AS x" for name in names},
        id_cols,
    )


def texts(table: str, names: Iterable[str], *id_cols: str) -> str:
    """Unpivot columns into ``id_cols``, ``column_name`` and a string ``code``."""
    return _unpivot(
        table, {name: f"{name}::VARCHAR AS code" for name in names}, id_cols
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, yielding null if the denominator is zero."""
    return f"(({numerator}) / nullif({denominator}, 0))"


def decision(probability: str) -> str:
    """Convert a probability to a label: 1 if it is finite and at least 0.65, otherwise 0."""
    return f"coalesce({finite_or_null(probability)} >= 0.65, false)::INT"


def log_loss(outcome: str, probability: str) -> str:
    """Compute per-row log loss, yielding null unless the outcome is 0 or 1."""
    likelihood = f"if({outcome} = 1, {probability}, 1 - {probability})"
    return f"CASE WHEN {outcome} IN (0, 1) THEN -ln(greatest({likelihood}, 1e-15)) END"


def drift_distances(
    table: str, numeric: Iterable[str], categorical: Iterable[str]
) -> str:
    """Compute drift per ``pair`` and column; ``in_baseline`` splits baseline from current rows."""
    queries = []
    if numeric:
        queries.append(f"""
            WITH cells AS (FROM {numbers(table, numeric, "pair", "in_baseline")} WHERE x NOT NULL),
            sizes AS (
                SELECT pair, column_name, count(*) FILTER (in_baseline) AS n_baseline,
                    count(*) FILTER (NOT in_baseline) AS n_current,
                    greatest(stddev_pop(x) FILTER (in_baseline), 0.001) AS scale
                FROM cells GROUP BY ALL HAVING n_baseline > 0 AND n_current > 0),
            steps AS (
                SELECT pair, column_name, lead(x) OVER up - x AS width,
                    sum(count(*) FILTER (in_baseline)) OVER up AS baseline_so_far,
                    sum(count(*) FILTER (NOT in_baseline)) OVER up AS current_so_far
                FROM cells GROUP BY pair, column_name, x
                WINDOW up AS (PARTITION BY pair, column_name ORDER BY x))
            SELECT pair, column_name, n_baseline, n_current, 'wasserstein' AS measure,
                coalesce(sum(
                    width * abs(baseline_so_far / n_baseline - current_so_far / n_current) / scale
                ), 0) AS distance
            FROM steps JOIN sizes USING (pair, column_name) GROUP BY ALL""")
    if categorical:
        queries.append(f"""
            WITH counts AS (
                SELECT pair, column_name, count(*) FILTER (in_baseline) AS b,
                    count(*) FILTER (NOT in_baseline) AS c,
                    sum(b) OVER (PARTITION BY pair, column_name) AS n_baseline,
                    sum(c) OVER (PARTITION BY pair, column_name) AS n_current
                FROM {texts(table, categorical, "pair", "in_baseline")}
                WHERE code NOT NULL GROUP BY pair, column_name, code),
            shares AS (
                SELECT *, b / n_baseline AS p, c / n_current AS q, (p + q) / 2 AS m
                FROM counts WHERE n_baseline > 0 AND n_current > 0)
            SELECT pair, column_name, n_baseline::BIGINT AS n_baseline,
                n_current::BIGINT AS n_current, 'jensen_shannon' AS measure,
                sqrt(greatest(0, sum(
                    if(p > 0, p * ln(p / m), 0) + if(q > 0, q * ln(q / m), 0)) / 2)) AS distance
            FROM shares GROUP BY ALL""")
    union_sql = " UNION ALL ".join(f"({query})" for query in queries)
    return f"(SELECT *, distance >= 0.1 AS drifted FROM ({union_sql}))"


def _unpivot(table: str, exprs: dict[str, str], id_cols: Iterable[str]) -> str:
    id_sql = "".join(f"{name}, " for name in id_cols)
    selects = [
        f"SELECT {id_sql}'{name}' AS column_name, {expr}"
        for name, expr in exprs.items()
    ]
    return (
        "(" + " UNION ALL ".join(f"{select} FROM {table}" for select in selects) + ")"
    )
