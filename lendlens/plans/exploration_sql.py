"""DuckDB SQL equivalents of the exploratory data analysis plans."""

from lendlens.loans import CODES, MEASURES
from lendlens.plans.common_sql import finite_or_null, numbers, safe_divide, texts

_MAIN_MEASURES = ("loan_amount", "property_value", "income", "loan_term")
_MAIN_CODES = (
    "applicant_age",
    "loan_purpose",
    "has_co_applicant",
    "conforming_loan_limit",
)
_CHECKED_CODES = (*CODES[3:], "has_co_applicant")

_ALL_NUMBERS = numbers("explored_loans", MEASURES)
_ALL_CODES = texts(
    "explored_loans", ("action_taken", "loan_approved", *CODES, "has_co_applicant")
)
_MAIN_NUMBERS = numbers("explored_loans", _MAIN_MEASURES, "loan_approved")


def _trim_outliers(condition: str) -> str:
    return f"""
        SELECT *, quantile_cont(x, 0.99) OVER (PARTITION BY column_name) AS p99
        FROM {_MAIN_NUMBERS} WHERE (column_name <> 'income' OR x >= 0) AND {condition}
        QUALIFY x <= p99"""


def _histogram(values_sql: str, n_bins: int, extra_col: str) -> str:
    return f"""
        WITH kept AS ({values_sql}),
        ranges AS (
            SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
                max(x) + margin AS hi, max({extra_col}) AS {extra_col}
            FROM kept GROUP BY column_name),
        counts AS (
            SELECT column_name, least(floor({n_bins} * (x - lo) / (hi - lo)), {n_bins - 1}) AS bin,
                count(*) AS n
            FROM kept JOIN ranges USING (column_name) GROUP BY ALL)
        SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / {n_bins} AS bin_start,
            lo + (bin + 1) * (hi - lo) / {n_bins} AS bin_end, coalesce(n, 0) AS n_values, {extra_col}
        FROM (FROM ranges, range({n_bins}) bins(bin)) LEFT JOIN counts USING (column_name, bin)"""


def _frequencies(columns: tuple[str, ...]) -> str:
    return f"""(
        SELECT column_name, code, count(*) AS n_loans,
            100 * n_loans / (SELECT count(*) FROM explored_loans) AS "percent",
            row_number() OVER (PARTITION BY column_name ORDER BY n_loans DESC, code)::INT AS place
        FROM {texts("explored_loans", columns)} GROUP BY column_name, code)"""


COLUMN_OVERVIEW = f"""
SELECT column_name, 'numeric' AS column_role, count(*) - count(x) AS missing_count,
    100 * missing_count / count(*) AS missing_percent, avg(x) AS mean, median(x) AS median,
    quantile_cont(x, 0.99) AS p99, count(*) FILTER (x = 0) AS zero_count,
    count(*) FILTER (x < 0) AS negative_count
FROM {_ALL_NUMBERS} GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, if(column_name = 'loan_approved', 'target', 'categorical') AS column_role,
    count(*) - count(code) AS missing_count, 100 * missing_count / count(*) AS missing_percent,
    count(DISTINCT code) AS n_categories,
    count(DISTINCT code) FILTER (meaning NOT NULL) AS n_labelled
FROM {_ALL_CODES} LEFT JOIN code_labels USING (column_name, code) GROUP BY column_name
"""

MISSING_VALUES = f"""
SELECT column_name, missing_count, missing_percent,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS place
FROM ({COLUMN_OVERVIEW}) WHERE missing_count > 0
"""

NUMERIC_STATISTICS = f"""
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
    max(x) AS max_value
FROM {_ALL_NUMBERS} GROUP BY ALL
"""

ZERO_VALUES = f"""
SELECT column_name, count(*) FILTER (x = 0) AS zero_count,
    100 * zero_count / count(*) AS percent_of_rows,
    {safe_divide("100 * zero_count", "count(x)")} AS percent_of_values,
    row_number() OVER (ORDER BY zero_count DESC, column_name)::INT AS place
FROM {_ALL_NUMBERS} GROUP BY column_name
"""

OUTLIERS = f"""
SELECT column_name, count(*) FILTER (x < 0) AS negative_count,
    {safe_divide("100 * negative_count", "count(x)")} AS negative_percent, median(x) AS median,
    quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max_value,
    row_number() OVER (ORDER BY p99 DESC NULLS LAST, column_name)::INT AS place
FROM {_ALL_NUMBERS} GROUP BY column_name
"""

TRIMMED_HISTOGRAMS = _histogram(_trim_outliers("true"), 250, "p99")

LOG_HISTOGRAMS = _histogram(
    f"""SELECT column_name, ln(1 + cell.x) AS x, cell.x AS original_max
    FROM {_MAIN_NUMBERS} cell WHERE column_name <> 'loan_term' AND cell.x >= 0""",
    200,
    "original_max",
)

MEASURES_BY_OUTCOME = f"""
SELECT column_name, avg(x) FILTER (loan_approved = 0) AS denied_mean,
    median(x) FILTER (loan_approved = 0) AS denied_median,
    avg(x) FILTER (loan_approved = 1) AS approved_mean,
    median(x) FILTER (loan_approved = 1) AS approved_median
FROM {_MAIN_NUMBERS} GROUP BY ALL
"""

BOXPLOT_STATS = f"""
WITH kept AS ({_trim_outliers("loan_approved IN (0, 1)")}),
boxes AS (
    SELECT column_name, loan_approved, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3
    FROM kept GROUP BY ALL)
SELECT column_name, loan_approved, count(*) AS n_values, q1, median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM kept NATURAL JOIN boxes GROUP BY column_name, loan_approved, q1, median, q3
"""

CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n_pairs,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM (SELECT {finite_or_null(col_a)} AS a, {finite_or_null(col_b)} AS b FROM explored_loans)
    WHERE a NOT NULL AND b NOT NULL"""
    for col_a in (*_MAIN_MEASURES, "loan_approved")
    for col_b in (*_MAIN_MEASURES, "loan_approved")
)

FLAG_SHARES = f"""
SELECT column_name, meaning, count(*) AS n_loans,
    100 * n_loans / sum(n_loans) OVER (PARTITION BY column_name) AS "percent"
FROM {texts("explored_loans", ("loan_approved", "has_co_applicant"))} NATURAL JOIN code_labels
GROUP BY column_name, meaning
"""

CODE_FREQUENCIES = f"""
SELECT column_name, place, code, coalesce(code || ': ' || meaning, code) AS label, n_loans,
    "percent"
FROM {_frequencies(_MAIN_CODES)} LEFT JOIN code_labels USING (column_name, code)
"""

APPROVAL_RATES = f"""
SELECT column_name, code, coalesce(code || ': ' || meaning, code) AS label, count(*) AS n_loans,
    100 * sum(loan_approved) / n_loans AS approval_percent,
    row_number() OVER (PARTITION BY column_name ORDER BY approval_percent DESC, code)::INT AS place
FROM {texts("explored_loans", _MAIN_CODES, "loan_approved")}
LEFT JOIN code_labels USING (column_name, code)
WHERE code NOT NULL AND loan_approved IN (0, 1) GROUP BY column_name, code, meaning
"""

CODE_DESCRIPTIONS = f"""
SELECT column_name, place, code, meaning,
    count(meaning) OVER (PARTITION BY column_name) > 0 AS column_has_labels, n_loans, "percent"
FROM {_frequencies(_CHECKED_CODES)}
LEFT JOIN (FROM code_labels WHERE column_name NOT IN ('applicant_age', 'co_applicant_age'))
    USING (column_name, code)
"""
