"""DuckDB SQL equivalents of the feature engineering plans."""

from lendlens.loans import CODES, MEASURES, NON_FEATURE_CODES
from lendlens.plans.cleaning_sql import VALID_APPLICATIONS
from lendlens.plans.common_sql import numbers, safe_divide, texts

UPLOAD_CODES = tuple(
    c for c in (*CODES, "has_co_applicant") if c not in NON_FEATURE_CODES
)


def with_features(relation: str) -> str:
    """Build SQL that adds the derived features and drops the non-feature categorical columns."""
    log_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) AND {name} > -1 THEN ln(1 + {name}) END AS log_{name}"
        for name in ("loan_amount", "property_value", "income")
    )
    return f"""
        SELECT * EXCLUDE (preapproval, reverse_mortgage), {log_exprs}, CASE
            WHEN (isfinite(loan_amount) AND isfinite(property_value)) IS NOT TRUE THEN NULL
            WHEN property_value <> 0
                THEN greatest(0, least(200, loan_amount / property_value * 100))
            WHEN loan_amount > 0 THEN 200 WHEN loan_amount < 0 THEN 0 END AS loan_to_value_ratio
        FROM {relation}"""


APPLICATION_FEATURES = with_features(f"({VALID_APPLICATIONS})")

# Omits the subset column because it is randomly assigned.
LOAN_FEATURES = with_features("model_loans")

CLASS_WEIGHTS = """
SELECT loan_id, loan_approved, count(*) OVER (PARTITION BY loan_approved) AS class_rows,
    count(*) OVER () / (count(DISTINCT loan_approved) OVER () * class_rows) AS weight
FROM model_loans WHERE loan_approved IN (0, 1)
"""

ENCODING_SLOTS = f"""
SELECT column_name, category, (row_number() OVER (ORDER BY column_name, category) - 1)::INT AS slot,
    n_values, mean, std
FROM (
    SELECT column_name, '' AS category, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std
    FROM {numbers("model_loans", MEASURES)} GROUP BY column_name
    UNION ALL SELECT column_name, code, count(*), NULL, NULL
    FROM {texts("model_loans", (*CODES, "has_co_applicant"))}
    WHERE code NOT NULL GROUP BY column_name, code)
"""

ENCODED_UPLOADS = f"""
WITH slots AS ({ENCODING_SLOTS})
SELECT row_id, slot, coalesce({safe_divide("x - mean", "std")}, 0) AS value
FROM {numbers("upload_rows", MEASURES, "row_id")} JOIN slots USING (column_name) WHERE x NOT NULL
UNION ALL SELECT row_id, slot, 1
FROM (SELECT *, code AS category FROM {texts("upload_rows", UPLOAD_CODES, "row_id")})
JOIN slots USING (column_name, category)
"""

UNSEEN_CODES = f"""
SELECT upload_id, column_name, code AS category, count(*) AS n_rows, n_rows / total AS share
FROM {texts("upload_rows", UPLOAD_CODES, "upload_id")}
ANTI JOIN {texts("model_loans", UPLOAD_CODES)} USING (column_name, code)
JOIN (SELECT upload_id, count(*) AS total FROM upload_rows GROUP BY ALL) USING (upload_id)
WHERE code NOT NULL GROUP BY upload_id, column_name, code, total
"""
