"""DuckDB SQL equivalents of the model evaluation plans."""

from lendlens.plans.common_sql import (
    decision,
    finite_or_null,
    is_probability,
    log_loss,
    safe_divide,
)

_PREDICTION_LOG = f"""(
    SELECT batch_id, coalesce(county_code, '(none)') AS county, 0 AS pooled, loan_approved AS y,
        predicted_probability_approved AS p, {decision("p")} AS decision
    FROM scored_loans)"""
_EVALUATED = f"(FROM {_PREDICTION_LOG} WHERE y IN (0, 1) AND {is_probability('p')})"


def ranking_metrics(relation: str, group_col: str) -> str:
    """Build SQL for per-group rank-sum AUC, log loss and MSE from label ``y`` and score ``p``."""
    return f"""(
        SELECT {group_col}, count(*) AS n_rows, avg({log_loss("y", "p")}) AS logloss,
            {safe_divide("sum(y * midrank) - sum(y) * (sum(y) + 1) / 2", "sum(y) * sum(1 - y)")} AS auc,
            avg((y - p) ** 2) AS mse
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY p)
                + (count(*) OVER (PARTITION BY {group_col}, p) - 1) / 2 AS midrank
            FROM {relation})
        GROUP BY {group_col})"""


def curve(relation: str, group_col: str) -> str:
    """Build SQL for confusion counts and rates per group and threshold from ``y`` and ``p``."""
    return f"""(
        SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / (tp + fp) AS precision_score,
            coalesce({safe_divide("tp", "tp + fn")}, 0) AS recall_score,
            coalesce({safe_divide("fp", "fp + tn")}, 0) AS false_positive_rate,
            2 * tp / (2 * tp + fp + fn) AS f1,
            (1 - recall_score + false_positive_rate) / 2 AS class_error
        FROM (
            SELECT DISTINCT {group_col}, p AS threshold, count(*) FILTER (y = 1) OVER down AS tp,
                count(*) FILTER (y = 0) OVER down AS fp,
                count(*) FILTER (y = 1) OVER (PARTITION BY {group_col}) - tp AS fn,
                count(*) FILTER (y = 0) OVER (PARTITION BY {group_col}) - fp AS tn
            FROM {relation} WINDOW down AS (PARTITION BY {group_col} ORDER BY p DESC)))"""


def summaries(relation: str, group_col: str) -> str:
    """Build SQL for per-group approval rates and metrics from ``y``, ``p`` and ``decision``."""
    evaluable_sql = f"(FROM {relation} WHERE y IN (0, 1) AND {is_probability('p')})"
    return f"""
        SELECT rates.*, coalesce(ranking.n_rows, 0) AS n_evaluated, accuracy, precision_score,
            recall_score, f1, auc, logloss
        FROM (
            SELECT {group_col}, count(*) AS n_rows, avg(decision) AS approved_rate,
                avg(1 - decision) AS denied_rate, avg({finite_or_null("p")}) AS mean_probability
            FROM {relation} GROUP BY ALL) rates
        LEFT JOIN (
            SELECT {group_col}, avg((y = decision)::INT) AS accuracy,
                coalesce({safe_divide("sum(y * decision)", "sum(decision)")}, 0) AS precision_score,
                coalesce({safe_divide("sum(y * decision)", "sum(y)")}, 0) AS recall_score,
                coalesce({safe_divide("2 * sum(y * decision)", "sum(y + decision)")}, 0) AS f1
            FROM {evaluable_sql} GROUP BY ALL) USING ({group_col})
        LEFT JOIN {ranking_metrics(evaluable_sql, group_col)} ranking USING ({group_col})"""


BATCH_SUMMARIES = summaries(_PREDICTION_LOG, "batch_id")

CONFUSION_MATRICES = f"""
SELECT batch_id, actual, count(*) FILTER (counted AND decision = 0) AS predicted_denied,
    count(*) FILTER (counted AND decision = 1) AS predicted_approved,
    count(*) FILTER (counted AND decision <> y) AS n_errors,
    {safe_divide("n_errors", "predicted_denied + predicted_approved")} AS error_rate
FROM (
    SELECT *, actual IN (y::VARCHAR, 'Total') AS counted
    FROM {_PREDICTION_LOG}, (VALUES ('0'), ('1'), ('Total')) lines(actual) WHERE y IN (0, 1))
GROUP BY batch_id, actual
"""

THRESHOLD_CURVE = (
    f"SELECT * EXCLUDE (pooled, class_error) FROM {curve(_EVALUATED, 'pooled')}"
)

BEST_THRESHOLDS = f"""
SELECT batch_id, auc, logloss, max(accuracy) OVER batch AS best_accuracy,
    max(precision_score) OVER batch AS best_precision, max(recall_score) OVER batch AS best_recall,
    f1 AS best_f1, min(class_error) OVER batch AS best_class_error, threshold AS f1_threshold,
    tn, fp, fn, tp
FROM {curve(_EVALUATED, "batch_id")} JOIN {ranking_metrics(_EVALUATED, "batch_id")} USING (batch_id)
WHERE auc NOT NULL WINDOW batch AS (PARTITION BY batch_id)
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY f1 DESC, threshold DESC) = 1
"""

COUNTY_METRICS = f"""
SELECT county, n_rows, avg(y) AS actual_rate, avg(decision) AS predicted_rate,
    avg((y = decision)::INT) AS accuracy, auc, logloss
FROM {_EVALUATED} JOIN {ranking_metrics(_EVALUATED, "county")} USING (county) GROUP BY ALL
"""
