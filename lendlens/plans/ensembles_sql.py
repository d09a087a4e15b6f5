"""DuckDB reference queries for candidate model metrics."""

from lendlens.plans.common_sql import is_probability
from lendlens.plans.evaluation_sql import curve, ranking_metrics

VALID_SCORES = f"""(
    SELECT DISTINCT score_id, model_name, fold, probability AS p, loan_approved AS y
    FROM candidate_scores JOIN scored_loans USING (score_id)
    WHERE {is_probability("probability")} AND loan_approved IN (0, 1))"""

JOINED_SCORES = f"""
SELECT score_id,
    CASE WHEN batch_id IS NULL THEN 'no_loan' WHEN model_name IS NULL THEN 'no_score'
        WHEN {is_probability("c.probability")} THEN 'ok' ELSE 'bad_score' END AS status,
    batch_id, loan_approved, if(status = 'ok', c.probability, NULL) AS probability,
    CASE status WHEN 'ok' THEN (c.probability >= 0.65)::INT WHEN 'bad_score' THEN 0 END
        AS predicted_label
FROM (SELECT DISTINCT * FROM scored_loans)
FULL JOIN (SELECT DISTINCT * FROM candidate_scores WHERE model_name = 'boost_1') c USING (score_id)
"""

LEADERBOARD = f"""
WITH points AS (
    SELECT *, recall_score
        - lag(recall_score, 1, 0) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS gain
    FROM {curve(VALID_SCORES, "model_name")}),
areas AS (
    SELECT model_name, sum(gain * precision_score) AS aucpr,
        first(class_error ORDER BY f1 DESC, threshold DESC) AS mean_per_class_error
    FROM points GROUP BY ALL)
SELECT model_name, auc, logloss, aucpr, mean_per_class_error, sqrt(mse) AS rmse, mse,
    row_number() OVER (ORDER BY auc DESC, model_name)::INT AS place,
    row_number() OVER (PARTITION BY split_part(model_name, '_', 1) ORDER BY auc DESC, model_name)
        = 1 AS best_of_family
FROM {ranking_metrics(VALID_SCORES, "model_name")} NATURAL JOIN areas WHERE auc NOT NULL
"""

FOLD_METRICS = f"""
SELECT model_name, fold, n_rows, auc, logloss, avg(auc) OVER model AS mean_auc,
    stddev_samp(auc) OVER model AS std_auc
FROM {ranking_metrics(VALID_SCORES, "model_name, fold")} WINDOW model AS (PARTITION BY model_name)
"""
