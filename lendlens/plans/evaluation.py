"""Evaluate the production model using its log of scored loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.scores import apply_threshold, is_binary_label
from lendlens.loans import APPROVAL_THRESHOLD, OUTCOME, PROBABILITY
from lendlens.operators import evaluation
from lendlens.operators.columns import require_columns
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_table

SUMMARY_COLUMNS = (
    "n_rows",
    "approved_rate",
    "denied_rate",
    "mean_probability",
    "n_evaluated",
    "accuracy",
    "precision_score",
    "recall_score",
    "f1",
    "auc",
    "logloss",
)


def summarize(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute approval rates and metrics per group at the production threshold."""
    return evaluation.summarize_predictions(
        predictions, OUTCOME, PROBABILITY, APPROVAL_THRESHOLD, [group_col]
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scored batch, with classification metrics where outcomes are known."""
    return summarize(_read_scored_loans(spark, data_dir), "batch_id").select(
        "batch_id", *SUMMARY_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix for each batch, with per-class and overall error rates."""
    prediction = apply_threshold(F.col(PROBABILITY), APPROVAL_THRESHOLD)
    counts = (
        _read_scored_loans(spark, data_dir)
        .where(is_binary_label(F.col(OUTCOME)))
        .groupBy("batch_id")
        .agg(*evaluation.confusion_counts(F.col(OUTCOME), prediction))
    )
    return evaluation.build_confusion_matrix(counts, ["batch_id"])


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and rates at every decision threshold, across all batches."""
    return evaluation.build_threshold_curve(
        _read_scored_loans(spark, data_dir), OUTCOME, PROBABILITY
    ).select(
        "threshold",
        *evaluation.CONFUSION_COUNTS,
        "accuracy",
        "precision_score",
        "recall_score",
        "false_positive_rate",
        "f1",
    )


def best_threshold_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-batch AUC, log loss and each metric at its best threshold; write a text report."""
    metrics = evaluation.evaluate(
        _read_scored_loans(spark, data_dir), OUTCOME, PROBABILITY, ["batch_id"]
    )
    metrics = checkpoint(metrics.where(F.isnotnull("auc")))
    report_text = evaluation.format_report(F.format_string("Batch %s", "batch_id"))
    Outputs(spark, output_dir).write_lines(
        "test_report", metrics.orderBy("batch_id").select(report_text)
    )
    return metrics.select("batch_id", *evaluation.TEST_METRICS)


def approx_auc_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's AUC and best F1 to within 0.001, for logs too large to rank exactly."""
    scored_df = _read_scored_loans(spark, data_dir)
    metrics = evaluation.estimate_metrics(scored_df, OUTCOME, PROBABILITY, ["batch_id"])
    return metrics.where(F.isnotnull("auc")).selectExpr(
        "batch_id",
        "tp + fn AS n_approved",
        "fp + tn AS n_denied",
        "auc",
        "f1_threshold",
        "best_f1 AS f1",
    )


def metrics_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per county to identify where the model underperforms."""
    evaluable_df = (
        _read_scored_loans(spark, data_dir)
        .where(evaluation.can_evaluate(OUTCOME, PROBABILITY))
        .withColumn("county", F.coalesce("county_code", F.lit("(none)")))
    )
    return summarize(evaluable_df, "county").selectExpr(
        "county",
        "n_rows",
        "(tp + fn) / n_rows AS actual_rate",
        "approved_rate AS predicted_rate",
        "accuracy",
        "auc",
        "logloss",
    )


def _read_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        read_table(spark, data_dir, "scored_loans"), [OUTCOME, PROBABILITY]
    )
