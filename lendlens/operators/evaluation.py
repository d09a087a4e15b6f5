"""Exact binary classification metrics for any number of models, batches or regions at once.

Rows are first aggregated to counts per distinct score. Tied scores therefore share a threshold,
and the ranking metrics need only running totals over those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import finite, ratio_or_zero, sum_where
from lendlens.functions.scores import (
    apply_threshold,
    is_binary_label,
    is_probability,
    negative_log_likelihood,
)
from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import (
    SizedTable,
    with_running_aggregates,
    with_group_aggregates,
    with_row_number,
)
from lendlens.sources.scratch import checkpoint

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
LEADERBOARD_METRICS = ("auc", "logloss", "aucpr", "mean_per_class_error", "rmse", "mse")
TEST_METRICS = (
    "auc",
    "logloss",
    "best_accuracy",
    "best_precision",
    "best_recall",
    "best_f1",
    "best_class_error",
    "f1_threshold",
    "tn",
    "fp",
    "fn",
    "tp",
)

_GRID_BINS = 2**14


def can_evaluate(label: str, score: str) -> Column:
    """Return whether a row has a label of 0 or 1 and a score in [0, 1]."""
    return is_binary_label(F.col(label)) & is_probability(F.col(score))


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregates for ``tp``, ``fp``, ``fn`` and ``tn``, with 1 as the positive class."""
    cases = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in cases.items()
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add classification metrics derived from confusion counts. A zero denominator gives 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "false_positive_rate": ratio_or_zero(fp, fp + tn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "class_error": (ratio_or_zero(fp, fp + tn) + ratio_or_zero(fn, tp + fn))
            / 2,
        }
    )


def count_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count all (``n``), ``positive`` and ``negative`` rows per group and finite ``threshold``."""
    is_valid_score = is_probability(F.col(score))
    return df.groupBy(*by, finite(F.col(score)).alias("threshold")).agg(
        F.count("*").alias("n"),
        F.count_if(is_valid_score & (F.col(label) == 1)).alias("positive"),
        F.count_if(is_valid_score & (F.col(label) == 0)).alias("negative"),
    )


def build_curve_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add confusion counts and rates for approving scores at or above each threshold."""
    order = [F.isnull("threshold"), -F.col("threshold")]
    cumulative = with_running_aggregates(
        SizedTable.measure(counts), by, order, ["positive", "negative"]
    ).rows
    return with_rates(
        cumulative.selectExpr(
            "*",
            "positive_before + positive AS tp",
            "negative_before + negative AS fp",
            "positive_total - positive_before - positive AS fn",
            "negative_total - negative_before - negative AS tn",
        )
    )


def build_threshold_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build the full ROC and precision-recall curves, with one row per group and distinct score."""
    return build_curve_from_counts(
        count_scores(df.where(can_evaluate(label, score)), label, score, by), by
    )


def compute_curve_metrics(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each group's curve into metrics that do not require a fixed threshold.

    Each ``best_`` metric uses its own optimal threshold. The confusion counts and
    ``mean_per_class_error`` are taken at ``f1_threshold``, the highest threshold that maximizes F1.
    ``auc`` is null unless both classes are present; ``aucpr`` is the average precision.
    """
    positive = F.col("positive")
    negative = F.col("negative")
    p = F.col("threshold")
    n_rows = F.sum(positive + negative)
    mse = F.try_divide(F.sum(positive * (1 - p) * (1 - p) + negative * p * p), n_rows)
    at_best_f1 = F.max(F.struct("f1", "threshold", "class_error", *CONFUSION_COUNTS))
    return curve.groupBy(*by).agg(
        F.zeroifnull(n_rows).alias("n_rows"),
        _auc(),
        _log_loss(),
        F.try_divide(F.sum(positive * F.col("precision_score")), F.sum(positive)).alias(
            "aucpr"
        ),
        at_best_f1["class_error"].alias("mean_per_class_error"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.max("accuracy").alias("best_accuracy"),
        F.max("precision_score").alias("best_precision"),
        F.max("recall_score").alias("best_recall"),
        F.max("f1").alias("best_f1"),
        F.min("class_error").alias("best_class_error"),
        at_best_f1["threshold"].alias("f1_threshold"),
        *[at_best_f1[name].alias(name) for name in CONFUSION_COUNTS],
    )


def evaluate(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the metrics from ``compute_curve_metrics`` for rows with a valid label and score."""
    return compute_curve_metrics(build_threshold_curve(df, label, score, by), by)


def estimate_metrics(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate AUC and the best F1 within ``max_error`` without shuffling every distinct score.

    Scores are grouped into fixed-width bins. Treating a bin's scores as tied adds an error of at
    most twice its share of the positives, so only bins whose share exceeds ``max_error / 2`` are
    counted exactly, in a second pass. In large logs, these occur only where scores are clustered.
    """
    keys, p = [*by, "cell"], F.col(score)
    binned_df = df.where(can_evaluate(label, score)).select(
        *by, label, score, F.floor(p * _GRID_BINS).alias("cell")
    )
    bins = binned_df.groupBy(*keys).agg(
        F.min(p).alias("threshold"),
        (F.min(p) < F.max(p)).alias("mixed"),
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1).alias("positive"),
        F.count_if(F.col(label) == 0).alias("negative"),
    )
    bins = with_group_aggregates(
        SizedTable.measure(bins), by, {"all": F.sum("positive")}
    ).rows
    is_dense = F.col("mixed") & (F.col("positive") > F.col("all") * max_error / 2)
    counts = bins.where(~is_dense).select(*by, "threshold", "n", "positive", "negative")
    dense_bins = checkpoint(bins.where(is_dense).select(*keys))
    if not dense_bins.isEmpty():
        dense_scores_df = join_lookup(binned_df, dense_bins, keys, "inner")
        counts = counts.unionByName(count_scores(dense_scores_df, label, score, by))
    metrics = compute_curve_metrics(build_curve_from_counts(counts, by), by)
    return metrics.select(*by, "auc", "f1_threshold", "best_f1", *CONFUSION_COUNTS)


def summarize_predictions(
    df: DataFrame, label: str, score: str, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute approval rates and classification metrics at a fixed threshold.

    A row without a finite score counts as denied. The metrics use only rows with a valid label
    and score, and are null if there are none.
    """
    n, p = F.col("n"), F.col("threshold")
    positive = F.col("positive")
    negative = F.col("negative")
    approved = apply_threshold(p, threshold) == 1
    curve = build_curve_from_counts(count_scores(df, label, score, by), by)
    totals = curve.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        F.try_divide(sum_where(n, approved), F.sum(n)).alias("approved_rate"),
        F.try_divide(sum_where(n, ~approved), F.sum(n)).alias("denied_rate"),
        F.try_divide(F.sum(p * n), sum_where(n, p.isNotNull())).alias(
            "mean_probability"
        ),
        F.sum(positive + negative).alias("n_evaluated"),
        sum_where(positive, approved).alias("tp"),
        sum_where(negative, approved).alias("fp"),
        sum_where(positive, ~approved).alias("fn"),
        sum_where(negative, ~approved).alias("tn"),
        _auc(),
        _log_loss(),
    )
    rates = ("accuracy", "precision_score", "recall_score", "f1")
    return with_rates(totals).select(
        *totals.columns,
        *[F.when(F.col("n_evaluated") > 0, F.col(r)).alias(r) for r in rates],
    )


def build_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reshape confusion counts into a matrix with one row per actual class and a total row."""
    matrix_df = counts.selectExpr(
        *by,
        "stack(3, '0', tn, fp, fp, '1', fn, tp, fn, 'Total', tn + fn, fp + tp, fp + fn)"
        " AS (actual, predicted_denied, predicted_approved, n_errors)",
    )
    n_rows = F.col("predicted_denied") + F.col("predicted_approved")
    return matrix_df.withColumn("error_rate", F.try_divide("n_errors", n_rows))


def format_report(title: Column) -> Column:
    """Format a ``compute_curve_metrics`` row as a text report with a confusion matrix."""
    metric_columns = {
        "rows": "n_rows",
        "AUC": "auc",
        "log loss": "logloss",
        "best accuracy": "best_accuracy",
        "best precision": "best_precision",
        "best recall": "best_recall",
        "best F1": "best_f1",
        "best class error": "best_class_error",
        "F1 threshold": "f1_threshold",
    }
    template = "\n".join(
        [
            "%s",
            *[f"  {caption:<18}%s" for caption in metric_columns],
            f"  {'at that threshold':<18}{'predicted denied':>18}{'predicted approved':>20}",
            f"  {'denied':<18}%18s%20s",
            f"  {'approved':<18}%18s%20s\n",
        ]
    )
    return F.format_string(
        template, title, *metric_columns.values(), "tn", "fp", "fn", "tp"
    )


def model_family(name: Column) -> Column:
    """Return the part of a model's name before the first underscore."""
    return F.substring_index(name, "_", 1)


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank ``compute_curve_metrics`` rows by AUC, then ``model_name``; flag each family's best."""
    columns = ("model_name", "n_rows", *LEADERBOARD_METRICS)
    valid_df = metrics.where(F.isnotnull("auc")).select(
        *columns, model_family(F.col("model_name")).alias("family")
    )
    ranked = with_row_number(
        SizedTable.measure(valid_df), [], [-F.col("auc"), "model_name"]
    )
    leaderboard_df = with_group_aggregates(
        ranked, ["family"], {"best": F.min("place")}
    ).rows
    return leaderboard_df.select(
        *columns, "place", (F.col("place") == F.col("best")).alias("best_of_family")
    )


def _auc() -> Column:
    """Return the ROC AUC aggregate: P(a positive outranks a negative), counting ties as half."""
    positive = F.col("positive")
    negative = F.col("negative")
    u_statistic = F.sum(negative * (F.col("tp") - positive / 2))
    return F.try_divide(
        u_statistic, F.sum(positive).cast("double") * F.sum(negative)
    ).alias("auc")


def _log_loss() -> Column:
    positive = F.col("positive")
    negative = F.col("negative")
    p = F.col("threshold")
    loss = F.sum(
        positive * negative_log_likelihood(p)
        + negative * negative_log_likelihood(1 - p)
    )
    return F.try_divide(loss, F.sum(positive + negative)).alias("logloss")
