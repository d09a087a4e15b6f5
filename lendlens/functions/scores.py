"""Column expressions for the predicted probabilities of a binary classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.functions.numeric import finite

# Keeps the log loss finite for a confident but wrong prediction.
PROBABILITY_FLOOR = 1e-15


def is_binary_label(label: Column) -> Column:
    """Check whether the label is 0 or 1. A null label returns null."""
    return label.isin(0, 1)


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. NaN returns false, and a null score returns null."""
    return score.between(0.0, 1.0)


def apply_threshold(score: Column, threshold: float) -> Column:
    """Return 1 if the score is finite and at least the threshold, otherwise 0. Never null."""
    return F.when(finite(score) >= threshold, 1).otherwise(0)


def negative_log_likelihood(probability: Column) -> Column:
    """Compute the log loss from the probability assigned to the observed outcome."""
    return -F.log(F.greatest(probability, F.lit(PROBABILITY_FLOOR)))


def log_loss(label: Column, score: Column) -> Column:
    """Return the per-row log loss, or null if the label is not 0 or 1."""
    return F.when(label == 1, negative_log_likelihood(score)).when(
        label == 0, negative_log_likelihood(1 - score)
    )


def is_correct(label: Column, prediction: Column) -> Column:
    """Return 1 for a correct prediction, 0 for a wrong one, or null if the label is not 0 or 1."""
    return F.when(is_binary_label(label), (label == prediction).cast("int"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
