"""Small L2-regularised logistic regressions, solved to full precision by Newton's method.

With only a few features, one pass over the data yields the exact gradient and Hessian, and the
solver converges in about six passes. Spark ML's quasi-Newton solver needs several times as many
and stops short of the optimum, but is still the better choice for the high-dimensional candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PASSES = 100

# Newton's method converges quadratically, so the remaining error is about the step size squared.
_STEP_TOLERANCE = 1e-6

_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticFit:
    """Logistic regression coefficients: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        """Return a column expression for the predicted log-odds."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    weight: Column | None = None,
) -> LogisticFit:
    """Minimise the weighted mean log loss plus ``penalty`` times the sum of squared weights.

    The intercept is not penalised. The features must be finite, and ``df`` must be cheap to rescan.
    """
    train_df = df.select(
        F.lit(0), F.lit(1) if weight is None else weight, label, *features
    )
    return _fit_newton(train_df, features, penalty, [_NO_FOLD])[0]


def fit_logistic_by_fold(
    df: DataFrame, features: Sequence[str], label: str, penalty: float, n_folds: int
) -> tuple[LogisticFit, Column]:
    """Fit one model on all rows and one per held-out ``fold``, sharing passes over the data.

    Returns the model fitted on all rows and a column of out-of-fold log-odds.
    """
    train_df = df.select("fold", F.lit(1), label, *features)
    full_fit, *fold_fits = _fit_newton(
        train_df, features, penalty, [_NO_FOLD, *range(n_folds)]
    )
    oof_log_odds = [
        F.when(F.col("fold") == fold, fit.log_odds())
        for fold, fit in enumerate(fold_fits)
    ]
    return full_fit, F.coalesce(*oof_log_odds)


def smoothed_log_odds(n_positive: float, n_negative: float) -> float:
    """Return the log-odds of two class counts, adding 0.5 to each to keep the result finite."""
    return math.log((n_positive + 0.5) / (n_negative + 0.5))


class _NewtonState:
    """Newton solver state for one model. Backtracks by halving any step that increases the loss."""

    def __init__(self, size: int, penalty: float):
        self.point = np.zeros(size)
        self.done = False
        self._ridge = np.r_[0.0, np.full(size - 1, penalty)]
        self._best_point = self.point
        self._best_loss = math.inf

    def advance(self, stats: np.ndarray) -> None:
        n_params = len(self.point)
        (positive_weight, negative_weight, loss), gradient, hessian = np.split(
            stats, [3, 3 + n_params]
        )
        if positive_weight == 0 or negative_weight == 0:
            self.point[0], self.done = (
                smoothed_log_odds(positive_weight, negative_weight),
                True,
            )
            return
        total_weight = positive_weight + negative_weight
        loss = loss / total_weight + self._ridge @ self.point**2
        if loss > self._best_loss + 1e-12:
            self.point = (self.point + self._best_point) / 2
            return
        self._best_point, self._best_loss = self.point, loss
        penalised_hessian = hessian.reshape(
            n_params, n_params
        ) / total_weight + np.diag(2 * self._ridge)
        step = np.linalg.solve(
            penalised_hessian, gradient / total_weight + 2 * self._ridge * self.point
        )
        self.point, self.done = self.point - step, np.abs(step).max() < _STEP_TOLERANCE


def _fit_newton(
    df: DataFrame, features: Sequence[str], penalty: float, holdout_folds: Sequence[int]
) -> list[LogisticFit]:
    df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    states = {fold: _NewtonState(1 + len(features), penalty) for fold in holdout_folds}
    for _ in range(_MAX_PASSES):
        params_by_fold = {
            fold: state.point for fold, state in states.items() if not state.done
        }
        if not params_by_fold:
            solutions = (state.point.tolist() for state in states.values())
            return [
                LogisticFit(intercept, dict(zip(features, weights)))
                for intercept, *weights in solutions
            ]
        for fold, stats in zip(
            params_by_fold, _aggregate_newton_stats(df, params_by_fold)
        ):
            states[fold].advance(stats)
    raise ArithmeticError(
        "The logistic model did not converge; are all its inputs finite?"
    )


def _aggregate_newton_stats(
    df: DataFrame, params_by_fold: Mapping[int, np.ndarray]
) -> np.ndarray:
    """Sum the class weights, loss, gradient and Hessian for every fold's model in one pass."""
    n_params = len(df.columns) - 2
    shape = (len(params_by_fold), 3 + n_params + n_params * n_params)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape)
        for batch in batches:
            fold, weight, y, *features = (
                c.to_numpy(zero_copy_only=False) for c in batch.columns
            )
            x = np.column_stack([np.ones(batch.num_rows), *features])
            for fold_stats, (holdout_fold, params) in zip(
                stats, params_by_fold.items()
            ):
                w, z = weight * (fold != holdout_fold), x @ params
                softplus = np.logaddexp(0, z)
                p = np.exp(z - softplus)
                fold_stats[:3] += w @ y, w @ (1 - y), w @ (softplus - y * z)
                fold_stats[3 : 3 + n_params] += (w * (p - y)) @ x
                fold_stats[3 + n_params :] += ((x.T * (w * p * (1 - p))) @ x).ravel()
        yield pa.record_batch({"slot": np.arange(stats.size), "value": stats.ravel()})

    totals_df = (
        df.mapInArrow(aggregate_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    result = np.zeros(shape)
    for flat_index, value in totals_df.collect():
        result.flat[flat_index] = value
    return result
