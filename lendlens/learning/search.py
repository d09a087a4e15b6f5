"""Model selection over candidates and their stacked ensembles by cross-validated AUC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.scores import sigmoid
from lendlens.learning.candidates import Candidate
from lendlens.learning.fitting import Problem, TrainingData, single_model_blend
from lendlens.learning.logistic import fit_logistic_by_fold
from lendlens.operators.evaluation import evaluate, leaderboard
from lendlens.session import run_concurrently
from lendlens.sources.scratch import checkpoint

STACK_OF_ALL = "stack_all"
STACK_OF_BEST = "stack_best_of_family"

# Base model scores are highly correlated; a small L2 penalty prevents large offsetting weights.
STACK_PENALTY = 0.001


@dataclass(frozen=True)
class SearchResult:
    """The best model's name, that model refitted on all rows, and the cross-validated metrics."""

    leader: str
    model: PipelineModel
    leaderboard: DataFrame


def search_models(
    df: DataFrame, problem: Problem, candidates: Sequence[Candidate], n_folds: int
) -> SearchResult:
    """Cross-validate the candidates and two stacked ensembles, and select the best model.

    One ensemble stacks all candidates and the other stacks the best of each family. Each
    meta-learner trains only on out-of-fold scores and is itself evaluated out of fold. Only the
    base models that the best model uses are then refitted on all rows.
    """
    training_data = TrainingData.store(df, problem, n_folds)
    scores_df = training_data.cross_validate(candidates)
    names = [candidate.name for candidate in candidates]
    base_metrics_df = _evaluate_models(
        scores_df, problem, {name: F.col(name) for name in names}
    )
    best_of_family = {
        row.model_name
        for row in leaderboard(base_metrics_df).where("best_of_family").collect()
    }

    stack_inputs = {
        STACK_OF_ALL: names,
        STACK_OF_BEST: [name for name in names if name in best_of_family],
    }
    fit_jobs = [
        partial(
            fit_logistic_by_fold,
            scores_df,
            input_cols,
            problem.label,
            STACK_PENALTY,
            n_folds,
        )
        for input_cols in stack_inputs.values()
    ]
    # Each meta-learner scans the scores several times, so cache them to avoid rereading files.
    scores_df.persist()
    try:
        blends, oof_log_odds = zip(*run_concurrently(df.sparkSession, fit_jobs))
        stack_metrics_df = _evaluate_models(
            scores_df, problem, dict(zip(stack_inputs, oof_log_odds))
        )
    finally:
        scores_df.unpersist()

    leaderboard_df = leaderboard(base_metrics_df.unionByName(stack_metrics_df))
    best_name = _select_best_model(leaderboard_df, candidates)
    blend = dict(zip(stack_inputs, blends)).get(
        best_name, single_model_blend(best_name)
    )
    return SearchResult(
        best_name, training_data.fit_model(candidates, blend), leaderboard_df
    )


def search_grid(
    df: DataFrame, problem: Problem, candidates: Sequence[Candidate], n_folds: int
) -> SearchResult:
    """Cross-validate the candidates on the same folds, then refit only the best on all rows."""
    training_data = TrainingData.store(df, problem, n_folds)
    scores_df = training_data.cross_validate(candidates)
    leaderboard_df = leaderboard(
        _evaluate_models(
            scores_df, problem, {c.name: F.col(c.name) for c in candidates}
        )
    )
    best_name = _select_best_model(leaderboard_df, candidates)
    return SearchResult(
        best_name,
        training_data.fit_model(candidates, single_model_blend(best_name)),
        leaderboard_df,
    )


def _evaluate_models(
    scores_df: DataFrame, problem: Problem, log_odds: Mapping[str, Column]
) -> DataFrame:
    probabilities = [sigmoid(value).alias(name) for name, value in log_odds.items()]
    unpivoted_df = scores_df.unpivot(
        problem.label, probabilities, "model_name", "probability"
    )
    return checkpoint(
        evaluate(unpivoted_df, problem.label, "probability", ["model_name"])
    )


def _select_best_model(
    leaderboard_df: DataFrame, candidates: Sequence[Candidate]
) -> str:
    """Return the name of the top-ranked model, falling back to the first candidate.

    The fallback covers single-class data, where AUC is undefined and all models predict the same.
    """
    top_row = leaderboard_df.where(F.col("place") == 1).first()
    return top_row.model_name if top_row else candidates[0].name
