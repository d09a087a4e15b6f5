"""Approval model training: individual models, boosted-tree grid search and full model selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import product
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.numeric import finite, is_non_constant
from lendlens.functions.scores import is_binary_label, sigmoid
from lendlens.learning import candidates as families
from lendlens.learning.candidates import QUICK_SEARCH, BoostedTrees, Candidate
from lendlens.learning.fitting import Problem, TrainingData, predict, train
from lendlens.learning.inputs import FOLD
from lendlens.learning.logistic import fit_logistic
from lendlens.learning.search import search_grid, search_models
from lendlens.learning.spark_forests import SparkExtraTrees, SparkForest
from lendlens.loans import LOAN_ID, N_FOLDS, OUTCOME, SEED
from lendlens.operators import sampling
from lendlens.operators.columns import ColumnRoles, require_columns
from lendlens.operators.evaluation import TEST_METRICS, evaluate, format_report
from lendlens.operators.summaries import aggregate_per_column
from lendlens.plans.features import LoanFeatures
from lendlens.session import run_concurrently
from lendlens.sources.models import ModelFolder
from lendlens.sources.outputs import Outputs
from lendlens.sources.run_log import append_run
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import create_literal_df, read_loans, resolve_table_path

BOOSTING_GRID = tuple(
    BoostedTrees(f"boost_grid_{index}", max_depth, learning_rate, n_trees=15)
    for index, (max_depth, learning_rate) in enumerate(product((3, 2), (0.2, 0.4)), 1)
)

COEFFICIENT_PENALTY = 0.005


@dataclass(frozen=True)
class TrainingRun:
    """Result of a model search: the run ID, the best model and its saved version."""

    run_id: int
    leader: str
    model: PipelineModel
    model_version: int


def build_approval_problem(key: str = LOAN_ID) -> Problem:
    """Define the task of predicting approval from a loan's other columns and derived features."""
    return Problem(key, OUTCOME, SEED, derive=[LoanFeatures()])


def get_model_folder(outputs: Outputs) -> ModelFolder:
    """Return the folder where trained models are saved."""
    return ModelFolder(outputs.spark, outputs.path, "models")


def assign_train_test_split(key: str) -> Column:
    """Assign each loan to the ``train`` or ``test`` split used for model selection."""
    return sampling.assign_train_test(key, loans.TEST_FRACTION, SEED)


def select_model(
    df: DataFrame,
    key: str,
    dataset_path: str,
    outputs: Outputs,
    candidates: Sequence[Candidate] = QUICK_SEARCH,
    sample_rows: int | None = None,
) -> TrainingRun:
    """Select a model on the training set, evaluate it on the test set, save it and log the run.

    Also writes the ``leaderboard`` as CSV and a human-readable ``test_report``.
    ``sample_rows`` randomly downsamples the training set; the full test set is always used.
    """
    is_test = assign_train_test_split(key) == "test"
    df = require_columns(df, [key, OUTCOME]).where(is_binary_label(F.col(OUTCOME)))
    train_df = df.where(~is_test)
    if sample_rows is not None:
        train_df = sampling.sample_exactly(train_df, key, sample_rows, SEED)
    result = search_models(train_df, build_approval_problem(key), candidates, N_FOLDS)

    def evaluate_and_write_report() -> tuple[dict[str, float | None], str]:
        scored_df = predict(result.model, df.where(is_test)).select(
            OUTCOME, "probability"
        )
        metrics_df = checkpoint(evaluate(checkpoint(scored_df), OUTCOME, "probability"))
        report_df = metrics_df.select(
            format_report(F.lit(f"Test metrics of {result.leader}"))
        )
        return metrics_df.first().asDict(), outputs.write_lines(
            "test_report", report_df
        )

    saved_version, (metrics, report_path), leaderboard_path, n_train = run_concurrently(
        outputs.spark,
        [
            lambda: get_model_folder(outputs).save(result.model, name=result.leader),
            evaluate_and_write_report,
            lambda: outputs.write_csv(
                "leaderboard", result.leaderboard.orderBy("place")
            ),
            train_df.count,
        ],
    )
    run_id = append_run(
        outputs.spark,
        outputs.path,
        params={
            "dataset_path": dataset_path,
            "target": OUTCOME,
            "sample_size": n_train + metrics["n_rows"],
            "random_state": SEED,
            "balance_classes": True,
            "nfolds": N_FOLDS,
            "candidates": "; ".join(map(repr, candidates)),
            "number_of_features": len(
                LoanFeatures().transform(df.drop(key, OUTCOME)).columns
            ),
            "train_rows": n_train,
            "test_rows": metrics["n_rows"],
            "leader_model_id": result.leader,
        },
        metrics={f"test_{name}": metrics[name] for name in TEST_METRICS},
        artifacts={
            "model_path": saved_version.path,
            "leaderboard": leaderboard_path,
            "report": report_path,
        },
    )
    return TrainingRun(run_id, result.leader, result.model, saved_version.number)


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] = QUICK_SEARCH,
    sample_rows: int | None = None,
) -> DataFrame:
    """Cross-validate classifiers and stacked ensembles, save the best and score every loan."""
    loans_df = _read_labelled_loans(spark, data_dir)
    dataset_path = resolve_table_path(spark, data_dir, "model_loans")
    run = select_model(
        loans_df,
        LOAN_ID,
        dataset_path,
        Outputs(spark, output_dir),
        candidates,
        sample_rows,
    )
    return predict(run.model, loans_df).select(
        LOAN_ID,
        OUTCOME,
        assign_train_test_split(LOAN_ID).alias("subset"),
        F.lit(run.leader).alias("leader"),
        "probability",
    )


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and score the 20% holdout set."""
    return _fit_and_score_holdout(spark, data_dir, families.Linear("linear"))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score the 20% holdout set."""
    return _fit_and_score_holdout(spark, data_dir, families.BoostedTrees("boost"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the 20% holdout set."""
    return _fit_and_score_holdout(spark, data_dir, SparkForest("forest"))


def train_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train extremely randomised trees and score the 20% holdout set."""
    return _fit_and_score_holdout(spark, data_dir, SparkExtraTrees("extra"))


def train_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a feed-forward neural network and score the 20% holdout set."""
    return _fit_and_score_holdout(spark, data_dir, families.NeuralNet("net"))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan out of fold, excluding its fold from encoding, balancing and fitting."""
    problem = build_approval_problem()
    candidate = families.Linear("linear")
    training_data = TrainingData.store(
        _read_labelled_loans(spark, data_dir), problem, N_FOLDS, _assign_fold_by_id()
    )
    return training_data.cross_validate([candidate]).select(
        LOAN_ID, FOLD, OUTCOME, sigmoid(F.col(candidate.name)).alias("probability")
    )


def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[BoostedTrees] = BOOSTING_GRID,
) -> DataFrame:
    """Rank boosted-tree hyperparameters by cross-validated AUC; refit and save the best model."""
    result = search_grid(
        _read_labelled_loans(spark, data_dir), build_approval_problem(), grid, N_FOLDS
    )
    get_model_folder(Outputs(spark, output_dir)).save(result.model, name=result.leader)
    hyperparams_df = create_literal_df(
        spark,
        map(astuple, grid),
        "model_name string, max_depth int, learning_rate double, n_trees int",
    )
    return result.leaderboard.join(hyperparams_df, "model_name").selectExpr(
        "place",
        "max_depth",
        "learning_rate",
        "n_trees",
        "n_rows AS n_scored",
        "auc AS cv_auc",
        "logloss AS cv_logloss",
    )


def release_model(
    labelled_df: DataFrame,
    uploads_df: DataFrame,
    folder: ModelFolder,
    candidate: Candidate,
) -> DataFrame:
    """Train and save a model, then score uploads with the original and reloaded copies to compare.

    Reloads the latest model in the folder, as a scoring job would.
    """
    model = train(labelled_df, build_approval_problem(), candidate)
    folder.save(model, name=candidate.name)
    scored_df = predict(model, uploads_df, "probability_before")
    return predict(folder.load(), scored_df, "probability_after").select(
        "row_id", "upload_id", "probability_before", "probability_after"
    )


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a small class-balanced logistic model on standardised features."""
    numeric_columns = (*loans.LOG_MEASURES, "loan_term")
    features = {
        **{f"log_{name}": F.log1p(name) for name in loans.LOG_MEASURES},
        "loan_term": F.col("loan_term"),
        "purchase": F.col("loan_purpose").eqNullSafe("1").cast("double"),
        "second_lien": F.col("lien_status").eqNullSafe("2").cast("double"),
    }
    features_df = (
        _read_labelled_loans(spark, data_dir)
        .where(reduce(and_, [finite(F.col(name)) >= 0 for name in numeric_columns]))
        .withColumns(features)
    )
    class_counts = sampling.count_by_class(features_df, OUTCOME)
    coefficients = {}
    if len(class_counts) == 2:
        weight = sampling.class_weight(OUTCOME, class_counts)
        scaled_df = _standardize(features_df, list(features))
        fit = fit_logistic(
            scaled_df, list(features), OUTCOME, COEFFICIENT_PENALTY, weight
        )
        coefficients = {"intercept": fit.intercept, **fit.weights}
    return create_literal_df(
        spark, coefficients.items(), "term string, coefficient double"
    )


def _read_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    loans_df = require_columns(
        read_loans(spark, data_dir, "model_loans"), [LOAN_ID, OUTCOME]
    )
    return loans_df.where(is_binary_label(F.col(OUTCOME)))


def _assign_fold_by_id() -> Column:
    """Assign folds by ID modulo ``N_FOLDS``, so other tools can compare models on the same folds."""
    return F.pmod(LOAN_ID, F.lit(N_FOLDS)).cast("int")


def _fit_and_score_holdout(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    loans_df = _read_labelled_loans(spark, data_dir)
    is_holdout = _assign_fold_by_id() == 0
    model = train(loans_df.where(~is_holdout), build_approval_problem(), candidate)
    return predict(model, loans_df.where(is_holdout)).select(
        LOAN_ID, OUTCOME, "probability"
    )


def _standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggregations = {
        "mean": F.avg,
        "std": lambda x: F.when(is_non_constant(x), F.stddev_pop(x)),
    }
    stats = aggregate_per_column(
        df, ColumnRoles(numeric=tuple(columns)), aggregations
    ).collect()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / std if std else F.lit(0.0)
            for name, mean, std, _ in stats
        }
    )
