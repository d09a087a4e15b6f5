"""Ranking and stacking of candidate models using externally generated cross-validation scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.scores import (
    apply_threshold,
    is_binary_label,
    is_probability,
    sigmoid,
)
from lendlens.learning.logistic import fit_logistic, fit_logistic_by_fold
from lendlens.loans import APPROVAL_THRESHOLD, N_FOLDS, OUTCOME
from lendlens.operators.evaluation import evaluate, leaderboard
from lendlens.operators.ordered import SizedTable, with_group_aggregates
from lendlens.operators.sampling import count_by_class
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import create_literal_df, read_table

META_LEARNER_REG_PARAM = 0.005

# Each member adds a column, and the number of meta-learner aggregates grows quadratically.
MAX_MEMBERS = 500


def attach_candidate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "boost_1",
) -> DataFrame:
    """Join one model's scores to loans on ``score_id``, flagging unmatched rows on either side.

    The result is published as ``attached_scores``, and the summary reports row counts by status.
    """
    scored_loans = read_table(spark, data_dir, "scored_loans").select(
        "score_id", "batch_id", OUTCOME
    )
    scores = (
        read_table(spark, data_dir, "candidate_scores")
        .where(F.col("model_name") == model_name)
        .select("score_id", "probability", F.lit(True).alias("has_score"))
    )
    status = (
        F.when(F.isnull("batch_id"), "no_loan")
        .when(F.isnull("has_score"), "no_score")
        .when(is_probability(F.col("probability")), "ok")
        .otherwise("bad_score")
    )
    probability = F.when(F.col("status") == "ok", F.col("probability"))
    label = F.when(
        F.col("status").isin("ok", "bad_score"),
        apply_threshold(probability, APPROVAL_THRESHOLD),
    )
    # Redelivered rows are exact duplicates, and are deduplicated map-side before the join shuffle.
    joined = (
        scored_loans.dropDuplicates(["score_id"])
        .join(scores.dropDuplicates(["score_id"]), "score_id", "full")
        .withColumn("status", status)
        .select(
            "score_id",
            "status",
            "batch_id",
            OUTCOME,
            probability.alias("probability"),
            label.alias("predicted_label"),
        )
    )
    outputs = Outputs(spark, output_dir)
    published = outputs.publish("attached_scores", joined)
    counts = dict.fromkeys(("ok", "bad_score", "no_score", "no_loan"), 0)
    counts.update(published.groupBy("status").count().collect())
    outputs.write_summary("score_matches", counts)
    return published


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank candidates by AUC, flag the best in each family, and write ``leaderboard`` as CSV."""
    ranked = _build_leaderboard(_read_valid_scores(spark, data_dir)).drop("n_rows")
    Outputs(spark, output_dir).write_csv("leaderboard", ranked.orderBy("place"))
    return ranked


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and log loss per fold, with each candidate's AUC mean and standard deviation."""
    scores = _read_valid_scores(spark, data_dir)
    metrics = evaluate(scores, OUTCOME, "probability", ["model_name", "fold"]).select(
        "model_name", "fold", "n_rows", "auc", "logloss"
    )
    auc_aggs = {"mean_auc": F.avg("auc"), "std_auc": F.stddev_samp("auc")}
    return with_group_aggregates(
        SizedTable.measure(metrics), ["model_name"], auc_aggs
    ).rows


def stack_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic meta-learner on all candidates' probabilities and return its weights."""
    scores = checkpoint(_read_valid_scores(spark, data_dir))
    members = _collect_member_names(scores)
    df, feature_cols = _pivot_scores(scores, members)
    class_counts = count_by_class(df, OUTCOME)
    terms = []
    if len(class_counts) == 2:
        model = fit_logistic(df, feature_cols, OUTCOME, META_LEARNER_REG_PARAM)
        terms = [
            ("(intercept)", model.intercept),
            *zip(members, model.weights.values()),
        ]
    weights = create_literal_df(spark, terms, "term string, weight double")
    return weights.withColumn("n_loans", F.lit(sum(class_counts.values())).cast("long"))


def stack_best_of_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the best candidate from each family and return out-of-fold predictions."""
    scores = checkpoint(_read_valid_scores(spark, data_dir))
    members = _collect_member_names(_build_leaderboard(scores).where("best_of_family"))
    df, feature_cols = _pivot_scores(scores, members)
    df = df.withColumn("fold", F.pmod("score_id", F.lit(N_FOLDS)).cast("int"))
    _, log_odds = fit_logistic_by_fold(
        df, feature_cols, OUTCOME, META_LEARNER_REG_PARAM, N_FOLDS
    )
    return df.select(
        "score_id",
        F.lit(",".join(members)).alias("members"),
        OUTCOME,
        "fold",
        sigmoid(log_odds).alias("probability"),
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid candidate scores, deduplicate them, and join them to known loan outcomes."""
    outcomes = (
        read_table(spark, data_dir, "scored_loans")
        .where(is_binary_label(F.col(OUTCOME)))
        .select("score_id", OUTCOME)
        .dropDuplicates(["score_id"])
    )
    return (
        read_table(spark, data_dir, "candidate_scores")
        .where(is_probability(F.col("probability")))
        .dropDuplicates(["score_id", "model_name"])
        .join(outcomes, "score_id")
    )


def _build_leaderboard(scores: DataFrame) -> DataFrame:
    return leaderboard(evaluate(scores, OUTCOME, "probability", ["model_name"]))


def _collect_member_names(models: DataFrame) -> list[str]:
    """Collect sorted distinct model names; raise rather than truncate above ``MAX_MEMBERS``."""
    rows = models.select("model_name").distinct().take(MAX_MEMBERS + 1)
    if len(rows) > MAX_MEMBERS:
        raise ValueError(
            f"Cannot stack more than {MAX_MEMBERS} models; choose among them first"
        )
    return sorted(row.model_name for row in rows)


def _pivot_scores(
    scores: DataFrame, members: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Pivot scores to one column per member, keeping only loans scored by every member.

    Returns the pivoted DataFrame and the names of the member columns.
    """
    filters = {
        f"member_{i}": F.col("model_name") == name for i, name in enumerate(members)
    }
    pivoted = (
        scores.where(F.col("model_name").isin(list(members)))
        .groupBy("score_id")
        .agg(
            F.first(OUTCOME).alias(OUTCOME),
            *[
                F.max(F.when(cond, F.col("probability"))).alias(c)
                for c, cond in filters.items()
            ],
        )
    )
    return checkpoint(pivoted.dropna()), list(filters)
