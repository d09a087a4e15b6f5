"""Test classifier metrics against brute-force results and handcrafted examples."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import evaluation
from lendlens.plans import ensembles, evaluation_sql
from lendlens.plans.evaluation import approx_auc_and_threshold, best_threshold_report
from lendlens.sources.outputs import Outputs
from tests.helpers import auc, run_sql, table


def make_scored_df(spark, labels, scores):
    return table(spark, "y int, p double", *zip(labels, scores))


def test_metrics_match_brute_force_on_tied_scores(spark, at_any_size):
    rng = np.random.default_rng(2)
    p = rng.random(400).round(2)
    y = (rng.random(400) < p).astype(int)
    metrics = evaluation.evaluate(
        make_scored_df(spark, y.tolist(), p.tolist()), "y", "p"
    ).first()
    f1, threshold = max(
        (2 * y[p >= t].sum() / ((p >= t).sum() + y.sum()), t) for t in p
    )
    assert metrics.auc == pytest.approx(auc(y, p))
    assert (metrics.best_f1, metrics.f1_threshold) == (pytest.approx(f1), threshold)
    assert metrics.best_accuracy == pytest.approx(
        max(((p >= t) == y).mean() for t in p)
    )
    assert metrics.aucpr == pytest.approx(
        np.mean([y[p >= t].mean() for t in p[y == 1]])
    )
    assert metrics.mse == pytest.approx(((y - p) ** 2).mean())


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([1, 0, 1, 0], [0.5] * 4, 0.5),
        ([0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9], 1.0),
        ([1, 1], [0.1, 0.9], None),
        ([1, 0, 0, 0, None, 2], [0.1, 0.2, math.nan, -1.0, 0.0, 0.0], 0.0),
    ],
)
def test_auc_edge_cases(spark, labels, scores, expected):
    assert (
        evaluation.evaluate(make_scored_df(spark, labels, scores), "y", "p").first().auc
        == expected
    )


def test_logloss_is_finite_for_confident_misclassifications(spark):
    metrics = evaluation.evaluate(
        make_scored_df(spark, [1, 0], [0.0, 1.0]), "y", "p"
    ).first()
    assert metrics.logloss == pytest.approx(-math.log(1e-15))


def test_trillion_row_counts_do_not_overflow(spark):
    schema = "threshold double, positive bigint, negative bigint"
    counts_df = table(
        spark, schema, (0.9, 3 * 10**12, 10**12), (0.1, 10**12, 3 * 10**12)
    )
    assert evaluation.compute_curve_metrics(
        evaluation.build_curve_from_counts(counts_df)
    ).first().auc == pytest.approx(0.75)


def test_confusion_matrix_rates_match_known_values(spark):
    counts_df = table(
        spark, "tn bigint, fp bigint, fn bigint, tp bigint", (4174, 8217, 1343, 46054)
    )
    rates = evaluation.with_rates(counts_df).first()
    assert rates.f1 == pytest.approx(0.9059684463154581, rel=1e-14)
    assert rates.class_error == pytest.approx(0.3457388650991623, rel=1e-14)


def test_precision_recall_and_f1_are_zero_without_positive_predictions(spark):
    df = make_scored_df(spark, [1, 0, 1], [0.2, 0.1, None])
    metrics = evaluation.summarize_predictions(df, "y", "p", 0.65).first()
    assert (metrics.n_rows, metrics.n_evaluated, metrics.denied_rate) == (3, 2, 1.0)
    assert (metrics.precision_score, metrics.recall_score, metrics.f1) == (
        0.0,
        0.0,
        0.0,
    )


@pytest.mark.parametrize(
    ("width", "positive_share"), [(1.0, 1.0), (1e-7, 1.0), (1.0, 0.002)]
)
def test_estimates_are_accurate_across_score_ranges_and_class_imbalance(
    spark, width, positive_share
):
    df = (
        spark.range(200_000)
        .withColumn("u", F.rand(1))
        .select(
            (F.rand(2) < F.col("u") * positive_share).cast("int").alias("y"),
            (0.5 + (F.col("u") - 0.5) * width).alias("p"),
        )
    )
    exact = evaluation.evaluate(df, "y", "p").first()
    estimate = evaluation.estimate_metrics(df, "y", "p").first()
    actual_f1 = (
        evaluation.summarize_predictions(df, "y", "p", estimate.f1_threshold).first().f1
    )
    assert estimate.auc == pytest.approx(exact.auc, abs=0.001)
    assert estimate.best_f1 == actual_f1 == pytest.approx(exact.best_f1, abs=0.001)


def test_approx_metrics_are_close_to_exact_per_batch(spark, odd_dir):
    sql = f"SELECT batch_id, tp + fn, fp + tn, auc, best_f1 FROM ({evaluation_sql.BEST_THRESHOLDS})"
    estimates = approx_auc_and_threshold(spark, odd_dir).drop("f1_threshold").collect()
    np.testing.assert_allclose(
        sorted(estimates), sorted(run_sql(odd_dir, sql)[1]), atol=0.001
    )


def test_writes_human_readable_reports(spark, tiny_dir, tmp_path):
    first_batch = min(best_threshold_report(spark, tiny_dir, tmp_path).collect())
    leaderboard = (
        ensembles.model_leaderboard(spark, tiny_dir, tmp_path)
        .orderBy("place")
        .collect()
    )

    def read_report(name):
        version_dir = Path(Outputs(spark, tmp_path).folder(name).version().path)
        return "".join(part.read_text() for part in sorted(version_dir.glob("part-*")))

    assert read_report("test_report").startswith(f"Batch {first_batch.batch_id}\n")
    assert f"approved {first_batch.fn} {first_batch.tp}" in " ".join(
        read_report("test_report").split()
    )
    names = [line.split(",")[0] for line in read_report("leaderboard").splitlines()]
    assert names == ["model_name", *[row.model_name for row in leaderboard]]
