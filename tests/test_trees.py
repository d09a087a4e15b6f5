"""Tests that trees trained in shared passes match Spark ML's splits using far fewer jobs."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from lendlens.learning import trees
from lendlens.learning.candidates import BoostedTrees, ExtraTrees, RandomForest
from lendlens.learning.inputs import INPUTS
from lendlens.learning.stages import log_odds_of
from tests.helpers import table


def make_encoded_df(spark, n_features):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, n_features)).round(2)
    y = (x.sum(axis=1) + rng.normal(size=len(x)) > -1).astype(int)
    weights = (len(y) / 2 / np.bincount(y))[y]
    rows = zip(map(float, y), weights.tolist(), [True] * len(y), x.tolist())
    df = table(
        spark,
        "label double, weight double, places_cuts boolean, x array<double>",
        *rows,
    )
    return df.withColumn(INPUTS, array_to_vector(df.x)).repartition(3, "label")


def assert_same_probabilities(df, candidate, estimator, n_features, probability_col):
    (model,) = candidate.fit(df, n_features, seed=1)
    spark_model = estimator.setFeaturesCol(INPUTS).setWeightCol("weight").fit(df)
    scored_df = spark_model.transform(model.transform(df)).select(
        candidate.output, probability_col
    )
    assert (
        max(abs(actual[1] - expected) for actual, expected in scored_df.collect())
        < 1e-9
    )


def test_boosting_matches_spark_ml(spark):
    estimator = GBTClassifier(
        maxDepth=3, stepSize=0.3, maxIter=4, minInstancesPerNode=20
    )
    boosted = BoostedTrees("b", 3, 0.3, 4)
    probability = vector_to_array(F.col("probability"))[1]
    assert_same_probabilities(
        make_encoded_df(spark, 3), boosted, estimator, 3, probability
    )


def test_deep_tree_without_bootstrap_sampling_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(trees, "_poisson", lambda rng, size: np.ones(size))
    estimator = DecisionTreeRegressor(maxDepth=9, minInstancesPerNode=10)
    forest = RandomForest("f", 9, 1)
    assert_same_probabilities(
        make_encoded_df(spark, 1), forest, estimator, 1, "prediction"
    )


def test_joint_ensemble_training_yields_same_trees_without_extra_jobs(spark):
    def fit(job_group, candidates):
        context.setLocalProperty("spark.jobGroup.id", job_group)
        models = candidates[0].fit_team(candidates, df, 3, seed=1)
        context.setLocalProperty("spark.jobGroup.id", None)
        n_jobs = len(context.statusTracker().getJobIdsForGroup(job_group))
        return [model.stages[0].getOrDefault("trees") for model in models], n_jobs

    context = spark.sparkContext
    df = make_encoded_df(spark, 3)
    forests = [RandomForest("forest", 4, 2), ExtraTrees("extra", 4, 2)]
    boosted = [BoostedTrees(f"boost_{i}", 2, i / 10, 2) for i in range(1, 9)]
    (base, base_jobs), (joint, joint_jobs) = fit("few", forests), fit(
        "all", forests + boosted
    )
    assert joint[:2] == base
    assert joint_jobs == base_jobs


@pytest.mark.parametrize("kind", [trees.BootstrapTree, trees.RandomCutTree])
def test_split_histograms_count_each_row_in_its_node(kind):
    rng, n_rows = np.random.default_rng(3), 701
    bins = rng.integers(0, 13, (2, 5, n_rows), np.uint8)
    blocks = [trees.BinnedBlock([label], label, bins[label], 12) for label in (0, 1)]
    tree = kind([np.arange(12) + 0.5] * 5, max_depth=10, min_rows=1, seed=(1, 0))
    bootstrap_weights = trees._poisson(np.random.default_rng([1, 0, 1, 0]), n_rows)
    while not tree.finished:
        histograms = np.array([tree.tally(block) for block in blocks])
        expected = np.zeros_like(histograms[0, 0])
        for row, weight in zip(bins[0].T, bootstrap_weights):
            node = 0
            for features, thresholds, splits in tree.levels:
                node += splits[:node].sum() + (row[features[node]] > thresholds[node])
            for i, (feature, threshold) in enumerate(
                zip(tree.offered[0][node], tree.offered[1][node])
            ):
                if kind is trees.BootstrapTree:
                    expected[node, i, row[feature]] += weight
                else:
                    expected[node, i, int(row[feature] > threshold)] += 1
        assert (histograms[0, 0] == expected).all()
        tree.deepen(*tree.best_splits(histograms, np.ones(2)))
    assert len(tree.finished[0][1]) > 16


def test_extra_trees_scoring_adds_only_the_output_column(spark):
    df = make_encoded_df(spark, 3)
    candidate = ExtraTrees("extra", 3, 4)
    (model,) = candidate.fit(df, 3, seed=1)
    scored_df = model.transform(df)
    means = dict(
        scored_df.groupBy("label").agg(F.avg(log_odds_of(candidate.output))).collect()
    )
    assert scored_df.columns == [*df.columns, candidate.output]
    assert means[0] < 0 < means[1]
