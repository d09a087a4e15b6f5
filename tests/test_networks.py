"""Tests that block-trained networks and linear models match Spark ML and scan the input once."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lendlens.learning import blocks
from lendlens.learning.candidates import (
    BoostedTrees,
    ExtraTrees,
    Linear,
    NeuralNet,
    fit_without_summary,
)
from lendlens.learning.fitting import Problem, TrainingData, single_model_blend
from lendlens.learning.inputs import INPUTS
from lendlens.learning.stages import log_odds_of
from lendlens.learning.trees import LOG_ODDS_BINS_PER_UNIT
from lendlens.operators.sampling import repeat_rows
from tests.helpers import settings, table


def make_encoded_df(spark):
    rng = np.random.default_rng(5)
    x = np.c_[
        rng.normal(1, (1, 2, 0.05), (1500, 3)), rng.integers(0, 3, 1500), [0.1] * 1500
    ]
    y = (x[:, 0] * x[:, 1] + x[:, 3] + rng.normal(size=len(x)) > 0).astype(int)
    weights = (len(y) / 2 / np.bincount(y))[y]
    rows = zip(map(float, y), weights.tolist(), (3 - 2 * y).tolist(), x.tolist())
    df = table(spark, "label double, weight double, copies int, x array<double>", *rows)
    return df.withColumn(INPUTS, array_to_vector(df.x)).coalesce(2)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 280)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        yield


def assert_same_model(df, candidate, expected_model):
    row_blocks = blocks.Blocks(df, INPUTS)
    row_blocks.cache()
    (fit,) = candidate.fit_team([candidate], row_blocks, 5, seed=1)
    row_blocks.unpersist()
    scored_df = expected_model.transform(fit.stages[0].transform(df))
    pairs = scored_df.select(candidate.output, "probability").collect()
    assert max(abs(actual[1] - expected[1]) for actual, expected in pairs) < 1e-7
    bins_df = scored_df.groupBy(
        F.rint(log_odds_of("probability") * LOG_ODDS_BINS_PER_UNIT)
    ).count()
    assert dict(fit.counts) == dict(bins_df.collect())


@pytest.mark.parametrize("hidden", [(8,), (4, 3)])
def test_neural_net_matches_spark_ml_on_oversampled_rows(spark, small_blocks, hidden):
    df = make_encoded_df(spark)
    estimator = MultilayerPerceptronClassifier(
        featuresCol=INPUTS, layers=[5, *hidden, 2], maxIter=30, seed=1
    )
    expected = fit_without_summary(estimator, repeat_rows(df, F.col("copies")))
    assert_same_model(df, NeuralNet("net", hidden), expected)


@pytest.mark.parametrize("penalty", [1e-5, 0.003, 0.3])
def test_linear_model_matches_spark_ml(spark, small_blocks, penalty):
    df = make_encoded_df(spark)
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, tol=1e-5, maxIter=40
    )
    expected = fit_without_summary(
        estimator.setFeaturesCol(INPUTS).setWeightCol("weight"), df
    )
    assert_same_model(df, Linear("linear", penalty), expected)


def test_blocks_preserve_all_rows_at_full_precision(spark, small_blocks):
    df = make_encoded_df(spark).repartition(5, "label")
    row_blocks = blocks.Blocks(df, INPUTS)
    actual = row_blocks.add_up(
        lambda block: [(block.label, x) for x in block.inputs().T.tolist()]
    )
    assert sorted(actual) == sorted(map(tuple, df.select("label", "x").collect()))
    std = row_blocks.moments().std()
    assert std == pytest.approx(np.std([x for _, x in actual], axis=0, ddof=1))
    assert std[-1] == 0


@pytest.mark.parametrize(
    "candidate",
    [
        NeuralNet("n", (2,), 2),
        Linear("l"),
        BoostedTrees("b", 1, 1, 1),
        ExtraTrees("e", 1, 1),
    ],
)
def test_fit_scans_training_data_once(spark, candidate):
    df = spark.range(300).selectExpr("id", "id % 10 / 3 AS x", "int(id % 7 > 1) AS y")
    data = TrainingData.store(df, Problem("id", "y", seed=1))
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = data.rows.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        data.rows.schema
    )
    instrumented_data = TrainingData(instrumented_df, data.problem, data.statistics)
    instrumented_data.fit_model([candidate], single_model_blend(candidate.name))
    assert rows_read.value == 300
