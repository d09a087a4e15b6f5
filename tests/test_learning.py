"""Tests for training, cross-validation and stacking: holdout accuracy, leakage and convergence."""

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lendlens.learning import fitting
from lendlens.learning.candidates import (
    FULL_SEARCH,
    BoostedTrees,
    ExtraTrees,
    Linear,
    NeuralNet,
    RandomForest,
)
from lendlens.learning.fitting import Problem, TrainingData, n_tasks, predict, train
from lendlens.learning.inputs import INPUTS
from lendlens.learning.logistic import LogisticFit, fit_logistic, fit_logistic_by_fold
from lendlens.learning.search import search_models
from lendlens.plans import ensembles, ensembles_sql, training
from lendlens.session import CODEGEN_SETTINGS
from lendlens.sources.models import ModelFolder
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    auc,
    run_sql,
    settings,
    table,
)
from tests.odd_tables import read_rows, write_tables

PROBLEM = Problem("id", "y", seed=1)


def gradient(x, y, weights, intercept, coefficients, penalty):
    """Return the gradient of the penalised mean log loss, which is zero only at the optimum."""
    probabilities = (1 + np.tanh((intercept + x @ coefficients) / 2)) / 2
    errors = weights / weights.sum() * (probabilities - y)
    return np.r_[errors.sum(), errors @ x + 2 * penalty * np.array(coefficients)]


def make_toy_df(spark):
    """Build a toy dataset whose label is 1 when the code is empty or x is large."""
    return spark.range(1200).selectExpr(
        "id",
        "id % 100 / 10 AS x",
        "7.0D AS constant",
        "array('', '__unknown', 'it\\'s')[int(id % 3)] AS code",
        "int(id % 3 = 0 OR id % 100 > 40) AS y",
    )


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [
        (training.train_linear_model, 0.78),
        (training.train_boosted_trees, 0.80),
        (training.train_random_forest, 0.78),
        (training.train_extra_trees, 0.76),
        (training.train_neural_net, 0.76),
    ],
)
def test_each_model_family_meets_minimum_holdout_auc(spark, sample_dir, job, least_auc):
    ids, labels, scores = zip(*sorted(job(spark, sample_dir).collect()))
    all_ids = sorted(row["loan_id"] for row in read_rows(sample_dir, "model_loans"))
    assert list(ids) == [loan_id for loan_id in all_ids if loan_id % 5 == 0]
    assert auc(labels, scores) >= least_auc
    # Probabilities must be calibrated to the base rate, not centred on 0.5 by class balancing.
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_all_model_families_score_edge_cases_before_and_after_reload(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    candidates = [
        BoostedTrees("boost", n_trees=3),
        RandomForest("forest", n_trees=5),
        ExtraTrees("extra", n_trees=5),
        NeuralNet("net", n_iterations=10),
        Linear("linear"),
    ]
    blend = LogisticFit(0.0, {candidate.name: 0.2 for candidate in candidates})
    model = TrainingData.store(make_toy_df(spark), PROBLEM).fit_model(candidates, blend)
    edge_cases = [(1, 0.0, 7.0, ""), (2, 0.0, 7.0, "it's")]
    edge_cases += [
        (3, None, None, None),
        (4, math.nan, 1e308, "unseen"),
        (5, -1.7e308, 7.0, ""),
    ]
    df = table(spark, "id int, x double, constant double, code string", *edge_cases)

    before = predict(model, df).collect()
    assert before[0].probability > 0.5 > before[1].probability
    assert all(0 < row.probability < 1 for row in before)
    ModelFolder(spark, tmp_path).save(model)
    assert_same_rows(predict(ModelFolder(spark, tmp_path).load(), df).collect(), before)


def test_model_is_independent_of_partitioning_and_parallelism(spark, monkeypatch):
    def train_and_predict(train_df):
        return predict(
            train(train_df, PROBLEM, RandomForest("forest", 2, 3)), df
        ).collect()

    monkeypatch.setattr(fitting, "_MAX_ROWS_PER_TASK", 100)
    df = make_toy_df(spark)
    expected = train_and_predict(df)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            train_and_predict(df.repartition(7).sortWithinPartitions(F.desc("x"))),
            expected,
        )


def test_task_count_scales_with_row_count_within_bounds():
    assert list(map(n_tasks, (0, 10**4, 10**6, 10**8, 10**11))) == [
        1,
        1,
        10,
        100,
        10**5,
    ]


def test_high_cardinality_feature_keeps_all_categories_after_reload(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "id", "string(id % 20000) AS code", "pmod(hash(id % 20000), 2) AS y"
    )
    ModelFolder(spark, tmp_path).save(train(df, PROBLEM, Linear("linear")))
    with settings(spark, LARGE_DATA_SETTINGS):
        scored_df = predict(ModelFolder(spark, tmp_path).load(), df.where("id < 20000"))
        assert scored_df.where("int(probability > 0.5) = y").count() == 20_000


def test_unique_category_per_row_does_not_leak_label(spark):
    df = make_toy_df(spark).withColumn("serial", F.col("id").cast("string"))
    model = train(df.where("id < 900"), PROBLEM, BoostedTrees("boost", n_trees=3))
    predictions = predict(model, df.where("id >= 900")).toPandas()
    assert auc(predictions.y, predictions.probability) > 0.99


def test_extreme_outliers_keep_order_and_are_covered_by_cut_points(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id < 2990, id % 10, id * 1D) AS x", "id % 2 AS y"
    )
    training_data = TrainingData.store(df, PROBLEM)
    encoded_df = training_data.rows.withColumn(
        INPUTS, training_data.statistics.inputs(None)
    )
    tail = [row[INPUTS][0] for row in encoded_df.where("x > 8").orderBy("x").collect()][
        -11:
    ]
    assert tail == sorted(set(tail))
    assert ExtraTrees("extra").cut_points(encoded_df, seed=1).max() > 0.8 * tail[-1]


def test_search_refits_only_members_of_best_model(spark, monkeypatch):
    fitted, fit = [], Linear.fit
    monkeypatch.setattr(
        Linear, "fit", lambda self, *args: fitted.append(self) or fit(self, *args)
    )
    df = (
        make_toy_df(spark)
        .selectExpr("id", "x", "int(x > 4) AS y")
        .where("x NOT BETWEEN 2 AND 6")
    )
    candidates = [Linear("linear_1"), Linear("linear_2", 0.01)]
    assert search_models(df, PROBLEM, candidates, n_folds=3).leader == "linear_1"
    assert list(map(fitted.count, candidates)) == [4, 3]


def test_search_with_single_class_predicts_that_class(spark):
    df = make_toy_df(spark).where("y = 1")
    result = search_models(
        df, PROBLEM, [BoostedTrees("boost"), Linear("linear")], n_folds=2
    )
    assert result.leaderboard.isEmpty()
    assert predict(result.model, df).agg(F.min("probability")).first()[0] > 0.99


def test_out_of_fold_scores_have_no_label_leakage(spark, sample_dir, tmp_path):
    def flip_fold_two(rows):
        return [
            {**r, "loan_approved": r["loan_approved"] ^ (r["loan_id"] % 5 == 2)}
            for r in rows
        ]

    flipped_dir = write_tables(sample_dir, tmp_path, model_loans=flip_fold_two)
    original, flipped = (
        training.out_of_fold_scores(spark, data_dir).orderBy("loan_id").toPandas()
        for data_dir in (sample_dir, flipped_dir)
    )
    abs_diff = (original.probability - flipped.probability).abs()
    assert (original.fold == original.loan_id % 5).all()
    assert auc(original.loan_approved, original.probability) >= 0.75
    assert abs_diff[original.fold == 2].max() < 1e-9
    assert abs_diff[original.fold != 2].mean() > 0.05


def test_grid_search_ranks_on_all_rows_and_saves_best_model(
    spark, sample_dir, tmp_path
):
    grid = [BoostedTrees("stump", 1, 0.1, 1), BoostedTrees("deeper", 3, 0.4, 6)]
    best, worst = sorted(
        training.boosting_grid_search(spark, sample_dir, tmp_path, grid).collect()
    )
    assert best[:5] == (1, 3, 0.4, 6, len(read_rows(sample_dir, "model_loans")))
    assert worst.cv_auc < 0.75 < best.cv_auc < 0.90
    assert (
        training.get_model_folder(Outputs(spark, tmp_path)).version().manifest["name"]
        == "deeper"
    )


def test_load_returns_newly_released_model(spark, sample_dir, odd_dir, tmp_path):
    folder = ModelFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="No model is saved"):
        folder.load()
    folder.save(train(make_toy_df(spark).where("y = 1"), PROBLEM, Linear("older")))
    for invalid_version in (".v000050", "v000002"):
        (tmp_path / invalid_version).mkdir()

    labelled_df = read_table(spark, sample_dir, "model_loans")
    uploads_df = read_table(spark, odd_dir, "upload_rows")
    scores = training.release_model(
        labelled_df, uploads_df, folder, Linear("linear")
    ).toPandas()
    assert len(scores) == uploads_df.count()
    assert (
        scores.probability_after.between(0, 1).all()
        and scores.probability_after.std() > 0.05
    )
    assert (scores.probability_before == scores.probability_after).all()


def test_coefficients_minimise_the_balanced_penalised_loss(spark, odd_dir):
    fit = dict(training.linear_model_coefficients(spark, odd_dir).collect())
    loans = read_table(spark, odd_dir, "model_loans").toPandas()
    numeric_features = loans[["loan_amount", "property_value", "income", "loan_term"]]
    is_valid = ((numeric_features >= 0) & np.isfinite(numeric_features)).all(axis=1)
    loans = loans[is_valid & loans.loan_approved.isin([0, 1])]
    x = np.c_[
        np.log1p(loans[["loan_amount", "property_value", "income"]]),
        loans.loan_term,
        loans.loan_purpose == "1",
        loans.lien_status == "2",
    ]
    y = loans.loan_approved.to_numpy()
    weights, (intercept, *coefs) = (
        np.where(y, 1 / y.sum(), 1 / (1 - y).sum()),
        fit.values(),
    )
    grad = gradient((x - x.mean(0)) / x.std(0), y, weights, intercept, coefs, 0.005)
    assert np.abs(grad).max() < 1e-10


def test_single_class_data_returns_no_coefficients(spark, tiny_dir, tmp_path):
    def filter_approved(rows):
        return [row for row in rows if row["loan_approved"] == 1]

    data_dir = write_tables(
        tiny_dir, tmp_path, model_loans=filter_approved, scored_loans=filter_approved
    )
    assert training.linear_model_coefficients(spark, data_dir).isEmpty()
    assert ensembles.stack_all_models(spark, data_dir).isEmpty()
    assert ensembles.stack_best_of_family(spark, data_dir).isEmpty()


def test_solver_converges_on_separable_data_with_collinear_features(spark):
    x = np.array([[-300.0, -300.0], [-1.0, -1.0], [2.0, 2.0], [500.0, 500.0]])
    y = np.array([0, 0, 1, 1])
    df = table(spark, "a double, b double, y int", *zip(*x.T.tolist(), y.tolist()))
    fit = fit_logistic(df, ["a", "b"], "y", 0.005)
    grad = gradient(x, y, np.ones(4), fit.intercept, list(fit.weights.values()), 0.005)
    assert np.abs(grad).max() < 1e-10


def test_fit_logistic_by_fold_matches_separate_fit_without_the_fold(spark):
    df = make_toy_df(spark).withColumn("fold", F.expr("int(id % 2)"))
    _, oof_log_odds = fit_logistic_by_fold(df, ["x"], "y", 0.01, n_folds=2)
    expected = fit_logistic(df.where("fold = 1"), ["x"], "y", 0.01).log_odds()
    assert (
        df.where("fold = 0").agg(F.max(F.abs(oof_log_odds - expected))).first()[0]
        < 1e-9
    )


def get_base_model_scores(data_dir):
    columns, rows = run_sql(
        data_dir,
        f"PIVOT {ensembles_sql.VALID_SCORES} ON model_name USING max(p) GROUP BY score_id, y",
    )
    return dict(
        zip(columns, np.array(sorted(rows, key=lambda row: row[0]), dtype=float).T)
    )


def test_stack_all_models_minimises_loss(spark, sample_dir):
    (_, intercept, n_loans), *members = ensembles.stack_all_models(
        spark, sample_dir
    ).collect()
    scores = get_base_model_scores(sample_dir)
    x = np.array([scores[member.term] for member in members]).T
    is_complete = ~np.isnan(x).any(axis=1)
    coefs = [member.weight for member in members]
    grad = gradient(
        x[is_complete],
        scores["y"][is_complete],
        np.ones(n_loans),
        intercept,
        coefs,
        0.005,
    )
    assert len(members) == len(scores) - 2
    assert np.abs(grad).max() < 1e-10


@pytest.mark.parametrize(
    "stack", [ensembles.stack_all_models, ensembles.stack_best_of_family]
)
def test_stacking_raises_when_max_members_exceeded(spark, tiny_dir, monkeypatch, stack):
    monkeypatch.setattr(ensembles, "MAX_MEMBERS", 2)
    with pytest.raises(ValueError, match="more than 2 models"):
        stack(spark, tiny_dir)


def test_stack_best_of_family_auc_is_comparable_to_best_member(spark, sample_dir):
    stacked = (
        ensembles.stack_best_of_family(spark, sample_dir).orderBy("score_id").toPandas()
    )
    _, best_rows = run_sql(
        sample_dir, f"FROM ({ensembles_sql.LEADERBOARD}) WHERE best_of_family"
    )
    members = sorted(row[0] for row in best_rows)
    scores = get_base_model_scores(sample_dir)
    is_complete = ~np.isnan([scores[name] for name in members]).any(axis=0)
    assert set(stacked.members) == {",".join(members)}
    assert stacked.score_id.tolist() == scores["score_id"][is_complete].tolist()
    best_member_auc = max(
        auc(stacked.loan_approved, scores[name][is_complete]) for name in members
    )
    assert auc(stacked.loan_approved, stacked.probability) >= best_member_auc - 0.02


def test_full_search_has_twenty_distinct_candidates_covering_all_families():
    assert len({candidate.name for candidate in FULL_SEARCH}) == 20
    families = {BoostedTrees, RandomForest, ExtraTrees, NeuralNet, Linear}
    assert set(map(type, FULL_SEARCH)) == families


def test_loaded_model_applies_codegen_settings_unless_overridden(spark, tmp_path):
    ((conf_key, conf_value),) = CODEGEN_SETTINGS.items()
    ModelFolder(spark, tmp_path).save(
        train(make_toy_df(spark), PROBLEM, BoostedTrees("b", 1, 1, 1))
    )
    model = ModelFolder(spark, tmp_path).load()
    with settings(spark, {conf_key: "20000"}):
        predict(model, make_toy_df(spark))
        assert spark.conf.get(conf_key) == "20000"
        spark.conf.unset(conf_key)
        predict(model, make_toy_df(spark))
        assert spark.conf.get(conf_key) == conf_value


def test_shared_encoding_is_cached_during_fit_and_then_unpersisted(spark, monkeypatch):
    def spy_fit(self, df, *args):
        calls.append((df, df.storageLevel.useDisk))
        return original_fit(self, df, *args)

    calls, original_fit = [], Linear.fit
    monkeypatch.setattr(Linear, "fit", spy_fit)
    candidates = [Linear("linear"), BoostedTrees("boost", 1, n_trees=1)]
    blend = LogisticFit(0.0, {"linear": 0.5, "boost": 0.5})
    TrainingData.store(make_toy_df(spark), PROBLEM).fit_model(candidates, blend)
    ((encoded_df, was_cached),) = calls
    assert was_cached and not encoded_df.storageLevel.useDisk


def test_training_data_uses_compact_schema_and_applies_codegen_settings(spark):
    ((conf_key, conf_value),) = CODEGEN_SETTINGS.items()
    df = make_toy_df(spark).withColumn("other", F.expr("nullif(string(id % 4), '0')"))
    with settings(spark, CODEGEN_SETTINGS):
        spark.conf.unset(conf_key)
        training_data = TrainingData.store(df, PROBLEM)
        assert spark.conf.get(conf_key) == conf_value
    assert [dtype for _, dtype in training_data.rows.dtypes].count("array<float>") == 1
    for key, inputs in training_data.rows.select(
        "id", training_data.statistics.inputs(1)
    ).collect():
        assert (inputs[2] > 0) == (key % 3 == 0)
        assert (inputs[3] == 0) == (key % 4 == 0)
