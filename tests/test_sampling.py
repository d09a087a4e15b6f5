"""Tests for sampling, splits, folds and class balancing: size, bias and row-order independence."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendlens.functions.draws import draw_uniform
from lendlens.learning.encoding import encode_features, assign_feature_indices
from lendlens.operators import sampling
from lendlens.operators.columns import ColumnRoles
from lendlens.plans import features, features_sql
from lendlens.sources.outputs import Outputs
from tests.helpers import assert_matches_sql, assert_same_rows, table, values
from tests.odd_tables import write_tables


@pytest.mark.parametrize("size", [0, 1, 300, 20_001, 59_999, 60_000, 300_000])
def test_sample_exactly_selects_rows_with_smallest_draws(spark, size):
    df = spark.range(60_000)
    expected = df.orderBy(draw_uniform("id", 42, "sample")).limit(size)
    assert sorted(values(sampling.sample_exactly(df, "id", size, 42))) == sorted(
        values(expected)
    )


def test_sample_exactly_widens_band_when_it_misses_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BAND_DEVIATIONS", 0)
    assert (
        sampling.sample_exactly(spark.range(60_000), "id", 30_000, 42).count() == 30_000
    )


def test_sample_and_complement_cover_table_with_string_keys(spark):
    df = spark.range(500).selectExpr("concat('loan-', id) AS key")
    sample_df = sampling.sample_exactly(df, "key", 120, 1)
    remaining_df = sampling.exclude_keys(df, sample_df, "key")
    assert (sample_df.count(), remaining_df.count()) == (120, 380)
    assert sorted(values(sample_df.union(remaining_df))) == sorted(values(df))


@pytest.mark.parametrize(
    "job",
    [
        features.build_features_and_holdout,
        features.training_sample,
        features.train_test_split,
        features.cross_validation_folds,
        features.balance_by_oversampling,
    ],
)
def test_sampling_is_independent_of_row_order(spark, tiny_dir, tmp_path, job):
    reordered_dir = write_tables(
        tiny_dir, tmp_path, model_loans=lambda rows: rows[::-1]
    )
    assert_same_rows(
        job(spark, reordered_dir).collect(), job(spark, tiny_dir).collect()
    )


def test_saved_encoding_is_reused_when_loans_change(spark, tiny_dir, tmp_path):
    before = features.encode_uploads(spark, tiny_dir, tmp_path / "output").collect()
    changed_dir = write_tables(
        tiny_dir, tmp_path / "tables", model_loans=lambda rows: rows[:50]
    )
    after = features.encode_uploads(spark, changed_dir, tmp_path / "output").collect()
    assert sorted(after) == sorted(before)


def test_holdout_is_20_percent_of_small_table_and_saved_separately(
    spark, odd_dir, tmp_path
):
    features_df = features.build_features_and_holdout(spark, odd_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)
    holdout_size = features_df.count() // 5
    assert_matches_sql(features_df.drop("subset"), odd_dir, features_sql.LOAN_FEATURES)
    shapes = outputs.read_summary("feature_shapes")
    assert (
        shapes["holdout"]["rows"]
        == outputs.table("holdout").read().count()
        == holdout_size
    )
    assert shapes["train"]["rows"] == outputs.table("train").read().count()
    assert features.compute_holdout_size(10**9) == 10_000


def test_training_sample_includes_all_rows_of_small_table(spark, sample_dir):
    rows = features.training_sample(spark, sample_dir).collect()
    assert all(row.in_sample for row in rows)
    assert sum(row.in_trial_sample for row in rows) == 300


def test_splits_and_folds_are_proportional_within_each_class_and_id_range(
    spark, sample_dir
):
    split_df = features.train_test_split(spark, sample_dir)
    folds_df = features.cross_validation_folds(spark, sample_dir)
    rows = sorted(split_df.join(folds_df, ["loan_id", "loan_approved"]).collect())
    rows_by_class = [
        [row for row in rows if row.loan_approved == label] for label in (0, 1)
    ]
    for group in (rows, rows[: len(rows) // 2], rows[len(rows) // 2 :], *rows_by_class):
        expected_size = pytest.approx(
            len(group) / 5, abs=1 + 1.6 * math.sqrt(len(group))
        )
        assert sum(row.subset == "test" for row in group) == expected_size
        assert Counter(row.fold for row in group) == dict.fromkeys(
            range(5), expected_size
        )


def test_oversampling_balances_classes(spark, sample_dir, tmp_path):
    rows = features.balance_by_oversampling(spark, sample_dir, tmp_path).collect()
    denied, approved = (
        [row.copies for row in rows if row.loan_approved == y] for y in (0, 1)
    )
    ratio = len(approved) / len(denied)
    assert set(approved) == {1}
    assert set(denied) == {math.floor(ratio), math.ceil(ratio)}
    assert sum(denied) == pytest.approx(
        len(approved), abs=1 + 2 * math.sqrt(len(denied))
    )
    balanced_df = Outputs(spark, tmp_path).table("balanced_loans").read()
    assert Counter(values(balanced_df)) == {row.loan_id: row.copies for row in rows}


def test_repeat_rows_spreads_heavily_oversampled_row_across_partitions(spark):
    df = table(spark, "id int, copies int", (1, 25_001), (2, 1000), (3, 1))
    repeated_df = sampling.repeat_rows(df, F.col("copies")).withColumn(
        "at", F.spark_partition_id()
    )
    assert Counter(values(repeated_df)) == {1: 25_001, 2: 1000, 3: 1}
    assert len({row.at for row in repeated_df.collect() if row.id == 1}) > 1


def test_balancing_is_noop_for_single_class(spark):
    df = spark.range(9).withColumn("y", F.lit(0))
    class_counts = sampling.count_by_class(df, "y")
    balanced_df = df.select(
        sampling.class_weight("y", class_counts),
        sampling.oversampling_factor("id", "y", class_counts, 1),
    )
    assert set(balanced_df.collect()) == {(1.0, 1)}


def test_encode_features_skips_unseen_categories_and_missing_values(spark, at_any_size):
    schema = "id int, x double, code string"
    roles = ColumnRoles(("x",), ("code",))
    indices = assign_feature_indices(
        table(spark, schema, (1, 1.0, "b"), (2, 3.0, "a"), (3, 5.0, None)), roles
    )
    new_df = table(
        spark, schema, (7, 7.0, "b"), (8, math.nan, "unseen"), (9, None, "a")
    )
    encoded_df = encode_features(new_df, "id", roles, indices)
    assert sorted(encoded_df.collect()) == [(7, 1, 1.0), (7, 2, 2.0), (9, 0, 1.0)]
