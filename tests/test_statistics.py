"""Tests for summary statistics and data quality metrics against NumPy and handwritten cases."""

import math
from itertools import combinations

import numpy as np
import pytest

from lendlens.operators import quality, quantiles, sketches, summaries
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import Distributions
from lendlens.plans import exploration, register
from lendlens.sources.outputs import Outputs
from tests.helpers import assert_matches_sql, assert_same_rows, table
from tests.odd_tables import read_rows
from tests.test_jobs_match_sql import SQL_BY_JOB


def make_distributions(spark, *numbers):
    return Distributions.of(
        table(spark, "x double", *numbers), ColumnRoles(numeric=("x",))
    )


def test_statistics_match_numpy(spark, at_any_size):
    rng = np.random.default_rng(0)
    numbers = np.r_[
        rng.normal(size=300).round(1), np.zeros(200), rng.lognormal(9, 3, size=77)
    ]
    distributions = make_distributions(
        spark, *numbers.tolist(), None, math.nan, -math.inf
    )
    stats = quantiles.describe(distributions, [0, 1, 50, 99, 100]).first()
    assert (stats.n_values, stats.missing_count) == (len(numbers), 3)
    assert (stats.zero_count, stats.negative_count) == (
        sum(numbers == 0),
        sum(numbers < 0),
    )
    assert [stats.mean, stats.std] == pytest.approx(
        [numbers.mean(), numbers.std(ddof=1)]
    )
    percentiles = [stats.p0, stats.p1, stats.p50, stats.p99, stats.p100]
    assert percentiles == pytest.approx(np.percentile(numbers, [0, 1, 50, 99, 100]))


@pytest.mark.parametrize(("center", "spread"), [(0.0, 1.0), (1e9, 1e-3), (513.0, 0.5)])
def test_bucketed_high_cardinality_statistics_are_exact(
    spark, as_if_huge, center, spread
):
    numbers = np.random.default_rng(1).normal(center, spread, 60_000)
    numbers[:20_000] = center
    stats = quantiles.describe(
        make_distributions(spark, *numbers.tolist(), None), [1, 25, 50, 100]
    ).first()
    assert (stats.min_value, stats.negative_count) == (numbers.min(), sum(numbers < 0))
    assert stats.mean == pytest.approx(numbers.mean(), rel=1e-11)
    assert stats.std == pytest.approx(numbers.std(ddof=1), rel=1e-7)
    percentiles = [stats.p1, stats.p25, stats.p50, stats.p100]
    assert percentiles == pytest.approx(
        np.percentile(numbers, [1, 25, 50, 100]), rel=1e-14
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([0.1] * 7, (7, 0.1, 0.0, 0.1)),
        ([5.0], (1, 5.0, None, 5.0)),
        ([None, math.nan], (0, None, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_statistics_of_constant_single_and_missing_values(spark, numbers, expected):
    stats = quantiles.describe(make_distributions(spark, *numbers)).select(
        "n_values", "mean", "std", "p50"
    )
    assert stats.collect() == [expected]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    stats = quantiles.describe(
        make_distributions(spark, 1e12 + 1, 1e12 + 2, 1e12 + 3)
    ).first()
    assert stats.std == pytest.approx(1.0)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    distributions = make_distributions(spark, *map(float, range(11)))
    bins = summaries.compute_histogram(distributions.rows, 5).orderBy("bin").collect()
    assert [row.n_values for row in bins] == [2, 2, 2, 2, 3]


def test_histogram_of_constant_column_has_unit_range(spark):
    bins = summaries.compute_histogram(
        make_distributions(spark, 7.0, 7.0).rows, 2
    ).collect()
    assert_same_rows(bins, [("x", 0, 6.5, 7.0, 0), ("x", 1, 7.0, 7.5, 2)])


def test_boxplot_whiskers_exclude_outliers(spark, at_any_size):
    stats = quantiles.compute_boxplot_stats(
        make_distributions(spark, 1.0, 2.0, 3.0, 4.0, 100.0, None)
    ).collect()
    assert stats == [("x", 5, 2.0, 3.0, 4.0, 1.0, 4.0)]


def test_trimming_keeps_values_equal_to_the_percentile(spark):
    trimmed = quantiles.trim_upper_tail(
        make_distributions(spark, 1.0, 2.0, 2.0, 2.0, 9.0), 50
    ).rows
    assert sorted(trimmed.select("number", "n").collect()) == [(1.0, 1), (2.0, 3)]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 9.0, 0.1, None), (2.0, 7.0, 0.1, None), (3.0, 5.0, 0.1, None)]
    df = table(
        spark,
        "a double, b double, flat double, none double",
        *rows,
        (9e9, None, 0.1, None),
    )
    result = {
        (a, b): rest
        for a, b, *rest in summaries.compute_correlations(df, df.columns).collect()
    }
    assert len(result) == 16
    assert result["a", "b"] == result["b", "a"] == [3, pytest.approx(-1.0)]
    assert result["a", "a"] == [4, 1.0]
    assert result["a", "flat"] == result["flat", "flat"] == [4, None]
    assert result["none", "a"] == [0, None]


def test_constant_columns_have_null_correlation_across_many_partitions(spark):
    df = spark.range(0, 1000, 1, 37).selectExpr(
        "double(id) AS x", "0.1D AS flat", "7.7D AS too"
    )
    result = summaries.compute_correlations(df, df.columns).where(
        "correlation IS NOT NULL"
    )
    assert result.collect() == [("x", "x", 1000, 1.0)]


def test_quality_counts_detect_each_issue_type(spark):
    rows = [(str(n), str(n), str(max(n, 1)), "same", "NA") for n in range(38)]
    df = table(
        spark,
        "base string, copy string, near string, constant string, empty string",
        *rows,
        (None, "", "NA", None, ""),
        ("", None, None, "NA", None),
    )
    assert quality.compute_quality_counts(
        df, ColumnRoles.of(df), blanks=["", "NA"]
    ).first().asDict() == {
        "n_rows": 40,
        "n_columns": 5,
        "duplicated_rows": 1,
        "empty_rows": 2,
        "empty_columns": 1,
        "constant_columns": 1,
        "almost_constant_columns": 1,
        "duplicated_columns": 1,
        "almost_duplicated_columns": 2,
        "missing_cells": 48,
        "missing_share": 0.24,
    }


def test_duplicate_detection_respects_column_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("null", "a"),
        ('a","b', "c"),
    ]
    rows = [
        (key, *pair) for key, pair in enumerate([*pairs, ("a", 'b","c'), ("a", None)])
    ]
    df = table(spark, "id int, x string, y string", *rows)
    assert quality.find_duplicate_rows(df, "id").collect() == [(7, 2, 2)]


@pytest.mark.parametrize("width", [6, 30])
def test_similar_columns_match_brute_force_on_narrow_and_wide_tables(spark, width):
    rng = np.random.default_rng(width)
    data = np.repeat(rng.choice(["a", "b", "\xe9"], (200, 1)), width, axis=1)
    data[rng.random(data.shape) < np.linspace(0, 0.07, width)] = "z"
    columns = [f"c{i}" for i in range(width)]
    df = table(spark, " string, ".join(columns) + " string", *map(tuple, data.tolist()))
    pairs = [
        (columns[i], columns[j], int((data[:, i] == data[:, j]).sum()), 200)
        for i, j in combinations(range(width), 2)
    ]
    similar = [pair for pair in pairs if pair[2] >= 190]
    assert 0 < len(similar) < len(pairs)
    assert_same_rows(
        quality.find_similar_columns(df, ColumnRoles.of(df)).collect(), similar
    )
    batched_df = df.selectExpr("*", "explode(array(7, null)) AS batch")
    by_batch = quality.find_similar_columns(
        batched_df, ColumnRoles.of(df), ["batch"]
    ).collect()
    assert_same_rows(
        by_batch, [(batch, *pair) for batch in (7, None) for pair in similar]
    )


def test_sketches_merged_across_partitions_stay_within_error_bounds(spark):
    df = spark.range(0, 2_000_000, 1, 40).selectExpr(
        "id / 2 AS x", "double(null) AS none"
    )
    estimates = sketches.estimate_percentiles(df, df.columns, [1, 50, 99]).collect()
    assert [row.estimate for row in estimates[:3]] == pytest.approx(
        [1e4, 5e5, 9.9e5], abs=500
    )
    assert [row[2:] for row in estimates[3:]] == [(0, None)] * 3
    all_distinct, all_null = sketches.estimate_cardinality(df, df.columns).collect()
    assert all_distinct.distinct_estimate == pytest.approx(2_000_000, rel=0.03)
    assert all_null == ("none", 0, 0)


def test_estimated_quantiles_are_within_rank_error_bound(spark, sample_dir):
    explored_rows = read_rows(sample_dir, "explored_loans")
    estimates = exploration.approx_numeric_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 50
    for column, percentile, n_values, estimate in estimates:
        numbers = np.array([row[column] for row in explored_rows], dtype=float)
        numbers = numbers[np.isfinite(numbers)]
        assert n_values == len(numbers)
        assert (numbers < estimate).sum() <= (percentile / 100 + 0.001) * n_values + 1
        assert (numbers <= estimate).sum() >= (percentile / 100 - 0.001) * n_values - 1


def test_estimated_cardinalities_are_within_five_percent(spark, sample_dir):
    raw_rows = read_rows(sample_dir, "applications")
    estimates = register.approx_column_cardinality(spark, sample_dir).collect()
    assert len(estimates) == 99
    for column, n_values, estimate, is_low_cardinality in estimates:
        non_missing = [
            row[column] for row in raw_rows if row[column] not in (None, "", "NA")
        ]
        assert n_values == len(non_missing)
        assert abs(estimate - len(set(non_missing))) <= 0.05 * len(set(non_missing))
        assert is_low_cardinality == (estimate <= 20)


def test_exploration_report_tables_match_individual_jobs(spark, odd_dir, tmp_path):
    exploration.exploration_report(spark, odd_dir, tmp_path)
    table_names = [folder.name for folder in tmp_path.iterdir()]
    assert len(table_names) == 13
    for name in table_names:
        stored_df = Outputs(spark, tmp_path).table(name).read()
        assert_matches_sql(stored_df, odd_dir, SQL_BY_JOB[getattr(exploration, name)])
