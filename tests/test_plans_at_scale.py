"""Check scans and shuffles in physical plans, since small tables hide performance problems."""

import re

import pytest

from lendlens.operators import drift, sampling
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import Distributions, count_values
from lendlens.plans import cleaning, evaluation, exploration, features, monitoring
from lendlens.sources.tables import read_table
from tests.helpers import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return sorted(
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    )


@pytest.mark.parametrize(
    "job",
    [
        features.training_sample,
        features.train_test_split,
        features.cross_validation_folds,
        features.class_weights,
        cleaning.rejected_loans_audit,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    ("job", "n_columns"),
    [(evaluation.confusion_matrix, 3), (exploration.correlation_matrix, 5)],
)
def test_summaries_prune_unused_columns(spark, tiny_dir, job, n_columns):
    assert len(get_scanned_columns(job(spark, tiny_dir))) == n_columns


def test_count_values_scans_each_column_of_wide_table_once(spark, tiny_dir):
    raw_df = read_table(spark, tiny_dir, "applications").drop("application_id")
    counts_df = count_values(raw_df, ColumnRoles.of(raw_df))
    assert get_scanned_columns(counts_df) == sorted(raw_df.columns)
    assert get_physical_plan(counts_df).count("Exchange") == 1


def test_baseline_filter_is_pushed_down(spark, tiny_dir):
    df = read_table(spark, tiny_dir, "scored_loans")
    assert "EqualTo(batch_id," in get_physical_plan(
        df.where(monitoring.is_first_batch(df))
    )


def test_compare_groups_avoids_joining_baseline_to_each_group(spark):
    df = spark.range(20_000).selectExpr(
        "id % 1000 AS batch", "id / 7 AS x", "id % 7 AS code"
    )
    distributions = Distributions.of(df, ColumnRoles(("x",), ("code",)), ["batch"])
    distances_df = drift.compare_groups(distributions, distributions.rows.batch == 0)
    assert not re.search("Join|Generate|Cartesian", get_physical_plan(distances_df))
    assert distances_df.count() == 2 * 999


def test_sample_size_is_exact_for_millions_of_rows(spark):
    assert (
        sampling.sample_exactly(spark.range(20_000_000), "id", 5_000_000, 1).count()
        == 5_000_000
    )


def test_log_histograms_shuffle_only_their_bins(spark, tiny_dir):
    plan = get_physical_plan(exploration.log_histograms(spark, tiny_dir))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#\d+, \d+\)", plan
    )
    assert (
        "FileScan" in plan
        and len(shuffle_keys) == plan.count("Exchange hashpartitioning") == 1
    )
    assert shuffle_keys[0][0] == "column_name" and shuffle_keys[0][1] != "number"


def test_numeric_validation_filters_are_pushed_down(spark, tiny_dir):
    plan = get_physical_plan(
        cleaning.usable_stored_loans(read_table(spark, tiny_dir, "explored_loans"))
    )
    assert len(set(re.findall(r"GreaterThanOrEqual\((\w+),", plan))) == 10
