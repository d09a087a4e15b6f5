"""Test drift distances against a NumPy reference, and the monitoring reports built from them."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.operators import drift, profiles
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import Distributions
from lendlens.operators.drift_sketch import estimate_drift, summarize_baseline
from lendlens.plans import drills, monitoring, monitoring_sql
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql, table


def wasserstein(baseline, current):
    grid = np.unique(np.r_[baseline, current])
    cdfs = [
        np.searchsorted(np.sort(s), grid[:-1], "right") / len(s)
        for s in (baseline, current)
    ]
    return np.abs(cdfs[0] - cdfs[1]) @ np.diff(grid) / max(np.std(baseline), 0.001)


def make_current_samples(baseline, rng):
    return [
        baseline,
        np.tile(baseline, 3),
        baseline + 1000,
        baseline - 1000,
        baseline[:1],
        baseline[::2],
        np.r_[baseline, -1e7, 1e9],
        *[rng.normal(baseline.mean(), stddev, 40).round(1) for stddev in (0.1, 1, 10)],
    ]


def make_baseline_samples(rng):
    return [
        rng.normal(0, 1, 101),
        rng.integers(0, 4, 60) * 0.1,
        np.r_[rng.lognormal(12, 1, 80), 1e10],
        np.full(5, 360.1),
        np.array([2.0]),
    ]


def documents(spark, output_dir, name):
    version_dir = Path(Outputs(spark, output_dir).folder(name).version().path)
    return [
        json.loads(line)
        for p in version_dir.glob("part-*")
        for line in p.read_bytes().splitlines()
    ]


def test_compare_groups_with_shared_baselines_matches_numpy(spark, at_any_size):
    rng = np.random.default_rng(4)
    rows = []
    expected = {}
    for family, baseline in enumerate(make_baseline_samples(rng)):
        rows += [(family, -1, x) for x in baseline.tolist()]
        for batch, sample in enumerate(make_current_samples(baseline, rng)):
            rows += [(family, batch, x) for x in sample.tolist()]
            expected[family, batch] = wasserstein(baseline, sample)
    df = table(
        spark, "family int, batch int, x double", *rows, (9, 0, 1.0), (0, 99, math.nan)
    )
    distributions = Distributions.of(
        df, ColumnRoles(numeric=("x",)), ["family", "batch"]
    )
    distances = drift.compare_groups(distributions, F.col("batch") == -1).collect()
    actual = {(row.family, row.batch): row.distance for row in distances}
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_compare_tables_matches_numpy(spark, at_any_size):
    rng = np.random.default_rng(6)
    samples = rng.normal(0, 2, 90).round(1), rng.normal(1, 1, 70).round(1)
    baseline_df, current_df = (
        table(spark, "x double", *s.tolist(), None, math.inf) for s in samples
    )
    actual = drift.compare_tables(baseline_df, current_df, ["x", "absent"]).first()
    assert (actual.n_baseline, actual.n_current) == (90, 70)
    assert actual.distance == pytest.approx(wasserstein(*samples))
    assert drift.compare_tables(baseline_df, baseline_df, ["x"]).first().distance == 0.0


@pytest.mark.parametrize(
    ("baseline", "current", "expected"),
    [
        ({"0": 1894, "1": 8106}, {"0": 2225, "1": 7775}, 0.02895125474571893),
        ({"a": 3}, {"b": 5}, math.sqrt(math.log(2))),
        ({"a": 1, "b": 2}, {"a": 7, "b": 14, None: 5}, 0.0),
    ],
)
def test_jensen_shannon_distance_matches_known_values(
    spark, baseline, current, expected
):
    sides = enumerate((baseline, current))
    rows = [
        (side, code)
        for side, counts in sides
        for code, n in counts.items()
        for _ in range(n)
    ]
    df = table(spark, "side int, code string", *rows)
    roles = ColumnRoles(categorical=("code",))
    is_baseline = F.col("side") == 0
    subset_drift = drift.compare_subsets(df, roles, is_baseline, ~is_baseline).first()
    group_drift = drift.compare_groups(
        Distributions.of(df, roles, ["side"]), is_baseline
    ).first()
    assert [subset_drift.distance, group_drift.distance] == pytest.approx(
        [expected] * 2, rel=1e-12, abs=0
    )


@pytest.mark.parametrize(
    ("n_drifted", "n_columns", "expected"), [(2, 9, False), (4, 8, True)]
)
def test_flags_table_drift_when_half_of_columns_drift(
    spark, n_drifted, n_columns, expected
):
    flags_df = table(
        spark, "drifted boolean", *[i < n_drifted for i in range(n_columns)]
    )
    verdict = flags_df.agg(*drift.drift_verdict()).first()
    assert verdict == (n_columns, n_drifted, n_drifted / n_columns, expected)


@pytest.mark.parametrize("case", range(5))
def test_drift_estimates_from_summary_are_within_error_bound(spark, case):
    rng = np.random.default_rng(8)
    baseline = make_baseline_samples(rng)[case]
    samples = make_current_samples(baseline, rng)
    rows = [(batch, x) for batch, sample in enumerate(samples) for x in sample.tolist()]
    summary_df = summarize_baseline(table(spark, "x double", *baseline.tolist()), ["x"])
    drift_df = estimate_drift(
        summary_df, table(spark, "batch int, x double", *rows), ["x"], "batch"
    )
    estimates = [row.distance for row in sorted(drift_df.collect())]
    exact = [wasserstein(baseline, sample) for sample in samples]
    np.testing.assert_allclose(estimates, exact, atol=0.004, rtol=0.002)


def test_baseline_summary_size_is_bounded(spark):
    baseline_df = spark.range(300_000).select(F.exp(F.randn(1) * 2).alias("x"))
    assert summarize_baseline(baseline_df, ["x"]).count() < 4000


def test_approx_drift_is_close_to_exact_per_batch(spark, odd_dir):
    sql = f"FROM ({monitoring_sql.BATCH_DISTANCES}) WHERE measure = 'wasserstein'"
    exact = {row[:4]: row[5] for row in run_sql(odd_dir, sql)[1]}
    estimates = monitoring.approx_numeric_drift(spark, odd_dir).collect()
    assert {row[:4]: row.distance for row in estimates} == pytest.approx(
        exact, abs=0.006, rel=0.006
    )


def test_swap_drift_check_flags_only_swapped_inputs(spark, sample_dir):
    rows = drills.swap_drift_check(spark, sample_dir).collect()
    inputs = [row for row in rows if not row.column_name.startswith("predicted")]
    assert {row.column_name for row in inputs if row.drifted} == {
        "loan_amount",
        "property_value",
    }
    assert [row.distance for row in inputs if not row.drifted] == [0.0] * 5


def test_drift_report_uses_available_monitored_columns_and_raises_if_none(
    spark, tiny_dir, tmp_path
):
    scored_df = read_table(spark, tiny_dir, "scored_loans")
    outputs = Outputs(spark, tmp_path)
    outputs.publish("scored_loans", scored_df.select("batch_id", "loan_purpose"))
    distances = monitoring.drift_report(spark, tmp_path, tmp_path).collect()
    assert {row.column_name for row in distances} == {"loan_purpose"}
    reports = [
        {record["metric"]: record for record in doc["metrics"]}
        for doc in documents(spark, tmp_path, "drift_report")
    ]
    assert sorted(doc["drift"]["value"] for doc in reports) == sorted(
        r.distance for r in distances
    )
    assert all(min(doc["category_counts"]["detail"].values()) > 0 for doc in reports)

    outputs.publish("scored_loans", scored_df.select("batch_id", "state_code"))
    with pytest.raises(ValueError, match="none of these columns"):
        monitoring.drift_report(spark, tmp_path)


def test_drift_report_profiles_all_null_column_in_batch(spark, tiny_dir, tmp_path):
    monitoring.drift_report(
        spark, tiny_dir, tmp_path, monitored=["income", "state_code"]
    )
    (report,) = (
        d for d in documents(spark, tmp_path, "drift_report") if d["batch_id"] == 509
    )
    records = {
        (record["metric"], record["column_name"]): record
        for record in report["metrics"]
    }
    assert records["missing_count", "income"]["detail"] == {"share": 1.0}
    assert [name for metric, name in records if metric == "drift"] == ["state_code"]


def test_distances_are_numerically_stable_for_large_mean_and_small_variance(
    spark, at_any_size
):
    samples = 1e9 + 0.01 * np.random.default_rng(1).normal(
        [[0.0], [0.13]], size=(2, 20_000)
    )
    rows = [(side, x) for side, sample in enumerate(samples.tolist()) for x in sample]
    df = table(spark, "side int, x double", *rows)
    is_baseline = F.col("side") == 0
    group_drift_df = drift.compare_groups(
        Distributions.of(df, ColumnRoles(("x",)), ["side"]), is_baseline
    )
    subset_drift_df = drift.compare_subsets(
        df, ColumnRoles(("x",)), is_baseline, ~is_baseline
    )
    expected = pytest.approx(wasserstein(*(samples - 1e9)), rel=1e-9)
    assert (
        group_drift_df.first().distance == expected
        and subset_drift_df.first().distance == expected
    )


def test_stored_summary_is_reused_after_baseline_rows_are_deleted(
    spark, tiny_dir, tmp_path
):
    scored_df = read_table(spark, tiny_dir, "scored_loans")
    expected = monitoring.approx_numeric_drift(spark, tiny_dir, tmp_path).collect()
    non_baseline_df = scored_df.where(~monitoring.is_first_batch(scored_df))
    Outputs(spark, tmp_path).publish("scored_loans", non_baseline_df)
    assert_same_rows(
        monitoring.approx_numeric_drift(spark, tmp_path, tmp_path).collect(), expected
    )


def test_baseline_report_includes_table_counts_and_category_shares(
    spark, odd_dir, tmp_path
):
    profile_df = monitoring.baseline_report(spark, odd_dir, tmp_path)
    outcome_profile = profile_df.where("column_name = 'loan_approved'").first()
    (report,) = documents(spark, tmp_path, "baseline_report")
    records = {
        (record["metric"], record["column_name"]): record
        for record in report["metrics"]
    }
    assert records["n_rows", None]["value"] == outcome_profile.n_rows
    assert (
        records["missing_cells", None]["value"]
        == profile_df.agg(F.sum("missing_count")).first()[0]
    )
    assert {("duplicated_rows", None), ("constant_columns", None)} < set(records)
    assert records["mean", "income"]["value"] > 0
    counts = records["category_counts", "loan_approved"]["detail"]
    assert counts[outcome_profile.top_value] == outcome_profile.top_count
    assert sum(
        records["category_shares", "loan_approved"]["detail"].values()
    ) == pytest.approx(1)


def test_writes_one_document_per_batch_with_drift_and_profile(spark, odd_dir, tmp_path):
    records_df = monitoring.monitoring_metric_records(spark, odd_dir, tmp_path)
    reports = documents(spark, tmp_path, "metric_records")

    def get_metric_values(metric):
        return {
            (doc["batch_id"], record["column_name"]): record["value"]
            for doc in reports
            for record in doc["metrics"]
            if record["metric"] == metric
        }

    def query_expected_values(sql):
        return {(batch, name): value for batch, name, value in run_sql(odd_dir, sql)[1]}

    row_counts = query_expected_values(
        "SELECT batch_id, NULL, count(*) FROM scored_loans GROUP BY 1"
    )
    drift_sql = monitoring_sql.BATCH_DRIFT
    distances = query_expected_values(
        f"SELECT batch_id, column_name, distance FROM ({drift_sql})"
    )
    assert len(reports) == len(row_counts)
    assert sum(len(doc["metrics"]) for doc in reports) == records_df.count()
    assert get_metric_values("n_rows") == row_counts
    assert get_metric_values("drift") == pytest.approx(distances)


def test_high_cardinality_categories_are_split_across_documents(spark):
    codes_df = spark.range(2500).selectExpr("string(id) AS code")
    records_df = profiles.build_category_records(
        Distributions.of(codes_df, ColumnRoles.of(codes_df))
    )
    parts = profiles.nest_records(records_df).orderBy("part").collect()
    assert [len(part.metrics[0].detail) for part in parts] == [1000, 1000, 500]
