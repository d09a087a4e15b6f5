"""Profiles and drift of the scored batches. The batch with the smallest id is the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.loans import MONITORED_COLUMNS, OUTCOME, PROBABILITY
from lendlens.operators import profiles
from lendlens.operators.categories import compare_shares_to_baseline
from lendlens.operators.columns import ColumnRoles, get_common_columns
from lendlens.operators.distributions import Distributions
from lendlens.operators.drift import compare_groups, compare_subsets, with_dataset_drift
from lendlens.operators.drift_sketch import estimate_drift, summarize_baseline
from lendlens.plans.scoring import with_decisions
from lendlens.session import run_concurrently
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_loans, read_table

BATCH_ID = "batch_id"


def is_first_batch(df: DataFrame) -> Column:
    """Return a predicate for the baseline batch. The id is a literal to allow filter pushdown."""
    return F.col(BATCH_ID) == F.lit(df.agg(F.min(BATCH_ID)).first()[0])


def baseline_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the baseline batch.

    The JSON ``baseline_report`` adds every category's count and share, and table-level counts.
    """
    scored_df = read_table(spark, data_dir, "scored_loans")
    baseline_df = scored_df.where(is_first_batch(scored_df))
    counts = Distributions.of(
        baseline_df,
        ColumnRoles.of(scored_df, without=["score_id", BATCH_ID, "scored_at"]),
    )
    profile_df, records_df = profiles.build_full_profile(baseline_df, counts)
    Outputs(spark, output_dir).write_json(
        "baseline_report", profiles.nest_records(records_df)
    )
    return profile_df


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitored: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Compute column-level and dataset-level drift from the baseline for each later batch.

    The JSON ``drift_report`` has a document for each later batch: its distances, table counts,
    category shares, and the profile of every monitored column, including all-null columns.
    """
    scored_df, roles = _read_monitored_rows(spark, data_dir, monitored)
    distances_df, records_df, in_baseline = _compute_distances_and_records(
        scored_df, roles
    )
    documents_df = profiles.nest_records(records_df.where(~in_baseline), [BATCH_ID])
    Outputs(spark, output_dir).write_json("drift_report", documents_df)
    return distances_df.drop("n_baseline", "n_current")


def monitoring_metric_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitored: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Write each batch's drift and profile as one JSON document of nested metric records.

    Returns one row per record, with its parameters and details serialized as JSON.
    """
    records_df = checkpoint(
        _compute_distances_and_records(
            *_read_monitored_rows(spark, data_dir, monitored)
        )[1]
    )
    Outputs(spark, output_dir).write_json(
        "metric_records", profiles.nest_records(records_df, [BATCH_ID])
    )
    return records_df.withColumns(
        {name: F.to_json(name) for name in ("params", "detail")}
    )


def batch_numeric_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch summary statistics for each monitored numeric column."""
    scored_df, roles = _read_monitored_rows(spark, data_dir)
    counts = _count_by_batch(scored_df, ColumnRoles(numeric=roles.numeric))
    return profiles.profile_columns(counts).select(
        *counts.keys, "missing_count", "missing_share", *profiles.NUMERIC_STATS
    )


def batch_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's category shares with the baseline, including new and missing codes."""
    scored_df, roles = _read_monitored_rows(spark, data_dir)
    counts = _count_by_batch(scored_df, ColumnRoles(categorical=roles.categorical))
    return compare_shares_to_baseline(counts, is_first_batch(counts.rows))


def drift_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric drift per state between the baseline and all later batches combined."""
    scored_df, roles = _read_monitored_rows(spark, data_dir)
    in_baseline = is_first_batch(scored_df)
    known_state_df = scored_df.where(F.isnotnull("state_code"))
    numeric_roles = ColumnRoles(numeric=roles.numeric)
    distances_df = compare_subsets(
        known_state_df, numeric_roles, in_baseline, ~in_baseline, ["state_code"]
    )
    return distances_df.drop("measure")


def approx_numeric_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every batch's numeric drift from ``baseline_summary``, a small stored table.

    The summary is computed only if the output folder has none. It is then used in place of the
    baseline rows, which are no longer read and may expire.
    """
    scored_df, roles = _read_monitored_rows(spark, data_dir)
    summary_table = Outputs(spark, output_dir).table("baseline_summary")
    snapshot = summary_table.latest()
    if snapshot is None or snapshot.manifest.get(BATCH_ID) is None:
        baseline_id = scored_df.agg(F.min(BATCH_ID)).first()[0]
        summary_df = summarize_baseline(
            scored_df.where(F.col(BATCH_ID) == F.lit(baseline_id)), roles.numeric
        )
        snapshot = summary_table.write(summary_df, **{BATCH_ID: baseline_id})
    current_df = scored_df.where(F.col(BATCH_ID) != F.lit(snapshot.manifest[BATCH_ID]))
    return estimate_drift(
        snapshot.read(spark), current_df, roles.numeric, BATCH_ID
    ).drop("measure")


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift from the training data for every input column of each upload."""
    training_df = read_loans(spark, data_dir, "model_loans").drop(OUTCOME)
    uploads_df = read_table(spark, data_dir, "upload_rows")
    roles = ColumnRoles.of(
        training_df, get_common_columns(training_df, uploads_df, training_df.columns)
    )
    # Training rows get a null upload_id, which identifies them as the baseline.
    combined_df = uploads_df.unionByName(training_df, allowMissingColumns=True)
    distances_df = compare_groups(
        Distributions.of(combined_df, roles, ["upload_id"]), F.isnull("upload_id")
    )
    return distances_df.drop("n_baseline", "n_current")


def get_monitored_roles(
    predictions_df: DataFrame, monitored: Sequence[str] = MONITORED_COLUMNS
) -> ColumnRoles:
    """Return the roles of the monitored columns present; raise ``ValueError`` if there are none."""
    return ColumnRoles.of(
        predictions_df, get_common_columns(predictions_df, predictions_df, monitored)
    )


def _read_monitored_rows(
    spark: SparkSession, data_dir: str, monitored: Sequence[str] = MONITORED_COLUMNS
) -> tuple[DataFrame, ColumnRoles]:
    scored_df = read_table(spark, data_dir, "scored_loans")
    if PROBABILITY in scored_df.columns:
        scored_df = with_decisions(scored_df)
    return scored_df, get_monitored_roles(scored_df, monitored)


def _count_by_batch(df: DataFrame, roles: ColumnRoles) -> Distributions:
    return Distributions.of(df, roles, [BATCH_ID])


def _compute_distances_and_records(
    df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, DataFrame, Column]:
    """Return per-batch drift distances, drift and profile records, and the baseline predicate."""
    counts = _count_by_batch(df, roles)
    in_baseline = is_first_batch(counts.rows)
    distances_df, profile_records_df = run_concurrently(
        df.sparkSession,
        [
            lambda: checkpoint(
                with_dataset_drift(compare_groups(counts, in_baseline), [BATCH_ID])
            ),
            lambda: profiles.build_full_profile(df, counts).records,
        ],
    )
    records_df = profiles.build_drift_records(distances_df, [BATCH_ID]).unionByName(
        profile_records_df
    )
    return distances_df, records_df, in_baseline
