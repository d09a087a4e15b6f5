"""Compare the training runs recorded in the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.text import parse_decimal
from lendlens.operators.ordered import SizedTable, with_group_aggregates
from lendlens.sources.run_log import RUN_LOG
from lendlens.sources.tables import read_table


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's dataset, best model and test metrics.

    Flags the best run per dataset and the run with the latest model. Each field takes its most
    recently logged value, ignoring non-numeric entries for metrics.
    """
    runs = SizedTable.measure(
        read_table(spark, data_dir, RUN_LOG)
        .groupBy("run_id")
        .agg(
            _get_latest_entry("param", "dataset_path")["value"].alias("dataset_path"),
            _get_latest_entry("param", "leader_model_id")["value"].alias(
                "leader_model_id"
            ),
            _get_latest_entry("artifact", "model_path").alias("model"),
            _get_latest_entry("metric", "test_auc")["value"].alias("test_auc"),
            _get_latest_entry("metric", "test_logloss")["value"].alias("test_logloss"),
        )
    )
    is_eligible = F.isnotnull("dataset_path") & F.isnotnull("test_auc")
    best_run = F.min_by(
        "run_id", F.when(is_eligible, F.struct(-F.col("test_auc"), "run_id"))
    )
    latest_run_df = runs.rows.where(F.isnotnull("model.value")).agg(
        F.max_by("run_id", "model")
    )
    return with_group_aggregates(
        runs, ["dataset_path"], {"best_run": best_run}
    ).rows.select(
        "run_id",
        "dataset_path",
        "leader_model_id",
        F.col("model.value").alias("model_path"),
        "test_auc",
        "test_logloss",
        F.col("run_id").eqNullSafe(F.col("best_run")).alias("best_for_dataset"),
        F.col("run_id").eqNullSafe(latest_run_df.scalar()).alias("newest_model"),
    )


def _get_latest_entry(kind: str, name: str) -> Column:
    """Aggregate to the timestamp, ID and ``value`` of the latest entry with this kind and name."""
    value = F.col("entry_value")
    is_match = (F.col("kind") == kind) & (F.col("entry_name") == name)
    if kind == "metric":
        value = parse_decimal(value)
        is_match &= value.isNotNull()
    return F.max(
        F.when(is_match, F.struct("logged_at", "entry_id", value.alias("value")))
    )
