"""Monitoring drills: deliberately swap two columns to test drift detection and measure impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.scores import is_correct
from lendlens.loans import DECISION, OUTCOME, PROBABILITY
from lendlens.operators.columns import (
    describe_swap,
    pick_swap_pair,
    require_columns,
    swap_columns,
)
from lendlens.operators.drift import compare_tables
from lendlens.plans.scoring import ServedModel
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table


def get_swap_pair(df: DataFrame) -> tuple[str, str]:
    """Select two columns to swap, excluding IDs and the outcome. Requires the outcome column."""
    id_cols = [name for name in df.columns if name.endswith("_id")]
    return pick_swap_pair(
        require_columns(df, [OUTCOME]), loans.SWAP_PAIRS, [*id_cols, OUTCOME]
    )


def make_changed_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``changed_rows``, a copy of the uploaded rows with two columns swapped.

    The summary reports the swapped columns, with their means and first values before and after.
    """
    outputs = Outputs(spark, output_dir)
    df = read_table(spark, data_dir, "upload_rows")
    pair = get_swap_pair(df)
    swapped = outputs.publish("changed_rows", swap_columns(df, *pair))
    stats = [row.asDict() for row in describe_swap(df, pair, "row_id").collect()]
    outputs.write_summary("change_summary", {"pair": pair, "columns": stats})
    return swapped


def swap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the means and first values of both swapped columns for each upload."""
    df = read_table(spark, data_dir, "upload_rows")
    return describe_swap(df, get_swap_pair(df), "row_id", ["upload_id"])


def swap_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploads before and after the swap, and check the monitored columns for drift."""
    df = read_table(spark, data_dir, "upload_rows")
    model = ServedModel.load(spark, data_dir, df)
    swapped = swap_columns(df, *get_swap_pair(df))
    distances = compare_tables(model(df), model(swapped), loans.MONITORED_COLUMNS)
    return distances.select("column_name", "measure", "distance", "drifted")


def swap_decision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the swap changes each upload's probabilities, decisions and accuracy."""
    df = read_table(spark, data_dir, "upload_rows")
    model = ServedModel.load(spark, data_dir, df)
    # Keep both scores on the same row to avoid joining the original and swapped versions.
    scored = model(df).withColumnsRenamed(
        {PROBABILITY: "_probability", DECISION: "_decision"}
    )
    rescored = model(swap_columns(scored, *get_swap_pair(df)))
    before = F.col("_decision")
    after = F.col(DECISION)
    outcome = F.col(OUTCOME)
    return rescored.groupBy("upload_id").agg(
        F.count("*").alias("n_rows"),
        F.avg("_probability").alias("mean_probability_before"),
        F.avg(PROBABILITY).alias("mean_probability_after"),
        F.count_if(before > after).alias("n_newly_denied"),
        F.count_if(before < after).alias("n_newly_approved"),
        F.avg(is_correct(outcome, before)).alias("accuracy_before"),
        F.avg(is_correct(outcome, after)).alias("accuracy_after"),
    )
