"""Frequency tables, outcome rates and readable labels for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import percent, sum_where
from lendlens.functions.scores import is_binary_label
from lendlens.operators.distributions import Distributions, has_value
from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import (
    SizedTable,
    with_group_aggregates,
    with_row_number,
)
from lendlens.sources.scratch import checkpoint


def compute_frequencies(distributions: Distributions) -> SizedTable:
    """Compute each category's count ``n``, ``percent`` of ``n_rows`` and rank (``place``).

    Nulls form their own category. Ties are ordered by code point, with nulls last.
    """
    counts = distributions.categorical()
    with_totals = with_group_aggregates(
        counts.table, counts.keys, {"n_rows": F.sum("n")}
    )
    ranked = with_row_number(
        with_totals, counts.keys, [-F.col("n"), F.isnull("category"), "category"]
    )
    return ranked.with_rows(
        ranked.rows.withColumn("percent", percent(F.col("n"), F.col("n_rows")))
    )


def compute_outcome_rates(distributions: Distributions, label_col: str) -> DataFrame:
    """Compute each category's count ``n``, positive rate (``percent``) and rate rank (``place``).

    The counts must be grouped by ``label_col``. Rows without a category or a binary label are
    excluded.
    """
    counts = distributions.categorical().where(
        has_value() & is_binary_label(F.col(label_col))
    )
    rates_df = counts.rows.groupBy("column_name", "category").agg(
        F.sum("n").alias("n"),
        percent(sum_where(F.col("n"), F.col(label_col) == 1), F.sum("n")).alias(
            "percent"
        ),
    )
    table = SizedTable(rates_df, counts.table.max_rows)
    return with_row_number(table, ["column_name"], [-F.col("percent"), "category"]).rows


def get_top_values(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate value counts into each column's row, null and distinct counts, and its mode.

    Ties for the mode go to the category that sorts first by code point.
    """
    n = F.col("n")
    top = F.min(F.when(has_value(), F.struct((-n).alias("fewest"), "category")))
    return counts_df.groupBy(*group_cols, "column_name").agg(
        F.sum(n).alias("n_rows"),
        sum_where(n, ~has_value()).alias("missing_count"),
        F.count_if(has_value()).alias("distinct_count"),
        top["category"].alias("top_value"),
        (-top["fewest"]).alias("top_count"),
    )


def with_code_descriptions(
    counts_df: DataFrame, labels_df: DataFrame, skip: Sequence[str] = ()
) -> DataFrame:
    """Add each category's ``meaning`` from a lookup table keyed by ``column_name`` and ``code``.

    It is null for unmatched codes and for all columns in ``skip``. Joining aggregated counts
    rather than loan records avoids join skew from frequent codes.
    """
    lookup_df = labels_df.where(~F.col("column_name").isin(list(skip))).select(
        "column_name", F.col("code").alias("category"), "meaning"
    )
    return counts_df.join(lookup_df, ["column_name", "category"], "left")


def with_labels(counts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add each category's ``label``: "code: meaning", or just the code if it has no description."""
    label = F.coalesce(F.concat("category", F.lit(": "), "meaning"), "category")
    return with_code_descriptions(counts_df, labels_df).withColumn("label", label)


def unseen(distributions: Distributions, known_counts_df: DataFrame) -> DataFrame:
    """Return the categories not in ``known_counts_df``, with their ``n_rows`` and row ``share``."""
    counts = distributions.categorical()
    with_totals_df = with_group_aggregates(
        counts.table, counts.keys, {"total": F.sum("n")}
    ).rows
    return (
        with_totals_df.where(has_value())
        .join(known_counts_df, ["column_name", "category"], "left_anti")
        .selectExpr(*counts.keys, "category", "n AS n_rows", "n / total AS share")
    )


def compare_shares_to_baseline(
    distributions: Distributions, is_baseline: Column
) -> DataFrame:
    """Compare each group's category shares with those of a single baseline group.

    A baseline category missing from a group gets a row with ``n_rows`` 0, and a new category has
    a ``baseline_share`` of 0. A share is null if its column has no non-null values.
    """
    counts = distributions.categorical()
    n = F.col("n")
    totals_df = checkpoint(
        counts.rows.groupBy(*counts.keys).agg(
            sum_where(n, has_value()).alias("n_values")
        )
    )
    observed_df = counts.rows.where(has_value()).select(*counts.keys, "category", n)
    baseline_df = observed_df.where(is_baseline).select(
        "column_name", "category", n.alias("n_baseline")
    )
    baseline_totals_df = totals_df.where(is_baseline).selectExpr(
        "column_name", "n_values AS baseline"
    )
    # The fan-out is intentional: the output needs a row for each baseline category in each group.
    expected_df = join_lookup(
        baseline_df, totals_df.select(*counts.keys), ["column_name"], "inner"
    )
    merged_df = (
        observed_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*counts.keys, "category")
        .agg(
            F.zeroifnull(F.sum(n)).alias("n_rows"),
            F.sum("n_baseline").alias("n_baseline"),
        )
    )
    return (
        join_lookup(merged_df, totals_df, counts.keys)
        # Safe to broadcast: one row per column.
        .join(F.broadcast(baseline_totals_df), "column_name", "left").select(
            *counts.keys,
            "category",
            "n_rows",
            F.try_divide("n_rows", "n_values").alias("share"),
            F.try_divide(F.zeroifnull("n_baseline"), "baseline").alias(
                "baseline_share"
            ),
        )
    )
