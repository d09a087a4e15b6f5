"""Table-based one-hot encoding for non-Spark models: one index per numeric column or category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import is_non_constant
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import (
    unpivot_columns,
    has_value,
    resolve_column_names,
    with_null_row,
)
from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import SizedTable, with_row_number


def feature_statistics(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute ``n_values`` for each category and numeric column in a single pass.

    Numeric columns also get a ``mean`` and ``std``, and their ``category`` is an empty string.
    """
    stats_df = (
        unpivot_columns(with_null_row(df), roles)
        .groupBy("position", "category")
        .agg(
            F.count_if(has_value()).alias("n_values"),
            F.avg("number").alias("mean"),
            (
                F.stddev_samp("number") * is_non_constant(F.col("number")).cast("int")
            ).alias("std"),
        )
    )
    named_stats_df = resolve_column_names(stats_df, roles).where(
        roles.is_numeric() | F.isnotnull("category")
    )
    return named_stats_df.fillna("", ["category"])


def assign_feature_indices(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Add a zero-based ``slot`` to ``feature_statistics``, ordered by column name and category."""
    statistics = SizedTable.measure(feature_statistics(df, roles))
    return with_row_number(statistics, [], ["column_name", "category"]).rows.selectExpr(
        "column_name", "category", "place - 1 AS slot", "n_values", "mean", "std"
    )


def encode_features(
    df: DataFrame, key: str, roles: ColumnRoles, feature_index_df: DataFrame
) -> DataFrame:
    """Encode rows as a sparse matrix of (``key``, ``slot``, ``value``) using stored indices.

    Numeric columns are standardised and categories are one-hot encoded. Missing values and unseen
    categories produce no row.
    """
    non_null_df = resolve_column_names(
        unpivot_columns(df, roles, [key]).where(has_value()), roles
    )
    matched_df = join_lookup(
        non_null_df.fillna("", ["category"]),
        feature_index_df,
        ["column_name", "category"],
        "inner",
    )
    standardised = F.zeroifnull(F.try_divide(F.col("number") - F.col("mean"), "std"))
    value = F.when(F.isnull("number"), 1.0).otherwise(standardised)
    return matched_df.select(key, "slot", value.alias("value"))
