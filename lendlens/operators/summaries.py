"""Histograms, correlations, and counts of missing and zero values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.functions.numeric import finite, percent, is_non_constant
from lendlens.operators.columns import ColumnRoles, map_columns
from lendlens.operators.distributions import chunk_columns, with_null_row
from lendlens.operators.ordered import SizedTable, descending_order, with_row_number
from lendlens.sources.scratch import checkpoint


def compute_histogram(
    counts: DataFrame, n_bins: int, **extra_aggs: Column
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Values on an inner edge fall in the upper bin, and the maximum falls in the last bin. A constant
    column gets a range of width 1. ``extra_aggs`` are per-column aggregates added to each bin row.
    ``counts`` has ``column_name``, ``number`` and ``n``, and may contain duplicate numbers. It is
    scanned twice, and only the aggregated ranges and bins are shuffled.
    """
    x = F.col("number")
    low = F.col("low")
    high = F.col("high")
    values = counts.where(x.isNotNull())
    margin = F.when(F.min(x) == F.max(x), 0.5).otherwise(0.0)
    aggs = {"low": F.min(x) - margin, "high": F.max(x) + margin, **extra_aggs}
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    ranges = checkpoint(values.groupBy("column_name").agg(*agg_exprs))
    bin_index = F.floor(F.try_divide(n_bins * (x - low), high - low))
    # Safe to broadcast: ranges has one row per column, and bin_counts at most n_bins per column.
    bin_counts = (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            F.least(bin_index, F.lit(n_bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.sum("n").alias("n_values"))
    )
    bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    return bins.join(F.broadcast(bin_counts), ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (low + F.col("bin") * (high - low) / n_bins).alias("bin_start"),
        (low + (F.col("bin") + 1) * (high - low) / n_bins).alias("bin_end"),
        F.zeroifnull("n_values").alias("n_values"),
        *extra_aggs,
    )


def aggregate_per_column(
    df: DataFrame, roles: ColumnRoles, aggs: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply the same aggregations to every column in one pass, without shuffling input rows.

    Returns one row per column, with ``column_name`` and ``n_rows``. NaN and infinite values are
    treated as null.
    """

    def build_stats_struct(name: str) -> Column:
        values = [agg(column(name)).alias(label) for label, agg in aggs.items()]
        return F.struct(F.lit(name).alias("column_name"), *values)

    finite_df = map_columns(df, roles.numeric, finite)
    chunk_stats = [
        finite_df.agg(
            F.array(*map(build_stats_struct, names)).alias("records"),
            F.count("*").alias("n_rows"),
        )
        for names in chunk_columns(roles)
    ]
    return reduce(DataFrame.union, chunk_stats).select(F.inline("records"), "n_rows")


def rank_columns(report: DataFrame, roles: ColumnRoles, metric: str) -> DataFrame:
    """Add a ``place`` rank to a per-column report, ordered by ``metric`` descending, then name."""
    table = SizedTable(report, len(roles.columns))
    return with_row_number(table, [], [*descending_order(metric), "column_name"]).rows


def missing_values(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the columns that have missing values, ranked by missing count."""
    counts = aggregate_per_column(
        df, roles, {"missing_count": lambda x: F.count_if(x.isNull())}
    )
    return missing_report(counts, roles)


def missing_report(counts: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Build the ``missing_values`` report from per-column ``missing_count`` and ``n_rows``."""
    missing = F.col("missing_count")
    report = counts.where(missing > 0).select(
        "column_name",
        missing,
        percent(missing, F.col("n_rows")).alias("missing_percent"),
    )
    return rank_columns(report, roles, "missing_count")


def count_zeros(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count zeros in each numeric column, with percentages of all rows and of non-null values."""
    roles = ColumnRoles(numeric=tuple(names))
    aggs = {"n_values": F.count, "zero_count": lambda x: F.count_if(x == 0)}
    return zero_report(aggregate_per_column(df, roles, aggs), roles)


def zero_report(counts: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Build the ``count_zeros`` report from ``zero_count``, ``n_values`` and ``n_rows``."""
    zeros = F.col("zero_count")
    report = counts.select(
        "column_name",
        zeros,
        percent(zeros, F.col("n_rows")).alias("percent_of_rows"),
        percent(zeros, F.col("n_values")).alias("percent_of_values"),
    )
    return rank_columns(report, roles, "zero_count")


def compute_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows."""
    numeric_df = df.select(
        *[
            finite(column(name).cast("double")).alias(f"x{i}")
            for i, name in enumerate(names)
        ]
    )
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    pair_structs = ", ".join(
        f"({i} AS i, {j} AS j, x{i} AS a, x{j} AS b)" for i, j in pairs
    )
    # Spark's corr raises an error on a constant column when ANSI mode is on.
    std_product = F.when(
        is_non_constant(F.col("a")) & is_non_constant(F.col("b")),
        F.stddev_pop("a") * F.stddev_pop("b"),
    )
    corr = F.try_divide(F.covar_pop("a", "b"), std_product)
    is_perfect = (F.col("i") == F.col("j")) | (F.abs(corr) > 1)
    upper_triangle = (
        with_null_row(numeric_df)
        .selectExpr(f"inline(array({pair_structs}))")
        .selectExpr(
            "i", "j", "if(b IS NULL, null, a) AS a", "if(a IS NULL, null, b) AS b"
        )
        .groupBy("i", "j")
        .agg(
            F.count("a").alias("n_pairs"),
            F.when(is_perfect, F.signum(corr)).otherwise(corr).alias("correlation"),
        )
    )
    name_array = F.lit(list(names))
    return upper_triangle.withColumn(
        "at", F.explode(F.array_distinct(F.array("i", "j")))
    ).select(
        name_array[F.col("at")].alias("column_a"),
        name_array[F.col("i") + F.col("j") - F.col("at")].alias("column_b"),
        "n_pairs",
        "correlation",
    )
