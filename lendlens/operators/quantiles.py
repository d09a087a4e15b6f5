"""Exact moments, percentiles and box plots from value counts, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import round_to_bits, sum_where
from lendlens.operators.distributions import Distributions
from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import SizedTable, with_running_aggregates
from lendlens.sources.scratch import checkpoint

QUARTILES = (25, 50, 75)

# Gives 256 grid cells per power of two.
_GRID_BITS = 9


def describe(
    distributions: Distributions, percentiles: Sequence[int] = QUARTILES
) -> DataFrame:
    """Compute exact summary statistics for each numeric distribution.

    The columns are ``n_rows``, ``n_values``, ``missing_count``, ``zero_count``, ``negative_count``,
    ``mean``, the sample ``std``, ``min_value``, ``max_value`` and one per percentile, e.g. ``p25``.
    Percentiles are interpolated linearly. Spark's ``percentile`` gives the same results, but holds
    all of a group's values in memory in a single task.
    """
    numeric = distributions.numeric()
    x = F.col("number")
    n = F.col("n")
    runs = _build_value_runs(numeric.table, numeric.keys, percentiles)
    ranked = with_running_aggregates(runs, numeric.keys, [x], ["count", "sum"])
    mean = F.try_divide("sum_total", "count_total")
    bounds = [bound for p in percentiles for bound in _percentile_bounds(p)]
    stats_df = ranked.rows.groupBy(*numeric.keys).agg(
        F.sum(n).alias("n_rows"),
        F.sum("count").alias("n_values"),
        sum_where(n, x.isNull()).alias("missing_count"),
        sum_where(n, x == 0).alias("zero_count"),
        sum_where(n, x < 0).alias("negative_count"),
        F.max(mean).alias("mean"),
        F.sum(F.col("squares") + (F.col("center") - mean) ** 2 * n).alias("_squares"),
        F.sum((F.col("center") - mean) * n).alias("_residual"),
        F.min(x).alias("min_value"),
        F.max("last").alias("max_value"),
        *bounds,
    )
    # The residual corrects for rounding error in the mean; constant columns get zero variance.
    correction = F.try_divide("_residual", "n_values")
    is_constant = F.col("min_value") == F.col("max_value")
    sum_squares = F.when(is_constant, 0.0).otherwise(
        F.col("_squares") - F.col("_residual") * correction
    )
    return stats_df.withColumns(
        {
            "mean": F.when(is_constant, F.col("min_value")).otherwise(F.col("mean")),
            "std": F.sqrt(F.try_divide(F.abs(sum_squares), F.col("n_values") - 1)),
            **{f"p{p}": _interpolate_percentile(p) for p in percentiles},
        }
    ).drop(*[name for name in stats_df.columns if name.startswith("_")])


def trim_upper_tail(distributions: Distributions, percentile: int) -> Distributions:
    """Keep each column's values up to and including the given percentile.

    The percentile is computed across all groups and added to each row as ``cutoff``.
    """
    cutoffs = describe(replace(distributions, by=()), [percentile]).select(
        "column_name", F.col(f"p{percentile}").alias("cutoff")
    )
    # Safe to broadcast: the cutoffs have one row per column.
    joined_df = distributions.rows.join(F.broadcast(checkpoint(cutoffs)), "column_name")
    return distributions.with_rows(
        joined_df.where(F.col("number") <= F.col("cutoff"))
    ).numeric()


def compute_boxplot_stats(distributions: Distributions) -> DataFrame:
    """Compute quartiles, and whiskers at the most extreme values within 1.5 IQR of the box."""
    keys, x = distributions.keys, F.col("number")
    non_null = distributions.where(x.isNotNull())
    q1, q3 = F.col("q1"), F.col("q3")
    quartiles_df = describe(non_null).selectExpr(
        *keys, "n_values", "p25 AS q1", "p50 AS median", "p75 AS q3"
    )
    max_whisker_length = 1.5 * (q3 - q1)
    return (
        join_lookup(non_null.rows, checkpoint(quartiles_df), keys)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.least(F.min(F.when(x >= q1 - max_whisker_length, x)), q1).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(x <= q3 + max_whisker_length, x)), q3).alias(
                "whisker_high"
            ),
        )
    )


def _build_value_runs(
    counts: SizedTable, keys: Sequence[str], percentiles: Sequence[int]
) -> SizedTable:
    """Group value counts into sortable runs of adjacent values, from ``number`` to ``last``.

    In a small table each value is its own run. In a large one, values are binned into grid cells,
    and only cells that contain a percentile are expanded back into individual values. Nearly all of
    the table is then aggregated map-side instead of shuffled and sorted, and the result stays exact.
    """

    def to_runs(df: DataFrame, *exprs: str) -> DataFrame:
        return df.selectExpr(*keys, "number", "n", *exprs).selectExpr(
            "*", "if(number IS NULL, 0, n) AS count", "center * n AS sum"
        )

    single_value_exprs = ("number AS last", "number AS center", "0D AS squares")
    unmerged_runs = counts.with_rows(to_runs(counts.rows, *single_value_exprs))
    if counts.is_small:
        return unmerged_runs
    binned_df = counts.rows.withColumn(
        "cell", round_to_bits(F.col("number"), _GRID_BITS)
    )
    grid = SizedTable.measure(
        binned_df.groupBy(*keys, "cell").agg(
            F.min("number").alias("number"),
            F.max("number").alias("last"),
            F.sum("n").alias("n"),
            F.expr("sum(if(number IS NULL, 0, n)) AS count"),
            F.expr("sum(n * (number - cell)) AS offsets"),
            F.expr("sum(n * (number - cell) * (number - cell)) AS squared_offsets"),
        )
    )
    if 4 * grid.max_rows > counts.max_rows:
        return unmerged_runs

    percentile_checks = [
        f"{_percentile_index(p)} + 1 - count_before BETWEEN 0 AND count"
        for p in percentiles
    ]
    should_expand = F.expr(
        f"ifnull(number < last, false) AND ({' OR '.join(['false', *percentile_checks])})"
    )
    cells = checkpoint(with_running_aggregates(grid, keys, ["cell"], ["count"]).rows)
    expanded_df = join_lookup(
        binned_df,
        cells.where(should_expand).select(*keys, "cell"),
        [*keys, "cell"],
        "inner",
    )
    merged_runs = to_runs(
        cells.where(~should_expand),
        "last",
        "cell + try_divide(offsets, n) AS center",
        "greatest(squared_offsets - try_divide(offsets * offsets, n), 0) AS squares",
    )
    return SizedTable.measure(
        merged_runs.unionByName(to_runs(expanded_df, *single_value_exprs))
    )


def _percentile_index(percentile: int) -> str:
    """Return SQL for the integer part of a percentile's 0-based position in the sorted values."""
    return f"(count_total - 1) * {percentile} div 100"


def _percentile_bounds(percentile: int) -> list[Column]:
    """Return aggregates for the sorted values on either side of a percentile's position."""
    rank = _percentile_index(percentile)
    return [
        F.expr(f"max(if(count_before <= {rank}, number, null)) AS _below{percentile}"),
        F.expr(
            f"max(if(count_before <= {rank} + 1, number, null)) AS _above{percentile}"
        ),
    ]


def _interpolate_percentile(percentile: int) -> Column:
    lower = F.col(f"_below{percentile}")
    upper = F.col(f"_above{percentile}")
    weight_percent = F.pmod((F.col("n_values") - 1) * percentile, F.lit(100))
    return lower + (upper - lower) * (weight_percent / 100)
