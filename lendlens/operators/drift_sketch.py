"""Approximate numeric drift from a compact histogram of the baseline instead of its rows.

Values are quantized into bins that are 0.002 standard deviations wide at the baseline mean and
widen in proportion to the distance from it. This changes a Wasserstein distance d by less than
0.004 + 0.002 d, even with outliers. A baseline of n rows lies within sqrt(n) standard deviations
of its mean, so even a trillion rows occupy fewer than 15,000 bins per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import (
    Distributions,
    unpivot_columns,
    resolve_column_names,
)
from lendlens.operators.drift import MIN_SCALE, compare_groups
from lendlens.operators.summaries import aggregate_per_column
from lendlens.sources.scratch import checkpoint

_BIN_WIDTH = 0.002


def summarize_baseline(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a histogram per column: ``center``, ``scale`` and a count ``n`` at each ``number``."""
    roles = ColumnRoles(numeric=tuple(columns))
    aggregates = {
        "center": F.avg,
        "scale": lambda x: F.greatest(F.stddev_pop(x), F.lit(MIN_SCALE)),
    }
    bin_params = aggregate_per_column(baseline, roles, aggregates).drop("n_rows")
    return _count_by_bin(baseline, roles, bin_params, [])


def estimate_drift(
    summary: DataFrame, current: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compare each group in ``current`` with a baseline summary using ``compare_groups``."""
    roles = ColumnRoles(numeric=tuple(columns))
    bin_params = summary.select("column_name", "center", "scale").distinct()
    current_counts = _count_by_bin(current, roles, bin_params, [group_col]).withColumn(
        "stored", F.lit(False)
    )
    counts = (
        current_counts.unionByName(
            summary.withColumn("stored", F.lit(True)), allowMissingColumns=True
        )
        .drop("center", "scale")
        .withColumn("category", F.lit(None).cast("string"))
    )
    distributions = Distributions.from_counts(checkpoint(counts), roles, [group_col])
    return compare_groups(distributions, F.col("stored"))


def _count_by_bin(
    df: DataFrame, roles: ColumnRoles, bin_params: DataFrame, by: Sequence[str]
) -> DataFrame:
    center, scale = F.col("center"), F.col("scale")
    z_score = (F.col("number") - center) / scale
    bin_index = F.signum(z_score) * F.rint(F.log1p(F.abs(z_score)) / _BIN_WIDTH)
    bin_value = center + scale * F.signum("cell") * F.expm1(F.abs("cell") * _BIN_WIDTH)
    values = resolve_column_names(
        unpivot_columns(df, roles, by).where(F.isnotnull("number")), roles
    )
    return (
        # Safe to broadcast: the bin parameters have only one row per column.
        values.join(F.broadcast(bin_params), "column_name")
        .groupBy(*by, "column_name", center, scale, bin_index.alias("cell"))
        .agg(F.count("*").alias("n"))
        .withColumn("number", bin_value)
        .drop("cell")
    )
