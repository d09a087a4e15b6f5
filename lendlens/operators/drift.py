"""Exact drift metrics between baseline and current distributions.

Numeric columns use the Wasserstein distance, the area between the two cumulative distribution
functions (CDFs), normalized by the baseline's population standard deviation. Categorical columns
use the Jensen-Shannon distance with natural logarithms. Missing values are excluded, and a column
is compared only if it has values on both sides.

Each comparison returns its grouping columns and ``column_name``, ``n_baseline``, ``n_current``,
``measure``, ``distance`` and ``drifted``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.functions.numeric import finite
from lendlens.operators.columns import ColumnRoles, get_common_columns
from lendlens.operators.distributions import Distributions, has_value
from lendlens.operators.ordered import (
    SizedTable,
    with_running_aggregates,
    with_group_aggregates,
)

# Minimum distance for column drift, and minimum share of drifted columns for dataset drift.
DRIFT_DISTANCE_THRESHOLD = 0.1
DRIFT_SHARE_THRESHOLD = 0.5

# Lower bound on the standard deviation, for constant or near-constant baselines.
MIN_SCALE = 0.001


def compare_tables(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str] | ColumnRoles,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute drift between two tables within each ``by`` group.

    Given column names, compare those present in both tables, inferring roles from their types, and
    raise ``ValueError`` if there are none. Pass ``ColumnRoles`` to treat integers as numeric.
    """
    if not isinstance(columns, ColumnRoles):
        columns = ColumnRoles.of(
            baseline, get_common_columns(baseline, current, columns)
        )
    tagged_baseline, tagged_current = (
        df.select(*by, *map(column, columns.columns), F.lit(flag).alias("_is_baseline"))
        for df, flag in ((baseline, True), (current, False))
    )
    is_baseline = F.col("_is_baseline")
    return compare_subsets(
        tagged_baseline.union(tagged_current), columns, is_baseline, ~is_baseline, by
    )


def compare_subsets(
    df: DataFrame,
    roles: ColumnRoles,
    in_baseline: Column,
    in_current: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute drift per group between two possibly overlapping subsets, scanning ``df`` once."""
    counts = Distributions.of(
        df, roles, by, {"baseline": in_baseline, "current": in_current}
    )
    return _report(counts, _paired_wasserstein, _paired_jensen_shannon)


def compare_groups(distributions: Distributions, is_baseline: Column) -> DataFrame:
    """Compute drift for multiple groups against a shared baseline.

    The last grouping column identifies the groups, and ``is_baseline`` selects one of them.
    Any preceding grouping columns define partitions, each with its own baseline. Baseline values
    are not replicated per group, so the cost is linear in the number of value-count rows
    regardless of the number of groups.
    """
    tagged = distributions.with_rows(
        distributions.rows.withColumn("is_baseline", is_baseline)
    )
    return _report(
        tagged, _shared_baseline_wasserstein, _shared_baseline_jensen_shannon
    )


def drift_verdict() -> list[Column]:
    """Return aggregates that summarize the drifted columns and flag dataset drift."""
    share = F.avg(F.col("drifted").cast("int"))
    return [
        F.count("*").cast("int").alias("n_compared"),
        F.count_if("drifted").cast("int").alias("n_drifted"),
        share.alias("drifted_share"),
        (share >= DRIFT_SHARE_THRESHOLD).alias("dataset_drift"),
    ]


def with_dataset_drift(distances: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ``drifted_share`` and ``dataset_drift`` to its per-column results."""
    share = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy(*by))
    return distances.withColumns(
        {"drifted_share": share, "dataset_drift": share >= DRIFT_SHARE_THRESHOLD}
    )


def _report(
    counts: Distributions,
    wasserstein: Callable[[Distributions], DataFrame],
    jensen_shannon: Callable[[Distributions], DataFrame],
) -> DataFrame:
    non_null, results = counts.where(has_value()), []
    if counts.roles.numeric:
        results.append(
            wasserstein(non_null.numeric()).withColumn("measure", F.lit("wasserstein"))
        )
    if counts.roles.categorical:
        distances = jensen_shannon(non_null.categorical())
        results.append(distances.withColumn("measure", F.lit("jensen_shannon")))
    return (
        reduce(DataFrame.unionByName, results)
        .select(*counts.keys, "n_baseline", "n_current", "measure", "distance")
        .withColumn("drifted", F.col("distance") >= DRIFT_DISTANCE_THRESHOLD)
    )


def _center_on_baseline(
    table: SizedTable, partition_keys: Sequence[str], in_baseline: Column
) -> SizedTable:
    """Center values on the baseline to avoid precision loss in running sums of large numbers."""
    center = {"center": F.avg(F.when(in_baseline, F.col("number")))}
    df = with_group_aggregates(table, partition_keys, center).rows
    centered_df = df.withColumn(
        "number", F.col("number") - F.zeroifnull(finite(F.col("center")))
    )
    return SizedTable(centered_df.drop("center"), table.max_rows)


def _normalize_distance(area: Column, variance: Column) -> Column:
    return (area / F.greatest(F.sqrt(variance), F.lit(MIN_SCALE))).alias("distance")


def _jensen_shannon_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a category with shares ``p`` and ``q``."""
    terms = [F.when(s > 0, s * F.log(2 * s / (p + q))).otherwise(0.0) for s in (p, q)]
    return (terms[0] + terms[1]) / 2


def _divergence_to_distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0))).alias("distance")


def _paired_wasserstein(counts: Distributions) -> DataFrame:
    table = _center_on_baseline(counts.table, counts.keys, F.col("baseline") > 0)
    weighted = table.with_rows(
        table.rows.withColumn("sum", F.expr("number * baseline"))
    )
    cumulative = with_running_aggregates(
        weighted,
        counts.keys,
        ["number"],
        ["baseline", "current", "sum"],
        maxima=["number"],
    )
    cdf_diff = F.expr(
        "abs(baseline_before / baseline_total - current_before / current_total)"
    )
    area = F.zeroifnull(F.sum(cdf_diff * F.expr("number - number_before")))
    deviation = F.expr("number - sum_total / baseline_total")
    variance = F.sum(F.expr("baseline / baseline_total") * deviation**2)
    return _aggregate_pair_distances(
        cumulative.rows, counts.keys, _normalize_distance(area, variance)
    )


def _paired_jensen_shannon(counts: Distributions) -> DataFrame:
    totals = {"baseline_total": F.sum("baseline"), "current_total": F.sum("current")}
    table = with_group_aggregates(counts.table, counts.keys, totals)
    term = _jensen_shannon_term(
        F.expr("baseline / baseline_total"), F.expr("current / current_total")
    )
    return _aggregate_pair_distances(
        table.rows, counts.keys, _divergence_to_distance(F.sum(term))
    )


def _aggregate_pair_distances(
    df: DataFrame, keys: Sequence[str], distance: Column
) -> DataFrame:
    return (
        df.where("baseline_total > 0 AND current_total > 0")
        .groupBy(*keys)
        .agg(
            F.sum("baseline").alias("n_baseline"),
            F.sum("current").alias("n_current"),
            distance,
        )
    )


def _shared_baseline_jensen_shannon(counts: Distributions) -> DataFrame:
    """Compute each group's Jensen-Shannon distance from the shared baseline.

    Only categories present in the group are evaluated individually. Each absent category
    contributes ln(2)/2 times its baseline share to the divergence.
    """
    partition_keys = [*counts.by[:-1], "column_name"]
    baseline_count = F.expr("sum(if(is_baseline, n, 0))")
    table = with_group_aggregates(
        counts.table, partition_keys, {"n_baseline": baseline_count}
    )
    table = with_group_aggregates(table, counts.keys, {"n_current": F.sum("n")})
    table = with_group_aggregates(
        table, [*partition_keys, "category"], {"matched": baseline_count}
    )
    present_term = F.sum(
        _jensen_shannon_term(F.expr("matched / n_baseline"), F.expr("n / n_current"))
    )
    absent_term = F.expr("(n_baseline - sum(matched)) / n_baseline") * (math.log(2) / 2)
    return (
        table.rows.where("NOT is_baseline AND n_baseline > 0")
        .groupBy(*counts.keys, "n_baseline", "n_current")
        .agg(_divergence_to_distance(present_term + absent_term))
    )


def _shared_baseline_wasserstein(counts: Distributions) -> DataFrame:
    """Compute each group's Wasserstein distance using the integral of the baseline CDF.

    A group's CDF is constant between consecutive values. The baseline CDF crosses that level at
    most once, so the area between them follows from its integral at three points: the interval
    start, the crossing and the interval end. These are computed in three sorted passes.
    """
    partition_keys = [*counts.by[:-1], "column_name"]
    group_col = counts.by[-1]
    table = _center_on_baseline(counts.table, partition_keys, F.col("is_baseline"))
    intervals = _with_interval_starts(
        _with_baseline_cdf(table, partition_keys, group_col), counts.keys
    )
    current_df = _with_cdf_crossings(intervals, partition_keys, group_col).where(
        "NOT is_baseline"
    )

    area_below = F.expr(
        "level * (crossing - start) - (crossing_integral - start_integral)"
    )
    area_above = F.expr("integral - crossing_integral - level * (number - crossing)")
    tail_area = F.expr("if(n_before + n = n_total, baseline_beyond, 0)")
    # These caps only guard against rounding error, keeping identical distributions at exactly zero.
    area_below = F.least(
        area_below, F.expr("(level - start_share) * (crossing - start)")
    )
    area_above = F.least(area_above, F.expr("(share - level) * (number - crossing)"))
    area = sum(
        F.greatest(part, F.lit(0.0)) for part in (area_below, area_above, tail_area)
    )
    return current_df.groupBy(*counts.keys).agg(
        F.max("baseline_total").alias("n_baseline"),
        F.sum("n").alias("n_current"),
        _normalize_distance(F.sum(area), F.expr("max(squares_total / baseline_total)")),
    )


def _with_baseline_cdf(
    table: SizedTable, partition_keys: Sequence[str], group_col: str
) -> SizedTable:
    """Add the baseline CDF (``share``) and its ``integral`` at each value across all groups."""
    weighted = table.rows.selectExpr(
        "*",
        "if(is_baseline, n, 0) AS baseline",
        "if(is_baseline, number * n, 0) AS mass",
    )
    order = ["number", ~F.col("is_baseline"), group_col]
    cumulative = with_running_aggregates(
        table.with_rows(weighted), partition_keys, order, ["baseline", "mass"]
    )
    return cumulative.with_rows(
        cumulative.rows.where("baseline_total > 0").selectExpr(
            *table.rows.columns,
            "baseline_total",
            "baseline_before / baseline_total AS share",
            "(number * baseline_before - mass_before) / baseline_total AS integral",
            """if(
                baseline_before = baseline_total,
                0,
                mass_total - mass_before - number * (baseline_total - baseline_before)
            ) / baseline_total AS baseline_beyond""",
        )
    )


def _with_interval_starts(table: SizedTable, keys: Sequence[str]) -> SizedTable:
    """Add the previous value in each group (``start``) and the group's CDF there (``level``)."""
    weighted = table.with_rows(table.rows.withColumn("sum", F.expr("number * n")))
    cumulative = with_running_aggregates(
        weighted, keys, ["number"], ["n", "sum"], ["number", "share", "integral"]
    )
    return cumulative.with_rows(
        cumulative.rows.selectExpr(
            *table.rows.columns,
            "n_before",
            "n_total",
            "n_before / n_total AS level",
            "number_before AS start",
            "share_before AS start_share",
            "integral_before AS start_integral",
            "if(is_baseline, n * pow(number - sum_total / n_total, 2), 0) AS squares",
        )
    )


def _with_cdf_crossings(
    table: SizedTable, partition_keys: Sequence[str], group_col: str
) -> DataFrame:
    """Add ``crossing``, where the baseline CDF first exceeds ``level``, clamped to the interval."""
    steps = table.rows.selectExpr(
        "*",
        "if(is_baseline, number, null) AS step",
        "if(is_baseline, integral, null) AS rise",
    )
    order = ["level", ~F.col("is_baseline"), group_col]
    cumulative = with_running_aggregates(
        table.with_rows(steps), partition_keys, order, ["squares"], ["step", "rise"]
    )
    return cumulative.rows.selectExpr(
        "*",
        "least(greatest(step_before, start), number) AS crossing",
        "least(greatest(rise_before, start_integral), integral) AS crossing_integral",
    )
