"""Running totals and ranks within groups of any size.

Exact quantiles, ROC curves, distribution distances and rankings all process a group's values in
sorted order. A plain window sends each group to a single task, which is only acceptable for groups
known to be small. These operators check group sizes first. If a group is too large, they range
partition the table, sort each partition independently and combine the results using partition
totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.operators.joins import MAX_HOT_KEYS, join_null_safe, partition_salt
from lendlens.session import get_max_rows_per_sort
from lendlens.sources.scratch import checkpoint

# Limits the size of the per-range offsets, which are broadcast to every executor.
MAX_RANGES = 20_000

_ROWS_PER_RANGE = 2_000_000
_RANGE = "_range"

# An unpartitioned window runs as a single task, which is only acceptable for report-sized tables.
_MAX_UNGROUPED_ROWS = 1000


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with an upper bound on its row count; ``stored`` means it is cheap to reread."""

    rows: DataFrame
    max_rows: int
    stored: bool = False

    @classmethod
    def measure(cls, df: DataFrame) -> SizedTable:
        """Checkpoint ``df`` and count its rows."""
        rows = checkpoint(df)
        return cls(rows, rows.count(), stored=True)

    def with_rows(self, rows: DataFrame) -> SizedTable:
        """Wrap a filtered or projected version of this table, keeping the same row bound."""
        return replace(self, rows=rows)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to sort in a single task."""
        return self.max_rows <= get_max_rows_per_sort(self.rows.sparkSession)

    def reusable(self) -> SizedTable:
        """Return the table ready for repeated reads, checkpointing it if needed."""
        return (
            self
            if self.stored
            else SizedTable(checkpoint(self.rows), self.max_rows, True)
        )


def with_running_aggregates(
    table: SizedTable,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> SizedTable:
    """Add running aggregates over the preceding rows of each group.

    Each column ``c`` in ``sums`` adds ``c_before`` (0 on the first row) and ``c_total``. Each in
    ``maxima`` adds ``c_before`` (null on the first row), which for an increasing column is its
    previous value. ``order`` is ascending and should be unique within a group; negate a numeric
    column to sort descending.
    """
    if not table.is_small or (not by and table.max_rows > _MAX_UNGROUPED_ROWS):
        table = table.reusable()
        if _has_large_group(table, by):
            return SizedTable(
                _accumulate_by_range(table, by, order, sums, maxima), table.max_rows
            )
    return SizedTable(
        _accumulate_with_windows(table.rows, by, order, sums, maxima), table.max_rows
    )


def with_row_number(
    table: SizedTable, by: Sequence[str], order: Sequence[Column | str]
) -> SizedTable:
    """Add ``place``, the 1-based row number within each group in ascending ``order``."""
    with_ones = table.with_rows(table.rows.withColumn("_row", F.lit(1)))
    running_counts = with_running_aggregates(with_ones, by, order, sums=["_row"])
    numbered_df = running_counts.rows.withColumn(
        "place", (F.col("_row_before") + 1).cast("int")
    )
    return running_counts.with_rows(
        numbered_df.drop("_row", "_row_before", "_row_total")
    )


def descending_order(name: str) -> list[Column]:
    """Return an ``order`` that sorts a numeric column descending, with nulls last."""
    return [F.isnull(name), -F.col(name)]


def with_group_aggregates(
    table: SizedTable, by: Sequence[str], aggregates: Mapping[str, Column]
) -> SizedTable:
    """Add group-level aggregates, such as the group total, to every row.

    In a large table only the small groups use a window. The few hot keys are aggregated map-side
    and their results broadcast, so their rows stay distributed across partitions.
    """
    if table.is_small:
        window = Window.partitionBy(*by)
        df = table.rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        return SizedTable(df, table.max_rows)
    df = table.reusable().rows
    if not by:
        global_aggs = {name: df.agg(agg).scalar() for name, agg in aggregates.items()}
        return SizedTable(df.withColumns(global_aggs), table.max_rows, stored=True)

    # Fewer than MAX_HOT_KEYS groups can exceed this threshold.
    hot_threshold = max(
        get_max_rows_per_sort(df.sparkSession), table.max_rows / MAX_HOT_KEYS
    )
    agg_struct = F.struct(*[agg.alias(name) for name, agg in aggregates.items()])
    hot_aggs_df = df.groupBy(*by).agg(
        F.when(F.count("*") > hot_threshold, agg_struct).alias("_hot")
    )
    is_hot, window = F.isnotnull("_hot"), Window.partitionBy(*by, "_salt")
    salted_df = join_null_safe(
        df, F.broadcast(hot_aggs_df.where(is_hot)), by, "left"
    ).withColumn("_salt", F.when(is_hot, partition_salt()))
    agg_columns = {
        name: F.when(is_hot, F.col("_hot")[name]).otherwise(agg.over(window))
        for name, agg in aggregates.items()
    }
    return SizedTable(
        salted_df.withColumns(agg_columns).drop("_hot", "_salt"), table.max_rows
    )


def _accumulate_with_windows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.coalesce(F.sum(c).over(preceding_frame), F.lit(0)).alias(f"{c}_before")
            for c in sums
        ],
        *[F.sum(c).over(full_frame).alias(f"{c}_total") for c in sums],
        *[F.max(c).over(preceding_frame).alias(f"{c}_before") for c in maxima],
    )


def _has_large_group(table: SizedTable, by: Sequence[str]) -> bool:
    if not by:
        return True
    max_group_size = (
        table.rows.groupBy(*by).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    )
    return (max_group_size or 0) > get_max_rows_per_sort(table.rows.sparkSession)


def _accumulate_by_range(
    table: SizedTable,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Accumulate within similarly sized ranges, one per task, then add offsets from prior ranges."""
    n_cores = table.rows.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(n_cores, table.max_rows // _ROWS_PER_RANGE), MAX_RANGES)
    ranged_df = table.rows.repartitionByRange(n_ranges, *by, *order)
    # Checkpoint so that every reader, including a retried task, sees the same range assignment.
    ranged_df = checkpoint(ranged_df.withColumn(_RANGE, F.spark_partition_id()))

    range_aggs_df = ranged_df.groupBy(*by, _RANGE).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima]
    )
    output_names = [f"{c}_before" for c in (*sums, *maxima)] + [
        f"{c}_total" for c in sums
    ]
    # Only a range's first and last groups can span other ranges: at most two rows per range.
    offsets_df = (
        _accumulate_with_windows(range_aggs_df, by, [_RANGE], sums, maxima)
        .withColumn("_n_pieces", F.count("*").over(Window.partitionBy(*by)))
        .where(F.col("_n_pieces") > 1)
        .select(*by, _RANGE, F.struct(*output_names).alias("_carried"))
    )

    partitioned_df = ranged_df.repartitionById(n_ranges, F.col(_RANGE))
    local_aggs_df = _accumulate_with_windows(
        partitioned_df, [_RANGE, *by], order, sums, maxima
    )
    merged_aggs = {
        f"{c}_before": F.greatest(f"{c}_before", f"_carried.{c}_before") for c in maxima
    }
    for c in sums:
        merged_aggs[f"{c}_before"] = F.col(f"{c}_before") + F.zeroifnull(
            f"_carried.{c}_before"
        )
        merged_aggs[f"{c}_total"] = F.coalesce(f"_carried.{c}_total", f"{c}_total")
    joined_df = join_null_safe(
        local_aggs_df, F.broadcast(offsets_df), [*by, _RANGE], "left"
    )
    return joined_df.withColumns(merged_aggs).drop(_RANGE, "_carried")
