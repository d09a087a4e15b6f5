"""Single-pass approximate statistics with fixed memory per column.

Sketches are merged in two stages. A plain aggregate would send the sketches of every scan task,
hundreds of thousands of them on a large table, to a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import quote_identifier
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import chunk_columns, resolve_column_names
from lendlens.operators.joins import partition_salt

# A column with at most this many distinct values is probably categorical.
LOW_CARDINALITY_THRESHOLD = 20

# Typical error at these sizes: 0.02% rank error for quantiles, under 1% for distinct counts.
_QUANTILE_SKETCH_SIZE = 16_384
_DISTINCT_SKETCH_BITS = 14


def estimate_percentiles(
    df: DataFrame, names: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``n_values`` and a KLL ``estimate`` per numeric column and ``percentile``."""
    sketches = _sketch_columns(
        df,
        ColumnRoles(numeric=tuple(names)),
        value="if(abs({0}) < double('inf'), double({0}), null)",
        sketch=f"kll_sketch_agg_double({{}}, {_QUANTILE_SKETCH_SIZE})",
        merge="kll_merge_agg_double({})",
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    return (
        sketches.withColumn("found", F.when(F.col("n_values") > 0, quantiles))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "percentile"))
        .select(
            "column_name",
            "percentile",
            "n_values",
            F.get("found", "at").alias("estimate"),
        )
    )


def estimate_cardinality(
    df: DataFrame, names: Sequence[str], blanks: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``n_values`` and a HyperLogLog ``distinct_estimate`` per column."""
    sketches = _sketch_columns(
        df.withColumn("_blanks", F.lit(list(blanks)).cast("array<string>")),
        ColumnRoles(categorical=tuple(names)),
        # Hash values first because the sketch is slow on strings.
        value="if(NOT array_contains(_blanks, string({0})), xxhash64({0}), null)",
        sketch=f"hll_sketch_agg({{}}, {_DISTINCT_SKETCH_BITS})",
        merge="hll_union_agg({})",
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "n_values")
    return sketches.select(
        "column_name", "n_values", estimate.alias("distinct_estimate")
    )


def _sketch_columns(
    df: DataFrame, roles: ColumnRoles, value: str, sketch: str, merge: str
) -> DataFrame:
    """Build rows of ``column_name``, ``n_values`` and ``sketch`` from three SQL templates."""

    def sketch_chunk(names: Sequence[str]) -> DataFrame:
        columns_by_index = {
            roles.columns.index(name): quote_identifier(name) for name in names
        }
        value_exprs = [
            f"{value.format(name)} AS v{i}" for i, name in columns_by_index.items()
        ]
        partial_aggs = [
            F.expr(f"(count(v{i}) AS n, {sketch.format(f'v{i}')} AS sketch) AS p{i}")
            for i in columns_by_index
        ]
        merge_sql = ", ".join(
            f"({i} AS position, zeroifnull(sum(p{i}.n)) AS n_values,"
            f" {merge.format(f'p{i}.sketch')} AS sketch)"
            for i in columns_by_index
        )
        partial_sketches = (
            df.selectExpr(*value_exprs).groupBy(partition_salt()).agg(*partial_aggs)
        )
        return partial_sketches.selectExpr(f"array({merge_sql}) AS records")

    chunk_dfs = map(sketch_chunk, chunk_columns(roles))
    return resolve_column_names(
        reduce(DataFrame.union, chunk_dfs).select(F.inline("records")), roles
    )
