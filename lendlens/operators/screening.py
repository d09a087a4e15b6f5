"""Filter rows with an ordered list of validation rules and report what each rule rejected."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column


class ValidationRule(NamedTuple):
    """A rule that rejects rows where ``broken`` is true. If ``broken`` is null, the row passes.

    ``passes`` is the inverse predicate, set for rules that can be pushed down as simple comparisons
    on source columns.
    """

    description: str
    broken: Column
    passes: Column | None = None


def forbid_values(name: str, values: Sequence[object]) -> ValidationRule:
    """Build a rule that rejects any of the given values; nulls pass."""
    return ValidationRule(
        f"{name} is {' or '.join(map(str, values))}", column(name).isin(*values)
    )


def forbid_missing(names: Sequence[str]) -> ValidationRule:
    """Build a rule that rejects rows with a null in any of the given columns."""
    any_null = reduce(or_, [column(name).isNull() for name in names])
    return ValidationRule(f"{' or '.join(names)} is missing", any_null)


def require_non_negative(name: str) -> ValidationRule:
    """Build a rule that rejects negative, null, NaN and infinite values."""
    # Parquet, unlike Spark, orders -0.0 below 0.0.
    is_valid = (column(name) >= -0.0) & (column(name) < math.inf)
    return ValidationRule(
        f"{name} is missing or negative", ~is_valid.eqNullSafe(True), is_valid
    )


def forbid_zero(name: str) -> ValidationRule:
    """Build a rule that rejects zero values; nulls pass."""
    return forbid_values(name, [0])._replace(
        passes=(column(name) != 0) | column(name).isNull()
    )


def apply_pushdown_filters(
    source_df: DataFrame, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Apply the rules that support predicate pushdown to the scan."""
    return reduce(
        DataFrame.where, [r.passes for r in rules if r.passes is not None], source_df
    )


def first_failed_step(rules: Sequence[ValidationRule]) -> Column:
    """Return the 1-based index of the first rule a row fails, or null if it passes them all."""
    return F.coalesce(*_failed_step_numbers(rules))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns without evaluating them twice.

    Spark pushes a regular filter below the projections it depends on by inlining their expressions,
    once per reference. For cleaned strings this repeats all the cleaning and prunes nothing at the
    scan, so rows are dropped with a generator instead, which the optimizer does not move.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def filter_valid_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return filter_without_pushdown(df, first_failed_step(rules).isNull())


def get_rejected_rows(
    df: DataFrame, rules: Sequence[ValidationRule], keep_columns: Sequence[str]
) -> DataFrame:
    """Return rejected rows with their first failed step, failure count and list of failed steps."""
    failed_steps = F.array_compact(F.array(*_failed_step_numbers(rules)))
    rejected_df = filter_without_pushdown(
        df, first_failed_step(rules).isNotNull()
    ).withColumn("steps", failed_steps)
    return rejected_df.select(
        *keep_columns,
        F.array_min("steps").alias("first_step"),
        F.array_size("steps").alias("n_failed"),
        F.array_join(F.col("steps").cast("array<string>"), ",").alias("failed_steps"),
    )


def build_funnel(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Count the rows each rule removes when applied in order: one row per rule, in a single pass."""
    first_step_df = df.select(first_failed_step(rules).alias("first_step"))
    removed_counts = [
        F.count_if(F.col("first_step") == step) for step in range(1, len(rules) + 1)
    ]
    steps_df = first_step_df.agg(
        F.count("*").alias("n_rows"), F.array(*removed_counts).alias("removed")
    ).select("*", F.posexplode("removed").alias("earlier", "n_removed"))
    n_before = F.reduce(
        F.slice("removed", 1, "earlier"), "n_rows", lambda acc, x: acc - x
    )
    return steps_df.select(
        (F.col("earlier") + 1).alias("step"),
        F.lit([rule.description for rule in rules])[F.col("earlier")].alias(
            "description"
        ),
        n_before.alias("n_before"),
        "n_removed",
        (n_before - F.col("n_removed")).alias("n_after"),
    )


def _failed_step_numbers(rules: Sequence[ValidationRule]) -> list[Column]:
    return [F.when(rule.broken, step) for step, rule in enumerate(rules, 1)]
