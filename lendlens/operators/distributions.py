"""Per-column value counts, from which the other statistics are derived.

Counting uses map-side aggregation, so heavily skewed values cost no more than any others.
Quantiles, histograms, profiles and drift are then computed exactly from these counts, without
rescanning the source rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import quote_identifier
from lendlens.functions.numeric import finite
from lendlens.functions.text import null_if_in
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.ordered import SizedTable
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import create_literal_df

# Wide tables are scanned in chunks of columns. Parquet still reads each column only once, and
# each chunk stays narrow enough for whole-stage code generation.
COLUMNS_PER_SCAN = 20


def unpivot_columns(
    df: DataFrame, roles: ColumnRoles, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, the column's ``position`` and its value.

    ``position`` is the index in ``roles.columns``. Numeric values go in ``number`` as finite
    doubles; all others go in ``category`` as strings.
    """
    chunk_dfs = [
        _unpivot_chunk(df, roles, id_columns, names) for names in chunk_columns(roles)
    ]
    return reduce(DataFrame.unionByName, chunk_dfs)


def chunk_columns(roles: ColumnRoles) -> list[Sequence[str]]:
    """Split the columns into roughly equal chunks of at most ``COLUMNS_PER_SCAN``."""
    if not roles.columns:
        raise ValueError("There are no columns to look at")
    n_chunks = math.ceil(len(roles.columns) / COLUMNS_PER_SCAN)
    return list(batched(roles.columns, math.ceil(len(roles.columns) / n_chunks)))


def resolve_column_names(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Replace ``position`` with ``column_name``. It is faster to group by the integer first."""
    names = F.lit(list(roles.columns))
    return df.withColumn("position", names[F.col("position")]).withColumnRenamed(
        "position", "column_name"
    )


def count_values(
    df: DataFrame,
    roles: ColumnRoles,
    by: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
    blanks: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` for each ``by`` group, ``column_name``, ``number`` and ``category``.

    Missing values, including categories in ``blanks``, are counted with both value columns null.
    If given, ``counts`` replaces ``n`` with one count per named condition on the rows of ``df``.
    """
    conditions = dict(counts or {"n": F.lit(True)})
    flags = {f"_{name}": condition for name, condition in conditions.items()}
    values = unpivot_columns(df.withColumns(flags), roles, [*by, *flags])
    if blanks:
        values = values.withColumn("category", null_if_in(F.col("category"), blanks))
    totals = [F.count_if(f"_{name}").alias(name) for name in conditions]
    return resolve_column_names(
        values.groupBy(*by, "position", "number", "category").agg(*totals), roles
    )


def pad_missing_columns(counts: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Add a zero count per column to ungrouped counts, so all columns appear for empty input."""
    zero_rows = [(name, 0) for name in roles.columns]
    padding_df = create_literal_df(
        counts.sparkSession, zero_rows, "column_name string, n bigint"
    )
    return counts.unionByName(padding_df, allowMissingColumns=True)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so aggregates that ignore nulls return a result for empty input."""
    null_row_df = create_literal_df(df.sparkSession, [(0,)], "unused int").drop(
        "unused"
    )
    return df.unionByName(null_row_df, allowMissingColumns=True)


def has_value() -> Column:
    """Return whether a value-count row represents a non-missing value."""
    return F.col("number").isNotNull() | F.col("category").isNotNull()


@dataclass(frozen=True)
class Distributions:
    """Materialized value counts, with their column roles and grouping columns."""

    table: SizedTable
    roles: ColumnRoles
    by: tuple[str, ...]
    rows_per_column: Mapping[str, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        by: Sequence[str] = (),
        counts: Mapping[str, Column] | None = None,
    ) -> Distributions:
        """Eagerly compute and checkpoint the result of ``count_values`` for ``df``."""
        result = cls.from_counts(
            checkpoint(count_values(df, roles, by, counts)), roles, by
        )
        if result.table.max_rows > 0 or by:
            return result
        # Use zero counts for empty input so its numeric columns are still reported.
        zero_rows = [
            (name, None, None, *[0] * len(counts or ["n"])) for name in roles.numeric
        ]
        schema = result.rows.schema.toNullable().toDDL()
        return cls.from_counts(
            create_literal_df(df.sparkSession, zero_rows, schema), roles
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, roles: ColumnRoles, by: Sequence[str] = ()
    ) -> Distributions:
        """Wrap a ``count_values`` result, which should be cheap to read repeatedly."""
        sizes = dict(counts_df.groupBy("column_name").count().collect())
        return cls(
            SizedTable(counts_df, sum(sizes.values()), stored=True),
            roles,
            tuple(by),
            sizes,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame of value counts."""
        return self.table.rows

    @property
    def keys(self) -> list[str]:
        """The columns that identify one distribution."""
        return [*self.by, "column_name"]

    def with_rows(self, df: DataFrame) -> Distributions:
        """Return a copy backed by ``df``, a filtered or projected version of these counts."""
        return replace(self, table=self.table.with_rows(df))

    def where(self, condition: Column) -> Distributions:
        """Filter the counts by a condition."""
        return self.with_rows(self.rows.where(condition))

    def only(self, names: Sequence[str]) -> Distributions:
        """Return the counts for the given columns."""
        roles = ColumnRoles(
            tuple(name for name in self.roles.numeric if name in names),
            tuple(name for name in self.roles.categorical if name in names),
        )
        if roles == self.roles:
            return self
        sizes = {name: n for name, n in self.rows_per_column.items() if name in names}
        filtered_df = self.rows.where(F.col("column_name").isin(list(names)))
        table = SizedTable(filtered_df, sum(sizes.values()), self.table.stored)
        return Distributions(table, roles, self.by, sizes)

    def numeric(self) -> Distributions:
        """Return the counts for the numeric columns."""
        return self.only(self.roles.numeric)

    def categorical(self) -> Distributions:
        """Return the counts for the categorical columns."""
        return self.only(self.roles.categorical)

    def split(self, group_col: str, counts: Mapping[object, str]) -> Distributions:
        """Unpivot conditional counts into groups; ``counts`` maps group values to count columns."""
        structs = [
            F.struct(F.lit(g).alias(group_col), F.col(n).alias("n"))
            for g, n in counts.items()
        ]
        long_df = self.rows.select(
            *self.keys, "number", "category", F.inline(F.array(*structs))
        )
        sizes = {name: len(structs) * n for name, n in self.rows_per_column.items()}
        table = SizedTable(
            long_df.where("n > 0"), sum(sizes.values()), self.table.stored
        )
        return Distributions(table, self.roles, (*self.by, group_col), sizes)


def _unpivot_chunk(
    df: DataFrame, roles: ColumnRoles, id_columns: Sequence[str], names: Sequence[str]
) -> DataFrame:
    number_exprs = [
        f"double({quote_identifier(name)})" for name in names if name in roles.numeric
    ]
    category_exprs = [
        f"string({'null' if name in roles.numeric else quote_identifier(name)})"
        for name in names
    ]
    id_exprs = [quote_identifier(name) for name in id_columns]
    return (
        df.selectExpr(
            "*", f"array({', '.join([*number_exprs, 'double(null)'])}) AS _numbers"
        )
        .selectExpr(
            *id_exprs,
            "_numbers",
            f"posexplode(array({', '.join(category_exprs)})) AS (_at, category)",
        )
        .select(
            *id_exprs,
            (F.col("_at") + roles.columns.index(names[0])).alias("position"),
            finite(F.get("_numbers", F.col("_at"))).alias("number"),
            "category",
        )
    )
