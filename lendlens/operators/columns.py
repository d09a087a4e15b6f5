"""Helpers for validating, dropping, renaming and swapping columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from lendlens.functions.names import column, quote_identifier
from lendlens.functions.numeric import finite
from lendlens.functions.text import standard_name


@dataclass(frozen=True)
class ColumnRoles:
    """Column names grouped by role: numeric or categorical."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        subset: Iterable[str] | None = None,
        without: Sequence[str] = (),
    ) -> ColumnRoles:
        """Infer roles by type: fractional types are numeric; strings and integers are categorical.

        Columns in ``subset`` that are missing from ``df`` are skipped.
        """
        candidates = df.columns if subset is None else subset
        names = [
            name for name in candidates if name in df.columns and name not in without
        ]
        fractional_cols = get_columns_of_type(df, FractionalType)
        return cls(
            tuple(name for name in names if name in fractional_cols),
            tuple(name for name in names if name not in fractional_cols),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names, with numeric columns first."""
        return (*self.numeric, *self.categorical)

    def is_numeric(self) -> Column:
        """Return whether a report row's ``column_name`` refers to a numeric column."""
        return F.col("column_name").isin(list(self.numeric))


class DropResult(NamedTuple):
    """A DataFrame after dropping columns, with the names that were dropped or not found."""

    rows: DataFrame
    dropped: list[str]
    not_found: list[str]


def get_columns_of_type(df: DataFrame, dtype: type[DataType]) -> list[str]:
    """Return the names of columns whose type is ``dtype`` or one of its subtypes."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtype)]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return get_columns_of_type(df, StringType)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing required columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks needed columns: {', '.join(missing)}")
    return df


def get_common_columns(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the ``columns`` present in both DataFrames; raise ``ValueError`` if there are none."""
    common_cols = [
        name for name in columns if name in left_df.columns and name in right_df.columns
    ]
    if not common_cols:
        raise ValueError(
            f"The two sides share none of these columns: {', '.join(columns)}"
        )
    return common_cols


def map_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to the given columns in a single projection, skipping missing columns."""
    return df.withColumns(
        {name: func(column(name)) for name in columns if name in df.columns}
    )


def drop_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DropResult:
    """Drop columns. Missing columns are reported, or raise ``ValueError`` if ``strict``."""
    if strict:
        require_columns(df, columns)
    found = [name for name in columns if name in df.columns]
    return DropResult(
        df.drop(*found), found, [name for name in columns if name not in found]
    )


def standardize_names(df: DataFrame) -> DataFrame:
    """Standardize all column names; raise ``ValueError`` if the resulting names collide."""
    names = [standard_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns have the same standard name: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def describe_schema(
    df: DataFrame, key: str, target: str | None = None
) -> list[dict[str, str]]:
    """Return each column's name, data type and role."""
    roles = {name: "numeric" for name in ColumnRoles.of(df).numeric} | {
        key: "key",
        target: "target",
    }
    return [
        {"column_name": name, "type": dtype, "role": roles.get(name, "categorical")}
        for name, dtype in df.dtypes
    ]


def preview(df: DataFrame, key: str, n_rows: int = 3) -> DataFrame:
    """Return the records with the smallest keys, transposed to one row per column."""
    # Collect the keys first so predicate pushdown reads other columns only from matching row groups.
    keys = [row[0] for row in df.select(key).orderBy(key).take(n_rows)]
    values = F.expr(
        f"array({', '.join(f'string({quote_identifier(name)})' for name in df.columns)})"
    )
    records = F.sort_array(F.collect_list(F.struct(key, "cell")))["cell"]
    return (
        df.where(F.col(key).isin(keys))
        .select(key, F.posexplode(values).alias("ordinal", "cell"))
        .groupBy("ordinal")
        .agg(records.alias("records"))
        .orderBy("ordinal")
        .select(F.lit(df.columns)[F.col("ordinal")].alias("column_name"), "records")
    )


def pick_swap_pair(
    df: DataFrame, preferred_pairs: Sequence[tuple[str, str]], exclude: Sequence[str]
) -> tuple[str, str]:
    """Return the first preferred pair of columns present in ``df``.

    Falls back to the first two numeric columns not in ``exclude``.
    """
    for pair in preferred_pairs:
        if set(pair) <= set(df.columns):
            return pair
    candidates = [
        name for name in get_columns_of_type(df, NumericType) if name not in exclude
    ]
    if len(candidates) < 2:
        raise ValueError("The input needs two numeric columns that can be exchanged")
    return candidates[0], candidates[1]


def swap_columns(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Swap the values of two columns in every row."""
    return df.withColumns(
        {first_col: column(second_col), second_col: column(first_col)}
    )


def describe_swap(
    df: DataFrame, pair: tuple[str, str], key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute both columns' means and first values before and after a swap, in a single pass.

    The first value comes from the row with the smallest ``key``. NaN and infinities count as null.
    """
    agg_exprs = {
        alias: F.struct(
            F.avg(value).alias("mean"),
            F.min_by(value, key).alias("first"),
        )
        for alias, value in zip(
            ("_a", "_b"), (finite(column(c).cast("double")) for c in pair)
        )
    }
    stats_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        *[value.alias(alias) for alias, value in agg_exprs.items()],
    )
    row_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            "n_rows",
            F.col(f"{before}.mean").alias("original_mean"),
            F.col(f"{after}.mean").alias("changed_mean"),
            F.col(f"{before}.first").alias("original_first"),
            F.col(f"{after}.first").alias("changed_first"),
        )
        for name, before, after in ((pair[0], "_a", "_b"), (pair[1], "_b", "_a"))
    ]
    return stats_df.select(*group_cols, F.inline(F.array(*row_structs)))
