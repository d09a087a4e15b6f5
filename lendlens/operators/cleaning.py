"""Value-level cleaning. Each operator is a single projection and skips missing columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.functions.numeric import finite
from lendlens.functions.text import null_if_in, parse_decimal, recode, strip
from lendlens.operators.columns import map_columns, get_string_columns


def strip_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace in all string columns."""
    return map_columns(df, get_string_columns(df), strip)


def nullify_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Iterable[object]
) -> DataFrame:
    """Replace values that equal any of ``tokens`` with null in the given columns."""
    literals = [F.lit(token) for token in tokens]
    return map_columns(df, columns, lambda value: null_if_in(value, literals))


def recode_columns(
    df: DataFrame, rules: Mapping[str, Mapping[str, str | None]]
) -> DataFrame:
    """Replace exact matches using a ``{column: {code: replacement}}`` mapping."""
    return df.withColumns(
        {
            name: recode(column(name), codes)
            for name, codes in rules.items()
            if name in df.columns
        }
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, replacing unparseable and non-finite values with null."""
    string_cols = get_string_columns(df)
    parsed_df = map_columns(
        df, [name for name in columns if name in string_cols], parse_decimal
    )
    non_string_cols = [name for name in columns if name not in string_cols]
    return map_columns(
        parsed_df, non_string_cols, lambda value: finite(value.cast("double"))
    )


def to_binary_label(
    code: Column, positive: Sequence[int], negative: Sequence[int]
) -> Column:
    """Map ``positive`` codes to 1, ``negative`` codes to 0 and all others to null."""
    return F.when(code.isin(*positive), 1).when(code.isin(*negative), 0)


def any_equals(df: DataFrame, codes: Mapping[str, str]) -> Column:
    """Return whether any column of ``df`` equals its value in ``codes``; never null."""
    conditions = [
        column(name).eqNullSafe(code)
        for name, code in codes.items()
        if name in df.columns
    ]
    return reduce(or_, conditions, F.lit(False))
