"""Table-level data quality: duplicate and empty rows; duplicate, constant and empty columns."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column, quote_identifier
from lendlens.functions.numeric import finite, ratio_or_zero, sum_where
from lendlens.functions.text import null_if_in
from lendlens.operators.categories import get_top_values
from lendlens.operators.cleaning import nullify_tokens
from lendlens.operators.columns import ColumnRoles, map_columns, get_string_columns
from lendlens.operators.distributions import count_values, pad_missing_columns
from lendlens.operators.ordered import SizedTable, with_group_aggregates

# Minimum percentage of matching rows for columns to count as "almost" constant or equal.
NEAR_MATCH_PERCENT = 95

# Up to this many columns, every pair gets its own aggregate. Beyond that, Spark would no longer
# generate code for them, so pairs are compared as arrays instead.
_MAX_COLUMNS_FOR_AGGREGATES = 14


def find_duplicate_rows(
    df: DataFrame, key: str, blanks: Sequence[str] = ()
) -> DataFrame:
    """Return ``key``, ``first_key`` and ``n_copies`` for rows duplicating one with a smaller key.

    Only keys and digests are shuffled, and a very large group of duplicates, such as blank records,
    is never sent to a single task.
    """
    roles = ColumnRoles.of(df, without=[key])
    digests = df.select(key, _hash_row(roles, blanks).alias("digest"))
    aggregates = {"first_key": F.min(key), "n_copies": F.count("*")}
    grouped_df = with_group_aggregates(
        SizedTable.measure(digests), ["digest"], aggregates
    ).rows
    return grouped_df.where(F.col(key) > F.col("first_key")).drop("digest")


def find_similar_columns(
    df: DataFrame,
    roles: ColumnRoles,
    by: Sequence[str] = (),
    blanks: Sequence[str] = (),
) -> DataFrame:
    """Return the column pairs that match in almost every row, using null-safe equality.

    ``earlier`` and ``later`` follow the order of ``roles.columns``; ``n_equal`` is exact. Each task
    pre-aggregates its rows to one count per pair, so only these counts are shuffled.
    """
    if len(roles.columns) <= _MAX_COLUMNS_FOR_AGGREGATES:
        string_columns = [
            name for name in get_string_columns(df) if name in roles.categorical
        ]
        cleaned_df = nullify_tokens(
            map_columns(df, roles.numeric, finite), string_columns, blanks
        )
        pairs = _count_matches_with_aggregates(cleaned_df, roles, by)
    else:
        pairs = _count_matches_with_arrays(df, roles, by, blanks)
    names = F.lit(list(roles.columns))
    return pairs.where(_covers_almost_all_rows(F.col("n_equal"))).select(
        *by,
        names[F.col("earlier")].alias("earlier"),
        names[F.col("later")].alias("later"),
        "n_equal",
        "n_rows",
    )


def classify_columns(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify each column as empty, constant, almost constant or varied from its value counts."""
    distinct_count = F.col("distinct_count")
    classification = (
        F.when(distinct_count == 0, "empty")
        .when(distinct_count == 1, "constant")
        .when(_covers_almost_all_rows(F.col("top_count")), "almost_constant")
        .otherwise("varied")
    )
    top_share = ratio_or_zero(F.col("top_count"), F.col("n_rows"))
    return get_top_values(counts, by).withColumns(
        {"top_share": top_share, "verdict": classification}
    )


def compute_quality_counts(
    df: DataFrame,
    roles: ColumnRoles,
    by: Sequence[str] = (),
    blanks: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row of quality counts per group. Pass ``counts`` to reuse existing value counts."""
    counts = count_values(df, roles, by, blanks=blanks) if counts is None else counts
    n = F.col("n")
    distinct_count = F.col("distinct_count")
    digest_counts = df.groupBy(*by, _hash_row(roles, blanks).alias("digest")).agg(
        F.count("*").alias("n")
    )
    row_stats = digest_counts.groupBy(*by).agg(
        F.sum(n).alias("n_rows"),
        F.sum(n - 1).alias("duplicated_rows"),
        sum_where(n, F.isnull("digest")).alias("empty_rows"),
    )
    top_values = get_top_values(
        counts if by else pad_missing_columns(counts, roles), by
    )
    column_stats = top_values.groupBy(*by).agg(
        F.count_if(distinct_count == 0).alias("empty_columns"),
        F.count_if(distinct_count == 1).alias("constant_columns"),
        F.count_if(_covers_almost_all_rows(F.col("top_count"))).alias(
            "almost_constant_columns"
        ),
        F.sum("missing_count").alias("missing_cells"),
    )
    pairs = find_similar_columns(df, roles, by, blanks)
    duplicate_columns = pairs.groupBy(*by, "later").agg(
        F.expr("bool_or(n_equal = n_rows) AS exactly")
    )
    pair_stats = duplicate_columns.groupBy(*by).agg(
        F.count_if("exactly").alias("duplicated_columns"),
        F.count("*").alias("almost_duplicated_columns"),
    )

    def sum_or_zero(name: str, data_type: str) -> Column:
        return F.zeroifnull(F.sum(name)).cast(data_type).alias(name)

    combined_stats = row_stats.unionByName(column_stats, True).unionByName(
        pair_stats, True
    )
    n_cells = F.sum("n_rows") * len(roles.columns)
    return combined_stats.groupBy(*by).agg(
        sum_or_zero("n_rows", "bigint"),
        F.lit(len(roles.columns)).alias("n_columns"),
        sum_or_zero("duplicated_rows", "bigint"),
        sum_or_zero("empty_rows", "bigint"),
        sum_or_zero("empty_columns", "int"),
        sum_or_zero("constant_columns", "int"),
        sum_or_zero("almost_constant_columns", "int"),
        sum_or_zero("duplicated_columns", "int"),
        sum_or_zero("almost_duplicated_columns", "int"),
        sum_or_zero("missing_cells", "bigint"),
        F.try_divide(F.sum("missing_cells"), n_cells).alias("missing_share"),
    )


def _covers_almost_all_rows(count: Column) -> Column:
    return (count > 0) & (count * 100 >= F.col("n_rows") * NEAR_MATCH_PERCENT)


def _hash_row(roles: ColumnRoles, blanks: Sequence[str]) -> Column:
    """Return a 32-byte hash of the row, or null if all its values are missing.

    The hash is the SHA-256 of the row as a JSON array, so distinct rows never serialize the same.
    """
    row = F.array(*_cast_to_strings(roles))
    if blanks:
        row = F.transform(row, lambda cell: null_if_in(cell, blanks))
    empty_row_json = json.dumps([None] * len(roles.columns), separators=(",", ":"))
    return F.unhex(F.sha2(F.nullif(F.to_json(row), F.lit(empty_row_json)), 256))


def _cast_to_strings(roles: ColumnRoles) -> list[Column]:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    numeric_strings = [
        (finite(column(name)) + 0.0).cast("string") for name in roles.numeric
    ]
    return [
        *numeric_strings,
        *[F.expr(f"string({quote_identifier(name)})") for name in roles.categorical],
    ]


def _count_matches_with_aggregates(
    df: DataFrame, roles: ColumnRoles, by: Sequence[str]
) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_match_count_sql(left: str, right: str) -> str:
        template = "{}" if dtypes[left] == dtypes[right] else "string({})"
        return f"count_if({template.format(quote_identifier(left))} <=> {template.format(quote_identifier(right))})"

    pair_exprs = [
        f"({i}, {j}, {build_match_count_sql(left, right)})"
        for (i, left), (j, right) in combinations(enumerate(roles.columns), 2)
    ]
    pairs = F.expr(f"array({', '.join(pair_exprs)})").cast(
        "array<struct<earlier: int, later: int, n_equal: bigint>>"
    )
    totals = df.groupBy(*by).agg(pairs.alias("pairs"), F.count("*").alias("n_rows"))
    return totals.select(*by, F.inline("pairs"), "n_rows")


def _count_matches_with_arrays(
    df: DataFrame, roles: ColumnRoles, by: Sequence[str], blanks: Sequence[str]
) -> DataFrame:
    n_columns = len(roles.columns)
    blank_tokens = list(blanks)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((n_columns, n_columns), np.int64))
        for batch in batches:
            groups, *columns = batch.columns
            # Dictionary-encode all columns together so strings can be compared as integers.
            values = pa.concat_arrays([c.cast(pa.large_string()) for c in columns])
            values, groups = values.dictionary_encode(), groups.dictionary_encode()
            codes = values.indices.fill_null(-1).to_numpy()
            blank_codes = [
                values.dictionary.index(token).as_py() for token in blank_tokens
            ]
            codes = np.where(np.isin(codes, blank_codes), -1, codes).reshape(
                n_columns, batch.num_rows
            )
            for group_idx, group in enumerate(groups.dictionary.to_pylist()):
                group_codes = codes.compress(
                    groups.indices.to_numpy() == group_idx, axis=1
                )
                for i in range(n_columns):
                    totals[group][i, i:] += (group_codes[i:] == group_codes[i]).sum(
                        axis=1
                    )
        left_idx, right_idx = np.triu_indices(n_columns, 1)
        for group, match_counts in totals.items():
            yield pa.record_batch(
                {
                    "group": [group] * len(left_idx),
                    "earlier": left_idx.astype(np.int32),
                    "later": right_idx.astype(np.int32),
                    "n_equal": match_counts[left_idx, right_idx],
                    "n_rows": match_counts[left_idx, left_idx],
                }
            )

    string_exprs = [F.to_json(F.struct(*by)), *_cast_to_strings(roles)]
    partial_counts = df.select(
        [expr.alias(f"c{i}") for i, expr in enumerate(string_exprs)]
    ).mapInArrow(
        count_matches,
        "group string, earlier int, later int, n_equal bigint, n_rows bigint",
    )
    group_keys = [
        F.from_json("group", df.select(*by).schema)[name].alias(name) for name in by
    ]
    return partial_counts.groupBy(*group_keys, "earlier", "later").agg(
        F.sum("n_equal").alias("n_equal"), F.sum("n_rows").alias("n_rows")
    )
