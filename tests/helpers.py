"""Test helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from lendlens.session import BROADCAST_BYTES, ROWS_PER_SORT
from lendlens.sources.tables import create_literal_df

# Force the large-table code paths (split sorts and salted joins), even for small tables.
LARGE_DATA_SETTINGS = {ROWS_PER_SORT: "0", BROADCAST_BYTES: "0"}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def table(spark, schema, *rows):
    """Create a DataFrame from the given rows. Single-column rows may be passed as scalars."""
    return create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def values(df):
    """Collect the first column into a list, preserving row order."""
    return [row[0] for row in df.collect()]


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_glob)).create_view(path.stem)
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert rows_match, f"{tuple(got)} is not {tuple(wanted)}"


def auc(labels, scores):
    """Compute ROC AUC by brute force: the fraction of positive/negative pairs ranked correctly."""
    positive = [score for label, score in zip(labels, scores) if label == 1]
    negative = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    return u_statistic / (len(positive) * len(negative))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)
