"""Skew-tolerant joins against lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from lendlens.functions.names import column
from lendlens.session import get_broadcast_threshold
from lendlens.sources.scratch import checkpoint

# Each hot key is spread across up to NUM_SALTS tasks. Any other key accounts for less than
# 1 / MAX_HOT_KEYS of the rows.
NUM_SALTS = 512
MAX_HOT_KEYS = 2000

# Hot keys in a stream cannot be identified in advance, so all keys are salted, with fewer salts.
NUM_STREAM_SALTS = 32

_ROW_OVERHEAD_BYTES = 32
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, TimestampType)
_SALT = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` in bytes."""
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(column(field.name).cast("string")), F.lit(0)
            )
    return size


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality on the join keys.

    The lookup table is broadcast if it is small enough. Unless ``table_bytes`` is given, it is
    scanned to estimate its size, so it should be cheap to read twice. Larger tables use a
    sort-merge join with hot keys salted to spread them across tasks.
    """
    if table_bytes is None:
        table_bytes = (
            lookup_df.agg(F.sum(estimate_row_bytes(lookup_df))).first()[0] or 0
        )
    if table_bytes <= get_broadcast_threshold(df.sparkSession):
        return join_null_safe(df, F.broadcast(lookup_df), on, how)
    if df.isStreaming:
        df, lookup_df = _salt_all_keys(df, lookup_df)
    else:
        df, lookup_df = _salt_hot_keys(df, lookup_df, on)
    # The table is too large to broadcast; the hint prevents it even if Spark underestimates it.
    return join_null_safe(df, lookup_df.hint("merge"), [*on, _SALT], how).drop(_SALT)


def partition_salt() -> Column:
    """Return a salt based on the partition ID, so even duplicate rows stay distributed."""
    return F.spark_partition_id() % NUM_SALTS


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left equi-join where null keys match each other, as in ``groupBy``."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salt_all_keys(df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    row_salt = F.pmod(F.hash(*map(column, df.columns)), F.lit(NUM_STREAM_SALTS))
    lookup_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_STREAM_SALTS - 1)))
    return df.withColumn(_SALT, row_salt), lookup_df.withColumn(_SALT, lookup_salts)


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    key_counts = df.groupBy(*map(column, on)).agg(F.count("*").alias(_SALT))
    hot_keys = F.broadcast(
        checkpoint(key_counts.orderBy(F.desc(_SALT)).limit(MAX_HOT_KEYS))
    )
    is_hot_key = F.isnotnull(_SALT)
    row_salt = F.when(is_hot_key, partition_salt()).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, NUM_SALTS - 1).otherwise(0))
    )
    return (
        join_null_safe(df, hot_keys, on, "left").withColumn(_SALT, row_salt),
        join_null_safe(lookup_df, hot_keys, on, "left").withColumn(_SALT, lookup_salts),
    )
