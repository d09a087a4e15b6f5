"""Helpers for passing input columns through an operator and for joining on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"
N_SALTS = 4096


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias(ROW), *[c.alias(name) for name, c in columns.items()]
    )


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns from the struct created by ``pack_rows``."""
    return df.select(f"{ROW}.*")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, using salting to handle skew.

    The lookup table grows with the corpus, so it is never broadcast. The salt is a hash of the
    ``spread_by`` column. Each lookup row is replicated only for the salts its key uses, so a rare
    key needs a single copy while a hot key is spread across partitions.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(N_SALTS)))
    replicated_df = (
        salted_df.select(join_key, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    return salted_df.join(replicated_df.hint("merge"), [join_key, "salt"], "left").drop(
        "salt"
    )
