"""Compare table versions without materializing full snapshots.

A record version is valid from the load that introduced it until the next load containing the same
key. Consecutive snapshots can differ only where a record version starts or ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.names import column, quote_identifier

LOAD_NUMBER = "load_number"
RETRACTED = "retracted"


def build_record_versions(records: DataFrame, key: str) -> DataFrame:
    """Build record versions with validity intervals, excluding ``RETRACTED`` rows.

    The input must have at most one row per ``key`` and ``LOAD_NUMBER``. The key becomes a struct
    of ``id`` and the load numbers ``since`` (inclusive) and ``until`` (exclusive), so any row-level
    transformation that preserves the key can be applied to the versions.
    """
    next_load = F.lead(LOAD_NUMBER).over(Window.partitionBy(key).orderBy(LOAD_NUMBER))
    version_key = F.struct(
        F.col(key).alias("id"),
        F.col(LOAD_NUMBER).alias("since"),
        next_load.alias("until"),
    )
    return (
        records.withColumn(key, version_key)
        .where(~F.col(RETRACTED))
        .drop(LOAD_NUMBER, RETRACTED)
    )


def diff_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the records changed by each load, with the change type and changed columns."""
    names = sorted(name for name in versions.columns if name != key)
    values = F.struct(*map(column, names))
    boundaries = F.posexplode(F.array(f"{key}.until", f"{key}.since")).alias(
        "begins", LOAD_NUMBER
    )
    events_df = versions.select(
        F.col(f"{key}.id").alias(key), values.alias("values"), boundaries
    )
    before, after = (
        F.first(
            F.when(F.col("begins") == is_start, F.col("values")), ignorenulls=True
        ).alias(side)
        for is_start, side in enumerate(("before", "after"))
    )
    diff_sql = ", ".join(
        f"NOT before.{quote_identifier(name)} <=> after.{quote_identifier(name)}"
        for name in names
    )
    changed_columns = F.zip_with(
        F.expr(f"array({diff_sql})"),
        F.lit(names),
        lambda changed, name: F.when(changed, name),
    )
    change_kind = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    return (
        events_df.where(F.isnotnull(LOAD_NUMBER))
        .groupBy(LOAD_NUMBER, key)
        .agg(before, after)
        .where("NOT before <=> after")
        .select(
            LOAD_NUMBER,
            key,
            change_kind.otherwise("altered").alias("change_kind"),
            F.when(change_kind.isNull(), F.array_join(changed_columns, "|")).alias(
                "altered_columns"
            ),
        )
    )
