"""Incremental deliveries that insert, update and delete register records.

The initial register is load 1, and deliveries follow in ``delivery_id`` order. Within a delivery,
the latest change to a record takes precedence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.loans import APPLICATION_ID
from lendlens.operators.history import (
    LOAD_NUMBER,
    RETRACTED,
    diff_versions,
    build_record_versions,
)
from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import SizedTable, with_row_number
from lendlens.operators.sampling import exclude_keys
from lendlens.plans.cleaning import decided_applications, filter_valid_loans
from lendlens.plans.features import add_features
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_table

FIRST_LOAD = 1

_DELIVERY_ID = "delivery_id"


def apply_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all deliveries into the register and publish a new version of ``applications``."""
    register, changes = _read_inputs(spark, data_dir)
    latest = _get_latest_changes(changes, register, APPLICATION_ID)
    unchanged = exclude_keys(register, changes, APPLICATION_ID)
    current = unchanged.unionByName(latest.where(~F.col(RETRACTED)).drop(RETRACTED))
    return Outputs(spark, output_dir).publish("applications", current)


def stage_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that each delivery added, removed or altered at each pipeline stage.

    Every stage processes records independently, so only records that appear in a delivery are
    cleaned and compared. The rest of the register is scanned once and filtered out.
    """
    register, changes = _read_inputs(spark, data_dir)
    deliveries = SizedTable.measure(changes.select(_DELIVERY_ID).distinct())
    ranked = with_row_number(deliveries, [], [_DELIVERY_ID]).rows
    loads = ranked.select(
        _DELIVERY_ID, (F.col("place") + FIRST_LOAD).alias(LOAD_NUMBER)
    )
    latest = _get_latest_changes(
        join_lookup(changes, loads, [_DELIVERY_ID], "inner"),
        register,
        APPLICATION_ID,
        LOAD_NUMBER,
    )
    affected = register.join(
        changes.select(APPLICATION_ID).distinct(), APPLICATION_ID, "semi"
    )
    initial = affected.withColumns(
        {LOAD_NUMBER: F.lit(FIRST_LOAD), RETRACTED: F.lit(False)}
    )

    raw = checkpoint(build_record_versions(initial.unionByName(latest), APPLICATION_ID))
    explored = checkpoint(decided_applications(raw))
    screened = checkpoint(filter_valid_loans(explored))
    stages = {"raw": raw, "explored": explored, "screened": screened}
    stage_diffs = [
        diff_versions(versions, APPLICATION_ID).withColumn("stage", F.lit(stage))
        for stage, versions in {**stages, "features": add_features(screened)}.items()
    ]
    diff = reduce(DataFrame.union, stage_diffs).where(F.col(LOAD_NUMBER) > FIRST_LOAD)
    return diff.select(
        LOAD_NUMBER, "stage", APPLICATION_ID, "change_kind", "altered_columns"
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("applications", "application_changes")
    ]


def _get_latest_changes(
    changes: DataFrame, register: DataFrame, *keys: str
) -> DataFrame:
    """Return the latest change per key. Map-side aggregation keeps hot keys cheap."""
    payload = F.struct(RETRACTED, *map(column, register.drop(APPLICATION_ID).columns))
    latest = F.max_by(payload, F.struct(_DELIVERY_ID, "change_id"))
    return changes.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")
