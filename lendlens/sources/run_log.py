"""An append-only log of each run's parameters, metrics and artifacts."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.sources import files
from lendlens.sources.tables import create_literal_df
from lendlens.sources.versions import VersionedTable

RUN_LOG = "run_log"
ENTRY_KEY = ("run_id", "kind", "entry_name")
ENTRY_SCHEMA = (
    "entry_id bigint, run_id bigint, logged_at timestamp,"
    " kind string, entry_name string, entry_value string"
)


def append_run(
    spark: SparkSession,
    folder: str,
    params: Mapping[str, object],
    metrics: Mapping[str, float | None],
    artifacts: Mapping[str, str],
) -> int:
    """Append a run to the log in ``folder`` and return its ID. ``None`` values are skipped.

    IDs are random, so runs in different sessions need no coordination.
    """
    run_id = secrets.randbits(62)
    now = datetime.now(timezone.utc)
    entries = [
        (kind, name, str(value))
        for kind, values in (
            ("param", params),
            ("metric", metrics),
            ("artifact", artifacts),
        )
        for name, value in values.items()
        if value is not None
    ]
    rows = [(run_id + i, run_id, now, *entry) for i, entry in enumerate(entries)]
    path = files.join(folder, f"{RUN_LOG}.parquet")
    create_literal_df(spark, rows, ENTRY_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(path)
    return run_id


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per run, kind and name, breaking ties by highest entry ID."""
    latest = F.max(F.struct("logged_at", "entry_id", "entry_value")).alias("last")
    return entries.groupBy(*ENTRY_KEY).agg(latest).select(*ENTRY_KEY, "last.*")


def merge_entries(table: VersionedTable, entries: DataFrame) -> DataFrame:
    """Upsert log entries into the table of current values and return the updated table.

    New keys are inserted and existing keys are updated unless the incoming entry is older.
    Loads may therefore overlap, repeat or arrive out of order.
    """
    latest_version = table.latest()
    all_entries = (
        entries.unionByName(latest_version.read(table.spark))
        if latest_version
        else entries
    )
    return table.publish(latest_entries(all_entries))
