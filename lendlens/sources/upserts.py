"""A merge-on-read table with one row per key, updated by writing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.sources.versions import Journal

# Compact the table after this many updates to limit the number of versions a reader opens.
MAX_UPDATES = 32

_WRITE_VERSION_COLUMN = "_written_in"


class UpsertTable:
    """A table holding the latest row per key. Retrying the last upsert is idempotent."""

    def __init__(self, spark: SparkSession, folder: str, name: str, key: Sequence[str]):
        self._journal = Journal(spark, folder, name)
        self._key = key

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert the given rows, replacing existing rows with the same key."""
        if len(self._journal.numbers()) < MAX_UPDATES:
            self._write(updates_df, starts_afresh=False)
        else:
            existing_df = self.read()
            incoming_df = updates_df.withColumn(_WRITE_VERSION_COLUMN, F.lit(1))
            self.replace(
                self._newest(
                    existing_df.withColumn(_WRITE_VERSION_COLUMN, F.lit(0)).unionByName(
                        incoming_df
                    )
                )
            )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, starts_afresh=True)

    def read(self) -> DataFrame:
        """Return the current rows; raise ``FileNotFoundError`` if the table was never written."""
        return self._newest(self._journal.read_all())

    def _write(self, rows: DataFrame, starts_afresh: bool) -> None:
        with self._journal.new_version(starts_afresh) as version:
            version.write(rows.withColumn(_WRITE_VERSION_COLUMN, F.lit(version.number)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        row = F.struct(*rows.drop(_WRITE_VERSION_COLUMN).columns)
        return (
            rows.groupBy(*self._key)
            .agg(F.max_by(row, _WRITE_VERSION_COLUMN).alias("row"))
            .select("row.*")
        )
