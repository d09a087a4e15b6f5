"""Output storage for a job's tables and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources import files
from lendlens.sources.csv_files import write_csv
from lendlens.sources.scratch import resolve_output_folder
from lendlens.sources.versions import VersionedFolder, VersionedTable

log = logging.getLogger(__name__)


class Outputs:
    """A job's output folder. Each write to a named output supersedes its previous version."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, output_dir)

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder for a named output."""
        return VersionedFolder(self.spark, self.path, name)

    def table(self, name: str) -> VersionedTable:
        """Return the versioned table with the given name."""
        return VersionedTable(self.spark, self.path, name)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        return self.table(name).publish(df, partition_by)

    def publish_split(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        partition_values: Sequence[str],
        **metadata: Any,
    ) -> DataFrame:
        """Write a partitioned table once and expose each listed partition as its own table."""
        with self.folder(name).new_version(**metadata) as parent_version:
            stored_df = parent_version.write(df, partition_by=[partition_col])
        for value in partition_values:
            partition_path = files.join(parent_version.path, f"{partition_col}={value}")
            with self.folder(value).new_version(**metadata) as version:
                if files.exists(self.spark, partition_path):
                    version.refer_to(
                        partition_path, stored_df.drop(partition_col).schema
                    )
                else:
                    version.write(stored_df.drop(partition_col).limit(0))
        return stored_df

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV files and return the folder path."""
        with self.folder(name).new_version() as version:
            write_csv(df, version.path)
        return version.path

    def write_json(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as JSON Lines files and return the folder path."""
        with self.folder(name).new_version() as version:
            df.write.json(version.path, ignoreNullFields=False)
        return version.path

    def write_lines(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a string column as plain text files and return the folder path."""
        with self.folder(name).new_version() as version:
            df.write.partitionBy(*partition_by).text(version.path)
        return version.path

    def write_summary(self, name: str, summary: Mapping[str, Any]) -> str:
        """Log a summary, write it as JSON with one entry per line, and return the file path."""
        lines = [
            json.dumps({key: value}, ensure_ascii=False)[1:-1]
            for key, value in summary.items()
        ]
        text = "{\n  " + ",\n  ".join(lines) + "\n}"
        log.info("%s: %s", name, text)
        with self.folder(name).new_version() as version:
            return files.write_text(
                self.spark, version.path, "summary.json", text + "\n"
            )

    def read_summary(self, name: str) -> dict[str, Any]:
        """Read the latest version of the named summary."""
        path = files.join(self.folder(name).version().path, "summary.json")
        return json.loads(files.read_text(self.spark, path))
