"""Parquet landing folders for streaming input, with backfill from stored tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendlens.operators.sampling import exclude_keys
from lendlens.sources import files
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import resolve_table_path

BACKFILL_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A stream's input folder and trigger settings.

    Without ``poll_every`` (e.g. "1 minute"), the stream processes all available files and stops,
    which suits scheduled runs. Restarting with the same output folder resumes from the checkpoint.
    """

    path: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the input folder as a stream, oldest files first."""
        files.require_path(spark, self.path, "the stream's input folder")
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file seen.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def start(
        self, writer: DataStreamWriter, output_dir: str, name: str
    ) -> StreamingQuery:
        """Start a streaming query that checkpoints under ``name`` in the output folder."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        checkpoint_dir = files.join(output_dir, "progress", name)
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def deliver(self, df: DataFrame, key: str, min_files: int = 1) -> None:
        """Append only rows whose key is not already in the inbox, making redelivery idempotent."""
        spark = df.sparkSession
        inbox_exists = files.exists(spark, self.path)
        if inbox_exists:
            df = exclude_keys(df, spark.read.schema(df.schema).parquet(self.path), key)
        n_rows = df.count()
        if n_rows or not inbox_exists:
            writer = df.write.option("maxRecordsPerFile", math.ceil(n_rows / min_files))
            writer.mode("append").parquet(self.path)


def create_backfill_inbox(
    outputs: Outputs, data_dir: str, table_name: str, schema: str
) -> Inbox:
    """Create an inbox that replays a table in several batches to limit work lost on interruption.

    The inbox path is fixed, and only rows with a new ID (the first column) are appended. A
    backfill can therefore be rerun after the table is rewritten or appended to.
    """
    spark = outputs.spark
    path = files.join(outputs.path, "inbox", table_name)
    df = spark.read.schema(schema).parquet(
        resolve_table_path(spark, data_dir, table_name)
    )
    Inbox(path).deliver(df, df.columns[0], min_files=BACKFILL_BATCHES)
    n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return Inbox(
        path, min(Inbox.files_per_batch, math.ceil(n_files / BACKFILL_BATCHES))
    )
