"""Structured Streaming job that scores uploads and monitors them for drift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlens.operators.ordered import SizedTable, with_row_number
from lendlens.plans.scoring import Scorer, ServedModel
from lendlens.plans.uploads import (
    ARRIVAL_ORDER,
    BASELINE,
    MONITOR,
    UPLOAD,
    UploadMonitor,
)
from lendlens.sources import files, schemas
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from lendlens.sources.versions import Journal
from lendlens.streaming.inbox import Inbox

DRIFT_LOG = "drift_log"

_BACKFILL_BATCHES = 2


def start_monitoring(
    spark: SparkSession,
    inbox: Inbox,
    output_dir: str,
    read_rows: Callable[[], DataFrame],
    score: Scorer,
) -> StreamingQuery:
    """Start a streaming query that passes requests to an ``UploadMonitor`` in ``output_dir``.

    An upload's rows must be stored before its request arrives; ``read_rows`` is called on every
    micro-batch to pick them up. The monitor skips already processed requests, so replaying a
    micro-batch after a restart never duplicates a report or compares a baseline with itself.
    Every drift distance is also appended to ``drift_log``, which is preserved across resets.
    """
    monitor = UploadMonitor(spark, files.join(output_dir, MONITOR))
    journal = Journal(spark, output_dir, DRIFT_LOG)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        monitor.handle(batch_df, read_rows(), score)
        step = monitor.steps.version()
        journal.refresh(f"step {step.number}", lambda: step.read(spark, "drift"))

    writer = inbox.read(spark, schemas.UPLOAD_REQUESTS).writeStream.foreachBatch(
        process_batch
    )
    return inbox.start(writer, output_dir, MONITOR)


def drift_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the drift distances for all uploads the monitoring stream has compared so far."""
    return Journal(spark, output_dir, DRIFT_LOG).read_all()


def stream_monitor_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the monitoring stream from the stored requests, and return every drift report.

    Results depend on request order, so requests are delivered oldest first, and each batch is
    fully processed before the next is delivered.
    """
    outputs = Outputs(spark, output_dir)
    upload_rows = read_table(spark, data_dir, "upload_rows")
    model = ServedModel.load(spark, data_dir, upload_rows)
    requests = read_table(spark, data_dir, "uploads").where(
        F.lit(model.model_id is not None)
    )
    queue = with_row_number(SizedTable.measure(requests), [], ARRIVAL_ORDER)
    batch_index = F.floor(
        (F.col("place") - 1) / max(queue.max_rows, 1) * _BACKFILL_BATCHES
    )
    # Files within a backfill batch are unordered, so they must be read in one micro-batch.
    inbox = Inbox(files.join(outputs.path, "requests"), files_per_batch=2**31 - 1)
    for i in range(_BACKFILL_BATCHES):
        inbox.deliver(queue.rows.where(batch_index == i).drop("place"), UPLOAD)
        start_monitoring(
            spark, inbox, outputs.path, lambda: upload_rows, model
        ).awaitTermination()
    drift_df = drift_log(spark, outputs.path)
    return drift_df.select(
        UPLOAD, "column_name", BASELINE, "measure", "distance", "drifted"
    )
