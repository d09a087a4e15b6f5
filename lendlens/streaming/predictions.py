"""Streaming per-batch metrics that handle late, duplicate and out-of-order predictions.

Lateness has no known bound, so there is no watermark: the deduplication state retains every score
ID and nothing else. State is stored in RocksDB and partitioned by ID, so a large batch does not
cause skew. Each micro-batch upserts only the batches it changed, writing full aggregates rather
than increments so that replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlens.functions.numeric import finite
from lendlens.loans import DECISION, OUTCOME, PROBABILITY
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import Distributions, count_values
from lendlens.operators.drift import compare_groups
from lendlens.operators.evaluation import confusion_counts
from lendlens.operators.joins import join_lookup
from lendlens.plans.monitoring import BATCH_ID, is_first_batch, get_monitored_roles
from lendlens.plans.scoring import with_decisions
from lendlens.session import configure_rocksdb_state_store
from lendlens.sources import schemas
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.upserts import UpsertTable
from lendlens.streaming.inbox import Inbox, create_backfill_inbox

SUMMARY = "running_summary"
CATEGORY_DRIFT = "running_category_drift"
_COUNTS = "running_category_counts"


def get_summary_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the metrics table maintained by ``start_summary``."""
    return UpsertTable(spark, output_dir, SUMMARY, [BATCH_ID])


def get_category_drift_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the drift table maintained by ``start_category_drift``."""
    return UpsertTable(spark, output_dir, CATEGORY_DRIFT, [BATCH_ID, "column_name"])


def start_summary(spark: SparkSession, inbox: Inbox, output_dir: str) -> StreamingQuery:
    """Stream each batch's approval rate and confusion counts into ``running_summary``."""
    scores_df = _read_deduplicated_scores(spark, inbox)
    metrics_df = scores_df.groupBy(BATCH_ID).agg(
        F.count("*").alias("n_loans"),
        F.avg(DECISION).alias("approved_rate"),
        F.avg(finite(F.col(PROBABILITY))).alias("mean_probability"),
        *confusion_counts(F.col(OUTCOME), F.col(DECISION)),
    )
    return _start_update_stream(
        metrics_df,
        inbox,
        output_dir,
        SUMMARY,
        get_summary_table(spark, output_dir).upsert,
    )


def start_category_drift(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> StreamingQuery:
    """Stream each batch's drift from the first batch into ``running_category_drift``.

    The state holds category counts rather than distances, so the baseline can arrive last.
    """
    scores_df = _read_deduplicated_scores(spark, inbox)
    roles = ColumnRoles(categorical=get_monitored_roles(scores_df).categorical)
    counts_table = UpsertTable(
        spark, output_dir, _COUNTS, [BATCH_ID, "column_name", "category"]
    )
    drift_table = get_category_drift_table(spark, output_dir)

    def compute_drift(counts_df: DataFrame, in_baseline: Column) -> DataFrame:
        drift_df = compare_groups(
            Distributions.from_counts(counts_df, roles, [BATCH_ID]), in_baseline
        )
        return drift_df.drop("n_baseline", "measure").withColumnRenamed(
            "n_current", "n_values"
        )

    def write_batch(updates_df: DataFrame) -> None:
        updates_df = checkpoint(updates_df)
        counts_table.upsert(updates_df)
        counts_df = checkpoint(counts_table.read())
        in_baseline = is_first_batch(counts_df)
        if updates_df.where(in_baseline).isEmpty():
            affected_df = join_lookup(
                counts_df, updates_df.select(BATCH_ID).distinct(), [BATCH_ID], "inner"
            )
            drift_table.upsert(
                compute_drift(
                    counts_df.where(in_baseline).unionByName(affected_df), in_baseline
                )
            )
        else:
            drift_table.replace(compute_drift(counts_df, in_baseline))

    return _start_update_stream(
        count_values(scores_df, roles, [BATCH_ID]),
        inbox,
        output_dir,
        CATEGORY_DRIFT,
        write_batch,
    )


def stream_prediction_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the running per-batch summary from the stored prediction log."""
    outputs = Outputs(spark, output_dir)
    inbox = create_backfill_inbox(
        outputs, data_dir, "scored_loans", schemas.SCORED_LOANS
    )
    start_summary(spark, inbox, outputs.path).awaitTermination()
    return get_summary_table(spark, outputs.path).read()


def stream_category_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the running per-batch categorical drift from the stored prediction log."""
    outputs = Outputs(spark, output_dir)
    inbox = create_backfill_inbox(
        outputs, data_dir, "scored_loans", schemas.SCORED_LOANS
    )
    start_category_drift(spark, inbox, outputs.path).awaitTermination()
    return get_category_drift_table(spark, outputs.path).read()


def _read_deduplicated_scores(spark: SparkSession, inbox: Inbox) -> DataFrame:
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["score_id"].to_numpy(), return_index=True)[1]
            )

    # Streaming dropDuplicates has no map-side combine, so a hot key would overload a single task.
    scores_df = inbox.read(spark, schemas.SCORED_LOANS).mapInArrow(
        deduplicate_batches, schemas.SCORED_LOANS
    )
    return with_decisions(scores_df.dropDuplicates(["score_id"]))


def _start_update_stream(
    aggregates_df: DataFrame,
    inbox: Inbox,
    output_dir: str,
    name: str,
    write_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    configure_rocksdb_state_store(aggregates_df.sparkSession)
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    return inbox.start(writer, output_dir, name)
