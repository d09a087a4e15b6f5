"""Stateless streaming jobs that clean register records and score loans.

Rows are processed independently, without a shuffle. Spark's file sink commits each batch exactly
once, so restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlens.loans import APPLICATION_ID, DECISION, OUTCOME, PROBABILITY
from lendlens.plans.cleaning import FIRST_STEP, flag_invalid_loans, parse_applications
from lendlens.plans.scoring import Scorer, ServedModel
from lendlens.sources import files, schemas
from lendlens.sources.outputs import Outputs
from lendlens.streaming.inbox import Inbox, create_backfill_inbox

CLEANED = "cleaned_applications"
PREDICTIONS = "streamed_predictions"


def start_cleaning(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> StreamingQuery:
    """Start a stream that applies both cleaning stages to incoming register records.

    The output is partitioned by cleaning status (``fate``). Valid loans keep all columns, while
    undecided and invalid records keep only their ID. This lets the counts of removed records be
    committed atomically with the loans.
    """
    records = _with_cleaning_status(inbox.read(spark, schemas.APPLICATIONS))
    writer = records.writeStream.format("parquet").partitionBy("fate")
    return inbox.start(
        writer.option("path", files.join(output_dir, CLEANED)), output_dir, CLEANED
    )


def read_cleaned_loans(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid loans written by the cleaning stream so far."""
    return (
        _read_cleaned_records(spark, output_dir)
        .where(F.col("fate") == "usable")
        .drop("fate")
    )


def cleaning_progress(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Return the number of records processed so far, in total and by cleaning status."""
    status_counts = dict.fromkeys(("undecided", "screened_out", "usable"), 0)
    status_counts.update(
        _read_cleaned_records(spark, output_dir).groupBy("fate").count().collect()
    )
    return {"arrived": sum(status_counts.values()), **status_counts}


def start_scoring(
    spark: SparkSession, inbox: Inbox, output_dir: str, score: Scorer
) -> StreamingQuery:
    """Start a stream that scores incoming loans and appends them to the predictions table."""
    writer = score(inbox.read(spark, schemas.UPLOAD_ROWS)).writeStream.format("parquet")
    path = files.join(output_dir, PREDICTIONS)
    return inbox.start(writer.option("path", path), output_dir, PREDICTIONS)


def streamed_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written by the scoring stream so far."""
    return spark.read.parquet(files.join(output_dir, PREDICTIONS))


def stream_clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the cleaning stream from the stored register and return the valid loans."""
    outputs = Outputs(spark, output_dir)
    inbox = create_backfill_inbox(
        outputs, data_dir, "applications", schemas.APPLICATIONS
    )
    start_cleaning(spark, inbox, outputs.path).awaitTermination()
    outputs.write_summary("cleaning_progress", cleaning_progress(spark, outputs.path))
    return read_cleaned_loans(spark, outputs.path)


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the scoring stream from the stored uploads, using the latest model at startup."""
    outputs = Outputs(spark, output_dir)
    inbox = create_backfill_inbox(outputs, data_dir, "upload_rows", schemas.UPLOAD_ROWS)
    model = ServedModel.load(spark, data_dir, inbox.read(spark, schemas.UPLOAD_ROWS))
    query = start_scoring(spark, inbox, outputs.path, lambda df: model.sign(model(df)))
    query.awaitTermination()
    return streamed_predictions(spark, outputs.path).select(
        "row_id", "upload_id", "model_id", PROBABILITY, DECISION
    )


def _with_cleaning_status(raw_df: DataFrame) -> DataFrame:
    flagged_df = flag_invalid_loans(parse_applications(raw_df))
    status = (
        F.when(F.isnull(OUTCOME), "undecided")
        .when(F.isnotnull(FIRST_STEP), "screened_out")
        .otherwise("usable")
    )
    loan_struct = F.struct(
        *[c for c in flagged_df.columns if c not in (APPLICATION_ID, FIRST_STEP)]
    )
    return (
        flagged_df.withColumn("fate", status)
        .withColumn("loan", F.when(F.col("fate") == "usable", loan_struct))
        .select(APPLICATION_ID, "loan.*", "fate")
    )


def _read_cleaned_records(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = f"{schemas.USABLE_APPLICATIONS}, fate string"
    return spark.read.schema(schema).parquet(files.join(output_dir, CLEANED))
