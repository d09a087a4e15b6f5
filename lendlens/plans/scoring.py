"""Score uploaded loans with an exported additive model or a trained Spark ML pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.scores import apply_threshold, is_correct, log_loss
from lendlens.learning.fitting import predict
from lendlens.loans import APPROVAL_THRESHOLD, DECISION, OUTCOME, PROBABILITY, THRESHOLD
from lendlens.operators.additive import AdditiveModels, export_model, filter_model_files
from lendlens.operators.outside_models import ExternalModel, score_with_model
from lendlens.plans.evaluation import SUMMARY_COLUMNS, summarize
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import create_literal_df, read_table

log = logging.getLogger(__name__)

# Adds the three prediction columns to loan rows.
Scorer = Callable[[DataFrame], DataFrame]

# Number of saved models compared per pass over the data; each adds columns to the query plan.
MODELS_PER_PASS = 8


def with_decisions(
    scored_df: DataFrame, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Apply ``threshold`` to each probability, adding the decision and threshold columns."""
    return scored_df.withColumns(
        {
            DECISION: apply_threshold(F.col(PROBABILITY), threshold),
            THRESHOLD: F.lit(threshold),
        }
    )


def make_model_scorer(model: PipelineModel) -> Scorer:
    """Wrap a trained pipeline model as a ``Scorer``."""
    return lambda rows: with_decisions(predict(model, rows, PROBABILITY))


def newest_model(saved_models_df: DataFrame) -> Row | None:
    """Return the latest saved model's row, or log a warning and return ``None`` if none exists."""
    latest_model = filter_model_files(saved_models_df).first()
    if latest_model is None:
        log.warning("No model is saved, so nothing can be scored")
    return latest_model


@dataclass(frozen=True)
class ServedModel:
    """A ``Scorer`` for the latest exported model. Returns no rows if no model is saved."""

    model_id: int | None
    models: AdditiveModels | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, like: DataFrame) -> ServedModel:
        """Load the latest model and prepare it for input with the schema of ``like``."""
        latest_model = newest_model(read_table(spark, data_dir, "saved_models"))
        if latest_model is None:
            return cls(None)
        terms_df = read_table(spark, data_dir, "model_terms")
        intercepts = {latest_model.model_id: latest_model.intercept}
        return cls(
            latest_model.model_id, AdditiveModels.prepare(intercepts, terms_df, like)
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self.models is None:
            return with_decisions(
                rows.where(F.lit(False)).withColumn(PROBABILITY, F.lit(0.0))
            )
        return with_decisions(self.models.score(rows, {self.model_id: PROBABILITY}))

    def sign(self, predictions_df: DataFrame) -> DataFrame:
        """Add a ``model_id`` column identifying the model that made the predictions."""
        return predictions_df.withColumn("model_id", F.lit(self.model_id).cast("long"))


def score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every uploaded loan with the latest saved model.

    Writes the input and prediction columns to the ``predictions`` table, partitioned by upload.
    """
    uploads_df = read_table(spark, data_dir, "upload_rows")
    model = ServedModel.load(spark, data_dir, uploads_df)
    predictions_df = Outputs(spark, output_dir).publish(
        "predictions", model(uploads_df), ["upload_id"]
    )
    return model.sign(predictions_df).select(
        "row_id", "upload_id", OUTCOME, "model_id", PROBABILITY, DECISION, THRESHOLD
    )


def score_with_outside_model(
    spark: SparkSession, data_dir: str, model: ExternalModel | None = None
) -> DataFrame:
    """Score every uploaded loan with an external (non-Spark) model, keeping all input columns.

    The model receives every column unmodified, excluding the ids and the outcome. ``model``
    defaults to an export of the latest saved model.
    """
    uploads_df = read_table(spark, data_dir, "upload_rows")
    if model is None:
        latest_model = newest_model(read_table(spark, data_dir, "saved_models"))
        if latest_model is None:
            return ServedModel(None)(uploads_df)
        terms_df = read_table(spark, data_dir, "model_terms")
        model = export_model(
            latest_model.intercept,
            terms_df.where(F.col("model_id") == latest_model.model_id),
        )
    feature_columns = uploads_df.drop("row_id", "upload_id", OUTCOME).columns
    return with_decisions(
        score_with_model(uploads_df, model, feature_columns, PROBABILITY)
    )


def upload_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each upload's predictions, with classification metrics where it has outcomes."""
    uploads_df = read_table(spark, data_dir, "upload_rows")
    predictions_df = ServedModel.load(spark, data_dir, uploads_df)(uploads_df)
    return summarize(predictions_df, "upload_id").select("upload_id", *SUMMARY_COLUMNS)


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on all uploads and count disagreements with the latest model."""
    uploads_df = read_table(spark, data_dir, "upload_rows")
    terms_df = read_table(spark, data_dir, "model_terms")
    saved_models_df = filter_model_files(read_table(spark, data_dir, "saved_models"))
    model_rows = saved_models_df.select("model_id", "intercept").toLocalIterator()
    comparison_df = create_literal_df(
        spark,
        [],
        "model_id bigint, in_service boolean, approved_rate double, n_disagreements bigint,"
        " accuracy double, logloss double",
    )
    served_model = None
    while intercepts := dict(islice(model_rows, MODELS_PER_PASS)):
        if served_model is None:
            served_model = next(iter(intercepts.items()))
        else:
            # Checkpoint earlier passes so their model terms don't accumulate in one query plan.
            comparison_df = checkpoint(comparison_df)
        comparison_df = comparison_df.unionByName(
            _compare(uploads_df, terms_df, intercepts, served_model)
        )
    return comparison_df


def _compare(
    rows: DataFrame,
    terms: DataFrame,
    intercepts: Mapping[int, float],
    served_model: tuple[int, float],
) -> DataFrame:
    all_intercepts = dict([served_model, *intercepts.items()])
    score_columns = {model_id: f"_p{i}" for i, model_id in enumerate(all_intercepts)}
    outcome = F.col(OUTCOME)
    served_decision = apply_threshold(
        F.col(score_columns[served_model[0]]), APPROVAL_THRESHOLD
    )
    metric_structs = []
    for model_id in intercepts:
        probability = F.col(score_columns[model_id])
        decision = apply_threshold(probability, APPROVAL_THRESHOLD)
        metrics = F.struct(
            F.lit(model_id).cast("long").alias("model_id"),
            F.lit(model_id == served_model[0]).alias("in_service"),
            F.avg(decision).alias("approved_rate"),
            F.count_if(decision != served_decision).alias("n_disagreements"),
            F.avg(is_correct(outcome, decision)).alias("accuracy"),
            F.avg(log_loss(outcome, probability)).alias("logloss"),
        )
        metric_structs.append(metrics)
    scored_df = AdditiveModels.prepare(all_intercepts, terms, rows).score(
        rows, score_columns
    )
    return scored_df.agg(F.array(*metric_structs).alias("models")).select(
        F.inline("models")
    )
