"""Run the pipeline from raw applications to an evaluated model, versioning each stage's table.

Each persisted stage records its lineage and is up to date only while its source is the latest
version of the upstream stage. Rerunning a workflow on the same output directory therefore resumes
at the first incomplete or stale stage, and keeps all earlier versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.learning.candidates import QUICK_SEARCH, Candidate, Linear
from lendlens.learning.fitting import predict, train
from lendlens.loans import APPLICATION_ID, OUTCOME
from lendlens.operators.columns import swap_columns
from lendlens.operators.drift import compare_tables, drift_verdict
from lendlens.plans.cleaning import decided_applications, usable_stored_loans
from lendlens.plans.drills import get_swap_pair
from lendlens.plans.features import SUBSETS, add_features, assign_train_holdout
from lendlens.plans.scoring import make_model_scorer
from lendlens.plans.training import (
    build_approval_problem,
    get_model_folder,
    select_model,
    assign_train_test_split,
)
from lendlens.session import configure_codegen_method_limit
from lendlens.sources import files
from lendlens.sources.outputs import Outputs
from lendlens.sources.run_log import append_run
from lendlens.sources.tables import read_table, resolve_table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A completed stage's table. ``source`` identifies its content to downstream stages."""

    outputs: Outputs
    name: str
    version: int
    source: str
    rows: DataFrame

    def then(self, name: str, step: Callable[[DataFrame], DataFrame]) -> Stage:
        """Return the next stage, applying ``step`` and saving the result if missing or stale."""
        self.outputs.table(name).refresh(self.source, lambda: step(self.rows))
        return Stage.newest(self.outputs, name)

    @classmethod
    def newest(cls, outputs: Outputs, name: str) -> Stage:
        """Load the latest persisted version of a table."""
        version = outputs.table(name).version()
        log.info("Stage %s is at %s", name, version.path)
        return cls(
            outputs, name, version.number, version.path, version.read(outputs.spark)
        )


def training_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] = QUICK_SEARCH,
    sample_rows: int | None = None,
) -> DataFrame:
    """Clean the applications, build features and select a model, resuming any interrupted run.

    Returns every application with the last stage it reached. Those that reached the feature stage
    also have their subset and the best model's predicted probability.
    """
    outputs = Outputs(spark, output_dir)
    raw = _load_applications_stage(outputs, data_dir)
    explored = raw.then("explored_loans", decided_applications)
    training, holdout = _split_train_holdout(
        explored.then("model_loans", usable_stored_loans)
    )
    model = _get_or_train_best_model(training, candidates, sample_rows)

    subsets_df = training.rows.withColumn(
        "subset", assign_train_test_split(APPLICATION_ID)
    ).unionByName(holdout.rows.withColumn("subset", F.lit("holdout")))
    scored_df = predict(model, subsets_df).select(
        APPLICATION_ID, "subset", "probability"
    )
    stage_reached = (
        F.when(F.isnotnull("subset"), "features")
        .when(F.isnotnull(OUTCOME), "explored")
        .otherwise("raw")
    )
    return (
        raw.rows.select(APPLICATION_ID)
        .join(explored.rows.select(APPLICATION_ID, OUTCOME), APPLICATION_ID, "left")
        .join(scored_df, APPLICATION_ID, "left")
        .select(
            APPLICATION_ID,
            stage_reached.alias("reached"),
            OUTCOME,
            "subset",
            "probability",
        )
    )


def versioned_stage_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Version each stage's table and record the lineage of a training run and a drift simulation.

    The training run fits a linear model; the monitoring run uses it to score the holdout set and a
    perturbed copy, then measures the drift between them. Both are appended to the run log. Returns
    one row per run and upstream table, with that table's version and size. No table versions are
    added if the source applications are unchanged.
    """
    outputs = Outputs(spark, output_dir)
    raw = _load_applications_stage(outputs, data_dir).then(
        "raw_applications", lambda df: df
    )
    explored = raw.then("explored_loans", decided_applications)
    usable = explored.then("model_loans", usable_stored_loans)
    training, holdout = _split_train_holdout(usable)
    perturbed = holdout.then(
        "changed_holdout", lambda df: swap_columns(df, *get_swap_pair(df))
    )

    model = train(
        training.rows, build_approval_problem(APPLICATION_ID), Linear("linear")
    )
    saved_version = get_model_folder(outputs).save(
        model, name="linear", source=training.source
    )
    scorer = make_model_scorer(model)
    distances_df = compare_tables(
        scorer(holdout.rows), scorer(perturbed.rows), loans.MONITORED_COLUMNS
    )
    drift_metrics = (
        distances_df.agg(*drift_verdict()).drop("dataset_drift").first().asDict()
    )

    lineage_dfs = []
    for run_kind, inputs, metrics in (
        ("training", [training], {}),
        ("monitoring", [holdout, perturbed], drift_metrics),
    ):
        stages = [raw, explored, usable, *inputs]
        versions = {f"{stage.name}_version": stage.version for stage in stages}
        params = {"run_kind": run_kind, "dataset_path": inputs[0].source, **versions}
        append_run(
            spark, outputs.path, params, metrics, {"model_path": saved_version.path}
        )
        lineage_dfs += [_build_lineage_record(run_kind, stage) for stage in stages]
    return reduce(DataFrame.unionByName, lineage_dfs)


def _load_applications_stage(outputs: Outputs, data_dir: str) -> Stage:
    spark = outputs.spark
    configure_codegen_method_limit(spark)
    source = files.fingerprint(
        spark, resolve_table_path(spark, data_dir, "applications")
    )
    return Stage(
        outputs, "applications", 0, source, read_table(spark, data_dir, "applications")
    )


def _split_train_holdout(usable: Stage) -> list[Stage]:
    """Return the training and holdout feature stages, writing both in one pass if needed."""
    outputs, df = usable.outputs, usable.rows
    if not all(outputs.table(name).made_from(usable.source) for name in SUBSETS):
        subset = assign_train_holdout(df, APPLICATION_ID, df.count())
        features_df = add_features(df).withColumn("subset", subset)
        outputs.publish_split(
            "feature_rows", features_df, "subset", SUBSETS, source=usable.source
        )
    return [Stage.newest(outputs, name) for name in SUBSETS]


def _get_or_train_best_model(
    training: Stage, candidates: Sequence[Candidate], sample_rows: int | None
) -> PipelineModel:
    """Run a model search, or reuse a completed one with the same data and parameters."""
    outputs = training.outputs
    cache_key = repr((training.source, list(candidates), sample_rows))
    searches = outputs.folder("model_search")
    cached_search = searches.made_from(cache_key)
    if cached_search:
        return get_model_folder(outputs).load(cached_search.manifest["model_version"])
    with searches.new_version(source=cache_key) as version:
        run = select_model(
            training.rows,
            APPLICATION_ID,
            training.source,
            outputs,
            candidates,
            sample_rows,
        )
        version.manifest.update(run_id=run.run_id, model_version=run.model_version)
    return run.model


def _build_lineage_record(run_kind: str, stage: Stage) -> DataFrame:
    return stage.rows.select(
        F.lit(run_kind).alias("run_kind"),
        F.lit(stage.name).alias("table_name"),
        F.lit(stage.version).alias("version"),
        F.count("*").alias("n_rows"),
        F.lit(len(stage.rows.columns)).alias("n_columns"),
    )
