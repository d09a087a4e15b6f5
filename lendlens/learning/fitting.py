"""Train and cross-validate candidate models together with their feature preprocessing."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.draws import draw_uniform
from lendlens.functions.names import column
from lendlens.functions.scores import is_binary_label
from lendlens.learning.blocks import Blocks
from lendlens.learning.candidates import Candidate, FitResult
from lendlens.learning.inputs import FOLD, INPUTS, FoldStatistics
from lendlens.learning.logistic import LogisticFit, smoothed_log_odds
from lendlens.learning.stages import Blend, log_odds_of
from lendlens.learning.trees import LOG_ODDS_BINS_PER_UNIT
from lendlens.operators.columns import ColumnRoles, require_columns
from lendlens.operators.sampling import oversampling_factor, class_weight, assign_fold
from lendlens.session import (
    get_max_concurrent_fits,
    configure_codegen_method_limit,
    run_concurrently,
)
from lendlens.sources.scratch import checkpoint

_PROBABILITY = "_probability"

# Partition count and size both grow with the square root of the row count: one partition for this
# many rows, ten for 100 times as many.
_SINGLE_PARTITION_MAX_ROWS = 10_000
_MAX_ROWS_PER_TASK = 1_000_000

# Approximate sample size for finding candidate split thresholds, as in Spark ML. The best splits
# are still selected using all rows.
_BINNING_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Problem:
    """A task to predict ``label`` from all other non-``key`` columns and ``derive`` outputs."""

    key: str
    label: str
    seed: int
    derive: Sequence[Transformer] = ()


@dataclass(frozen=True)
class BaseModels:
    """Candidate models fitted on the same training set.

    The models train on balanced classes, so each has a log-odds offset that restores the class
    prior. If the training set is missing a class, no model is trained: ``fitted`` is empty and
    the offsets alone predict the prior.
    """

    offsets: Mapping[str, float]
    fitted: Mapping[Candidate, Sequence[Transformer]] = field(default_factory=dict)

    def log_odds(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and a calibrated log-odds column named after each model."""
        raw_log_odds = {
            candidate.name: log_odds_of(candidate.output) for candidate in self.fitted
        }
        score_cols = [
            (raw_log_odds.get(name, F.lit(0.0)) + offset).alias(name)
            for name, offset in self.offsets.items()
        ]
        scored_df = PipelineModel(self._stages(list(self.fitted))).transform(encoded_df)
        return scored_df.select(*keep, *score_cols)

    def model(
        self, blend: LogisticFit, preprocessing: Sequence[Transformer] = ()
    ) -> PipelineModel:
        """Build a persistable pipeline that sums the weighted log-odds of the models in ``blend``."""
        selected = [
            candidate for candidate in self.fitted if candidate.name in blend.weights
        ]
        offset = sum(
            weight * self.offsets[name] for name, weight in blend.weights.items()
        )
        blend_stage = Blend(
            inputCols=[candidate.output for candidate in selected],
            weights=[blend.weights[candidate.name] for candidate in selected],
            intercept=blend.intercept + offset,
            outputCol=_PROBABILITY,
        )
        return PipelineModel(
            [*(preprocessing if selected else ()), *self._stages(selected), blend_stage]
        )

    def _stages(self, candidates: Sequence[Candidate]) -> list[Transformer]:
        return [stage for candidate in candidates for stage in self.fitted[candidate]]


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows, checkpointed once and reused across all fits and folds."""

    rows: DataFrame
    problem: Problem
    statistics: FoldStatistics

    @classmethod
    def store(
        cls,
        df: DataFrame,
        problem: Problem,
        n_folds: int = 5,
        fold: Column | None = None,
    ) -> TrainingData:
        """Derive features, compute per-fold statistics and checkpoint the labelled rows.

        Folds are assigned randomly by default. Estimators sample by row position, so the rows are
        hash-partitioned and sorted by key, with a partition count based only on the row count.
        This makes the model independent of the input layout and the cluster size.
        """
        configure_codegen_method_limit(df.sparkSession)
        key, label = problem.key, problem.label
        labelled_df = require_columns(df, [key, label]).where(
            is_binary_label(F.col(label))
        )
        derived_df = PipelineModel(list(problem.derive)).transform(labelled_df)
        roles = ColumnRoles.of(derived_df, without=[key, label, FOLD])
        fold = assign_fold(key, n_folds, problem.seed) if fold is None else fold
        train_df = derived_df.withColumn(FOLD, fold)
        row_counts = {
            (f, int(y)): n
            for f, y, n in train_df.groupBy(FOLD, label).count().collect()
        }
        statistics = FoldStatistics.of(train_df, roles, label, n_folds, row_counts)
        partitioned_df = statistics.with_evidence(train_df).repartition(
            n_tasks(sum(row_counts.values())), key
        )
        return cls(
            checkpoint(partitioned_df.sortWithinPartitions(key)), problem, statistics
        )

    def cross_validate(self, candidates: Sequence[Candidate]) -> DataFrame:
        """Return each row's key, label, fold and out-of-fold log-odds.

        The result has one score column per candidate, so stacking does not require a join.
        """
        folds = range(self.statistics.n_folds)

        def score_fold(fold: int, base_models: BaseModels) -> DataFrame:
            holdout_df = self.rows.where(F.col(FOLD) == fold)
            encoded_df = holdout_df.withColumn(INPUTS, self.statistics.inputs(fold))
            return base_models.log_odds(
                encoded_df, [self.problem.key, self.problem.label, FOLD]
            )

        scoring_jobs = [
            partial(score_fold, *pair)
            for pair in zip(folds, self._fit(candidates, folds))
        ]
        scores_df = reduce(
            DataFrame.union, run_concurrently(self.rows.sparkSession, scoring_jobs)
        )
        return checkpoint(scores_df).coalesce(
            n_tasks(sum(self.statistics.sizes.values()))
        )

    def fit_model(
        self, candidates: Sequence[Candidate], blend: LogisticFit
    ) -> PipelineModel:
        """Fit the candidates used by ``blend`` on the full training set."""
        (base_models,) = self._fit(
            [c for c in candidates if c.name in blend.weights], [None]
        )
        return base_models.model(
            blend, [*self.problem.derive, self.statistics.encoder()]
        )

    def _fit(
        self, candidates: Sequence[Candidate], holdout_folds: Sequence[int | None]
    ) -> list[BaseModels]:
        """Fit every candidate once per holdout fold, with per-fold encoding and class balancing."""
        spark = self.rows.sparkSession
        fit_groups = defaultdict(list)
        for candidate in candidates:
            fit_groups[candidate.team].append(candidate)
        fit_jobs = [
            partial(self._fit_without, f, candidates, list(fit_groups.values()))
            for f in holdout_folds
        ]
        return run_concurrently(
            spark,
            fit_jobs,
            math.ceil(get_max_concurrent_fits(spark) / max(len(fit_groups), 1)),
        )

    def _fit_without(
        self,
        holdout_fold: int | None,
        candidates: Sequence[Candidate],
        fit_groups: Sequence[Sequence[Candidate]],
    ) -> BaseModels:
        spark = self.rows.sparkSession
        n_features = len(self.statistics.roles.columns)
        class_counts = self._class_sizes(holdout_fold)
        if len(class_counts) < 2:
            prior = smoothed_log_odds(class_counts[1], class_counts[0])
            return BaseModels({candidate.name: prior for candidate in candidates})
        encoded_df = self._encoded(holdout_fold, class_counts)
        train_df = encoded_df.withColumn(INPUTS, array_to_vector(F.col(INPUTS)))
        seed = self.problem.seed
        blocks = Blocks(encoded_df, INPUTS)
        sources = [
            blocks if group[0].reads_blocks else train_df for group in fit_groups
        ]
        # Caching the DataFrame is only worth the storage when more than one group reads it.
        if sources.count(train_df) > 1:
            train_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if blocks in sources:
                blocks.cache()
            fit_jobs = [
                partial(g[0].fit_team, g, source, n_features, seed)
                for g, source in zip(fit_groups, sources)
            ]
            group_results = run_concurrently(
                spark, fit_jobs, get_max_concurrent_fits(spark)
            )
            fit_results = dict(zip(chain(*fit_groups), chain(*group_results)))
            offsets = _calibration_offsets(
                train_df, class_counts[1], {c: fit_results[c] for c in candidates}
            )
            return BaseModels(offsets, {c: fit_results[c].stages for c in candidates})
        finally:
            blocks.unpersist()
            train_df.unpersist()

    def _class_sizes(self, holdout_fold: int | None) -> Counter[int]:
        class_counts = Counter()
        for (fold, label), n_rows in self.statistics.sizes.items():
            if fold != holdout_fold:
                class_counts[label] += n_rows
        return class_counts

    def _encoded(
        self, holdout_fold: int | None, class_counts: Mapping[int, int]
    ) -> DataFrame:
        """Filter out the holdout fold and select the columns that estimators train on."""
        key, label = self.problem.key, self.problem.label
        uniform_draw = draw_uniform(key, self.problem.seed, "cuts")
        return self.rows.where(~F.col(FOLD).eqNullSafe(holdout_fold)).select(
            F.col(label).cast("double").alias("label"),
            class_weight(label, class_counts).alias("weight"),
            oversampling_factor(key, label, class_counts, self.problem.seed).alias(
                "copies"
            ),
            (uniform_draw < _BINNING_SAMPLE_ROWS / sum(class_counts.values())).alias(
                "places_cuts"
            ),
            self.statistics.input_values(holdout_fold).alias(INPUTS),
        )


def n_tasks(n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` training rows."""
    sqrt_partitions = round(math.sqrt(n_rows / _SINGLE_PARTITION_MAX_ROWS))
    return max(sqrt_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK), 1)


def single_model_blend(name: str) -> LogisticFit:
    """Return a blend that passes one model's log-odds through unchanged."""
    return LogisticFit(0.0, {name: 1.0})


def predict(
    model: PipelineModel, rows: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the model's predicted probability of label 1 to ``rows``. It is never null."""
    # Back up the input columns, since stages may drop them or add intermediate columns.
    backup_cols = {
        f"_kept_{i}": name for i, name in enumerate(rows.columns) if name != output_col
    }
    scored_df = model.transform(
        rows.withColumns({backup: column(name) for backup, name in backup_cols.items()})
    )
    return scored_df.select(*backup_cols, _PROBABILITY).toDF(
        *backup_cols.values(), output_col
    )


def train(df: DataFrame, problem: Problem, candidate: Candidate) -> PipelineModel:
    """Fit one candidate on all labelled rows."""
    return TrainingData.store(df, problem).fit_model(
        [candidate], single_model_blend(candidate.name)
    )


def _calibration_offsets(
    encoded_df: DataFrame, n_positive: int, fit_results: Mapping[Candidate, FitResult]
) -> dict[str, float]:
    """Find the log-odds offset that matches each model's mean probability to the positive rate.

    Offsets are solved on a log-odds histogram with a few hundred bins per model. Histograms that
    were not produced during fitting are computed in a single pass.
    """
    histograms = {
        candidate.name: dict(fit.counts or {}) for candidate, fit in fit_results.items()
    }
    if unscored := [
        candidate for candidate, fit in fit_results.items() if fit.counts is None
    ]:
        scored_df = PipelineModel(
            [stage for c in unscored for stage in fit_results[c].stages]
        ).transform(encoded_df)
        bin_cols = [
            F.rint(log_odds_of(c.output) * LOG_ODDS_BINS_PER_UNIT).alias(c.name)
            for c in unscored
        ]
        bin_counts_df = (
            scored_df.unpivot([], bin_cols, "name", "bin")
            .groupBy("name", "bin")
            .count()
        )
        for name, center, n_rows in bin_counts_df.collect():
            histograms[name][center] = n_rows
    offsets = {}
    offset_grid = np.linspace(-25, 25, 2501)
    for name, histogram in histograms.items():
        centers, n_rows = map(np.array, zip(*sorted(histogram.items())))
        expected_positives = n_rows @ (
            1
            / (1 + np.exp(-np.add.outer(centers / LOG_ODDS_BINS_PER_UNIT, offset_grid)))
        )
        offsets[name] = float(np.interp(n_positive, expected_positives, offset_grid))
    return offsets
