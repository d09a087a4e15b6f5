"""Native Spark ML forests. They do not share passes over the data, so they suit a single fit."""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Binarizer, ElementwiseProduct, VectorAssembler
from pyspark.sql import DataFrame

from lendlens.learning.candidates import (
    Candidate,
    ExtraTrees,
    RandomForest,
    fit_without_summary,
)
from lendlens.learning.inputs import INPUTS


@dataclass(frozen=True)
class SparkForest(RandomForest):
    """A random forest fitted by Spark ML."""

    reads_blocks = False
    fit_team = Candidate.fit_team

    @property
    def team(self) -> Hashable:
        return self

    def fit(self, df: DataFrame, n_features: int, seed: int) -> list[Transformer]:
        return [fit_without_summary(self._learner(seed), df)]

    def _learner(self, seed: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            maxDepth=self.max_depth,
            numTrees=self.n_trees,
            minInstancesPerNode=10,
            cacheNodeIds=True,
            weightCol="weight",
            seed=seed,
            **self._columns(),
        )


@dataclass(frozen=True)
class SparkExtraTrees(SparkForest, ExtraTrees):
    """Extremely randomised trees fitted by Spark ML on one binary feature per split threshold."""

    def fit(self, df: DataFrame, n_features: int, seed: int) -> list[Transformer]:
        thresholds = [
            threshold or 1.0 for threshold in self.cut_points(df, seed).ravel().tolist()
        ]
        repeated_col, ratios_col, binary_col = (
            f"_{s}_{self.name}" for s in ("repeated", "ratios", "sides")
        )
        # A ratio above 1 means the feature has its threshold's sign and a greater magnitude.
        preprocessing = [
            VectorAssembler(
                inputCols=[INPUTS] * self.cuts_per_input, outputCol=repeated_col
            ),
            ElementwiseProduct(
                scalingVec=[1 / threshold for threshold in thresholds],
                inputCol=repeated_col,
                outputCol=ratios_col,
            ),
            Binarizer(threshold=1.0, inputCol=ratios_col, outputCol=binary_col),
        ]
        estimator = (
            self._learner(seed)
            .setFeaturesCol(binary_col)
            .setBootstrap(False)
            .setMaxBins(2)
        )
        return [
            *preprocessing,
            fit_without_summary(estimator, PipelineModel(preprocessing).transform(df)),
        ]
