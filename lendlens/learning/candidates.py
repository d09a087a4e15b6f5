"""Candidate classifier families for model selection. All train on balanced classes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.learning import networks, trees
from lendlens.learning.blocks import Blocks, PackedRows
from lendlens.learning.inputs import INPUTS
from lendlens.learning.stages import Network, TreeEnsemble

Rows = DataFrame | Blocks


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier and, if available, a histogram of its log-odds on the training rows."""

    stages: list[Transformer]
    counts: Mapping[int, int] | None = None


@dataclass(frozen=True)
class Candidate(ABC):
    """A classifier with fixed hyperparameters.

    The part of ``name`` before the first underscore identifies the model family.
    """

    name: str

    # Whether ``fit`` also accepts training data packed as ``Blocks``.
    reads_blocks = False

    @property
    def output(self) -> str:
        """The name of the output column for class probabilities."""
        return f"_classes_{self.name}"

    @property
    def team(self) -> Hashable:
        """The grouping key for candidates that share passes over the data in ``fit_team``."""
        return self

    @abstractmethod
    def fit(self, rows: Rows, n_features: int, seed: int) -> list[Transformer]:
        """Fit on rows with ``label``, ``weight``, ``copies``, ``places_cuts`` and features."""

    def fit_team(
        self, candidates: Sequence[Candidate], rows: Rows, n_features: int, seed: int
    ) -> list[FitResult]:
        """Fit a group of candidates that share this candidate's ``team`` key."""
        return [
            FitResult(candidate.fit(rows, n_features, seed)) for candidate in candidates
        ]

    def _columns(self) -> dict[str, str]:
        return {
            "featuresCol": INPUTS,
            "probabilityCol": self.output,
            "rawPredictionCol": f"_raw_{self.name}",
            "predictionCol": f"_label_{self.name}",
        }


@dataclass(frozen=True)
class TreeCandidate(Candidate):
    """A decision tree ensemble. Multiple ensembles can be trained in the same passes."""

    reads_blocks = True

    @property
    def team(self) -> Hashable:
        return TreeCandidate

    @property
    def _cutting(self) -> Hashable:
        """The binning strategy key. Ensembles with equal keys share the same ``_cuts``."""
        return "quantiles"

    def fit(self, rows: Rows, n_features: int, seed: int) -> list[Transformer]:
        return self.fit_team([self], rows, n_features, seed)[0].stages

    def fit_team(
        self,
        candidates: Sequence[TreeCandidate],
        rows: Rows,
        n_features: int,
        seed: int,
    ) -> list[FitResult]:
        by_strategy = {candidate._cutting: candidate for candidate in candidates}
        thresholds = {
            strategy: candidate._cuts(rows, n_features, seed)
            for strategy, candidate in by_strategy.items()
        }
        ensembles = [
            candidate._growths(thresholds[candidate._cutting], seed)
            for candidate in candidates
        ]
        histograms = trees.fit_ensembles(_as_blocks(rows), ensembles)
        return [
            FitResult([candidate._model(builders)], hist)
            for candidate, builders, hist in zip(candidates, ensembles, histograms)
        ]

    def _cuts(self, rows: Rows, n_features: int, seed: int) -> list[np.ndarray]:
        """Compute each feature's ascending split thresholds from quantiles of the sampled rows."""

        def extract_sample(block: PackedRows) -> np.ndarray:
            row_order = block.extra("places_cuts")
            indices = np.flatnonzero(row_order)
            sort_keys = row_order[indices], np.full(len(indices), block.place[0])
            return np.vstack(
                [*sort_keys, block.extra("weight")[indices], block.inputs(indices)]
            )

        # Sum the weights in the original row order, because rounding affects quantile ties.
        sample = np.hstack(_as_blocks(rows).map(extract_sample).collect())
        weights, *features = sample[2:, np.lexsort(sample[:2])]
        return [trees.quantile_cuts(values, weights) for values in features]

    @abstractmethod
    def _growths(
        self, thresholds: Sequence[np.ndarray], seed: int
    ) -> list[trees.TreeBuilder]:
        """Create the untrained tree builders for this ensemble."""

    def _model(self, builders: Sequence[trees.TreeBuilder]) -> TreeEnsemble:
        return TreeEnsemble(
            inputCol=INPUTS,
            outputCol=self.output,
            trees=[tree for builder in builders for tree in builder.trees()],
            boosted=isinstance(builders[0], trees.Boosting),
        )


@dataclass(frozen=True)
class BoostedTrees(TreeCandidate):
    """Gradient-boosted decision trees."""

    max_depth: int = 3
    learning_rate: float = 0.25
    n_trees: int = 20

    def _growths(
        self, thresholds: Sequence[np.ndarray], seed: int
    ) -> list[trees.TreeBuilder]:
        boosting_params = {"n_trees": self.n_trees, "rate": self.learning_rate}
        return [
            trees.Boosting(thresholds, self.max_depth, min_rows=20, **boosting_params)
        ]


@dataclass(frozen=True)
class RandomForest(TreeCandidate):
    """Trees trained on bootstrap samples, with each split chosen from a random feature subset."""

    max_depth: int = 8
    n_trees: int = 30

    _tree = trees.BootstrapTree

    def _growths(
        self, thresholds: Sequence[np.ndarray], seed: int
    ) -> list[trees.TreeBuilder]:
        return [
            self._tree(thresholds, self.max_depth, min_rows=10, seed=(seed, tree_index))
            for tree_index in range(self.n_trees)
        ]


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006).

    Split thresholds are sampled up front, and each becomes a binary feature. A forest without
    bootstrapping then picks each split from a new random subset of them, so thresholds are never
    optimised. Half the thresholds span the feature's full range, including the tails, and half lie
    within two standard deviations of its mean.
    """

    cuts_per_input: int = 12

    _tree = trees.RandomCutTree

    @property
    def _cutting(self) -> Hashable:
        return "random", self.cuts_per_input

    def cut_points(self, rows: Rows, seed: int) -> np.ndarray:
        """Sample split thresholds as a matrix of shape (cuts_per_input, n_features)."""
        moments = _as_blocks(rows).moments()
        low = moments.low
        high = moments.high
        mean = moments.mean
        std = moments.std()
        rng = np.random.default_rng(seed)
        n_full_range = self.cuts_per_input // 2

        def sample_stratified(
            n_thresholds: int, start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            strata = np.arange(n_thresholds)[:, None] + rng.random(
                (n_thresholds, len(start))
            )
            return start + (end - start) * strata / n_thresholds

        central_range = np.maximum(low, mean - 2 * std), np.minimum(
            high, mean + 2 * std
        )
        return np.vstack(
            [
                sample_stratified(n_full_range, low, high),
                sample_stratified(self.cuts_per_input - n_full_range, *central_range),
            ]
        )

    def _cuts(self, rows: Rows, n_features: int, seed: int) -> list[np.ndarray]:
        return list(np.sort(self.cut_points(rows, seed).T))


@dataclass(frozen=True)
class NetworkCandidate(Candidate):
    """A model of dense layers, trained by gradient-based minimisation of the log loss."""

    reads_blocks = True

    def fit(self, rows: Rows, n_features: int, seed: int) -> list[Transformer]:
        layers = [layer.tolist() for layer in self._layers(rows, n_features, seed)]
        return [Network(inputCol=INPUTS, outputCol=self.output, layers=layers)]

    def fit_team(
        self,
        candidates: Sequence[NetworkCandidate],
        rows: Rows,
        n_features: int,
        seed: int,
    ) -> list[FitResult]:
        def build_fit_result(model: Network) -> FitResult:
            layers = list(map(np.array, model.getOrDefault(model.layers)))
            return FitResult(
                [model], networks.compute_log_odds_histogram(_as_blocks(rows), layers)
            )

        return [
            build_fit_result(*candidate.fit(rows, n_features, seed))
            for candidate in candidates
        ]

    @abstractmethod
    def _layers(self, rows: Rows, n_features: int, seed: int) -> networks.Layers:
        """Train the model and return the weights of each layer."""


@dataclass(frozen=True)
class NeuralNet(NetworkCandidate):
    """A feed-forward network that balances classes by weighting minority rows by ``copies``."""

    hidden_layers: tuple[int, ...] = (8,)
    n_iterations: int = 30

    def _layers(self, rows: Rows, n_features: int, seed: int) -> networks.Layers:
        layer_sizes = [n_features, *self.hidden_layers, 2]
        initial_weights = _initial_weights(rows.sparkSession, layer_sizes, seed)
        return networks.fit_network(
            _as_blocks(rows),
            layer_sizes,
            initial_weights,
            self.n_iterations,
            tolerance=1e-6,
        )


@dataclass(frozen=True)
class Linear(NetworkCandidate):
    """Logistic regression with L2 (ridge) regularisation."""

    penalty: float = 0.003

    def _layers(self, rows: Rows, n_features: int, seed: int) -> networks.Layers:
        return networks.fit_linear(
            _as_blocks(rows), self.penalty, max_steps=40, tolerance=1e-5
        )


def _as_blocks(rows: Rows) -> Blocks:
    return rows if isinstance(rows, Blocks) else Blocks(rows, INPUTS)


def _initial_weights(
    spark: SparkSession, layer_sizes: list[int], seed: int
) -> np.ndarray:
    """Return the random initial weights that Spark ML would use for this network."""
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), layer_sizes[0]))
    dummy_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit(0.0), zeros)
        .toDF("label", "features")
    )
    untrained_model = MultilayerPerceptronClassifier(
        layers=layer_sizes, maxIter=0, seed=seed
    ).fit(dummy_df)
    return untrained_model.weights.toArray()


def fit_without_summary(estimator: Estimator, df: DataFrame) -> Transformer:
    """Fit the estimator and, on Spark 4.1, drop the model's training summary.

    The summary references the session and is serialised with the model into every scoring task. In
    Spark 4.1 this fails with "Task not serializable" once the session has used ``observe``.
    """
    model = estimator.fit(df)
    # setSummary is a private API, so only call it on the version known to need this workaround.
    if df.sparkSession.version.startswith("4.1."):
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


# One model per family, plus a second boosted model because that family usually performs best.
QUICK_SEARCH = (
    BoostedTrees("boost_1"),
    BoostedTrees("boost_2", max_depth=2, learning_rate=0.35),
    RandomForest("forest_1"),
    ExtraTrees("extra_1"),
    NeuralNet("net_1"),
    Linear("linear_1"),
)

# Twenty larger models, for datasets where the extra accuracy justifies the training time.
FULL_SEARCH = (
    *(
        BoostedTrees(f"boost_depth{depth}_{n_trees}", depth, learning_rate, n_trees)
        for depth in (3, 5, 7)
        for learning_rate, n_trees in ((0.2, 50), (0.1, 100), (0.05, 200))
    ),
    *(
        NeuralNet(f"net_{width}x{n_layers}", (width,) * n_layers, n_iterations=200)
        for width in (16, 32, 64)
        for n_layers in (1, 2)
    ),
    RandomForest("forest_depth10", max_depth=10, n_trees=100),
    RandomForest("forest_depth14", max_depth=14, n_trees=50),
    ExtraTrees("extra_depth14", max_depth=14, n_trees=50, cuts_per_input=32),
    Linear("linear_firm"),
    Linear("linear_loose", penalty=1e-5),
)
