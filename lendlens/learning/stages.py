"""Custom Spark ML pipeline stages. They only build expressions and are saved with the model."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.scores import sigmoid
from lendlens.learning.networks import predict_log_odds
from lendlens.learning.trees import PROBABILITY_EPSILON, sum_leaf_values


class PersistableTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for transformers whose state is saved and loaded through their Params."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._set(**settings)


class Blend(PersistableTransformer, HasInputCols, HasOutputCol):
    """Combines classifier outputs into one probability using a weighted sum of their log-odds."""

    weights = Param(
        Params._dummy(), "weights", "the weight of each classifier's log-odds"
    )
    intercept = Param(Params._dummy(), "intercept", "added to the weighted log-odds")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_weights = zip(
            self.getInputCols(), self.getOrDefault(self.weights), strict=True
        )
        terms = (weight * log_odds_of(name) for name, weight in col_weights)
        log_odds = sum(terms, F.lit(self.getOrDefault(self.intercept)))
        return dataset.withColumn(self.getOutputCol(), sigmoid(log_odds))


class TreeEnsemble(PersistableTransformer, HasInputCol, HasOutputCol):
    """Predicts class probabilities from a feature vector using boosted or averaged trees."""

    trees = Param(
        Params._dummy(), "trees", "each tree's levels of splits and its leaves' values"
    )
    boosted = Param(
        Params._dummy(), "boosted", "whether the values add up to half the log-odds"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)
        leaf_sum = sum_leaf_values(trees, self.getInputCol())
        p = (
            sigmoid(2 * leaf_sum)
            if self.getOrDefault(self.boosted)
            else leaf_sum / len(trees)
        )
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(F.array(1 - p, p))
        )


class Network(PersistableTransformer, HasInputCol, HasOutputCol):
    """Predicts class probabilities from a feature vector using a neural network or linear model."""

    layers = Param(
        Params._dummy(), "layers", "each layer's weights by input, then its biases"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p = sigmoid(
            predict_log_odds(self.getOrDefault(self.layers), self.getInputCol())
        )
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(F.array(1 - p, p))
        )


def log_odds_of(probability_col: str) -> Column:
    """Return the log-odds of class 1 from a probability vector, clipped to stay finite."""
    p = vector_to_array(F.col(probability_col))[1]
    clipped = F.greatest(
        F.least(p, F.lit(1 - PROBABILITY_EPSILON)), F.lit(PROBABILITY_EPSILON)
    )
    return -F.log(1 / clipped - 1)
