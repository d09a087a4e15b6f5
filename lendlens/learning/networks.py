"""Train feed-forward networks, treating the linear model as a network with no hidden layers.

On each pass, tasks compute the loss and gradient of their blocks with a few matrix products, and
Spark sums the results. Training is full-batch; oversampled rows are weighted, not duplicated.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.learning.blocks import Blocks, PackedRows, to_transposed_matrix
from lendlens.learning.descent import minimize
from lendlens.learning.trees import log_odds_histogram

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a batch of float64 features fits in the CPU cache.
_BATCH_ROWS = 2**12

# Each layer is a matrix with one row of weights per input and a final row of biases. The last
# layer outputs log-odds.
Layers = Sequence[np.ndarray]


def fit_linear(
    blocks: Blocks, penalty: float, max_steps: int, tolerance: float
) -> Layers:
    """Minimise the weighted mean log loss plus half ``penalty`` times the squared weights."""
    negative_weight, positive_weight = _sum_weights_by_label(blocks, "weight")
    moments = blocks.moments(weighted=True)
    std = moments.std()
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    # Optimise in standardised feature space, which converges in fewer steps.
    def unpack_layers(params: np.ndarray) -> Layers:
        weights = params[:-1] * scale
        return [np.r_[weights, params[-1] - weights @ moments.mean][:, None]]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, (layer_grad,) = _mean_loss_and_gradient(
            blocks, unpack_layers(params), "weight", negative_weight + positive_weight
        )
        weights = params[:-1] * scale
        weight_grad = layer_grad[:-1, 0]
        bias_grad = layer_grad[-1, 0]
        gradient = np.r_[
            (weight_grad - bias_grad * moments.mean + penalty * weights) * scale,
            bias_grad,
        ]
        return loss + penalty / 2 * weights @ weights, gradient

    initial_params = np.r_[
        np.zeros_like(std), math.log(positive_weight / negative_weight)
    ]
    return unpack_layers(minimize(objective, initial_params, max_steps, tolerance))


def fit_network(
    blocks: Blocks,
    layer_sizes: Sequence[int],
    initial_params: np.ndarray,
    max_steps: int,
    tolerance: float,
) -> Layers:
    """Minimise mean log loss on oversampled rows, from initial weights with an output per class."""
    n_copies = _sum_weights_by_label(blocks, "copies").sum()
    end_offsets = np.cumsum(
        [(n_in + 1) * n_out for n_in, n_out in pairwise(layer_sizes)]
    )

    def unpack_layers(params: np.ndarray) -> Layers:
        *hidden, output = (
            flat.reshape(-1, n)
            for flat, n in zip(np.split(params, end_offsets), layer_sizes[1:])
        )
        return [*hidden, np.diff(output)]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, (*hidden_grads, output_grad) = _mean_loss_and_gradient(
            blocks, unpack_layers(params), "copies", n_copies
        )
        return loss, np.concatenate(
            [*hidden_grads, np.c_[-output_grad, output_grad]], axis=None
        )

    return unpack_layers(minimize(objective, initial_params, max_steps, tolerance))


def compute_log_odds_histogram(blocks: Blocks, layers: Layers) -> Counter[int]:
    """Compute the ``log_odds_histogram`` of the predictions for all rows in one pass."""

    def compute_block_histogram(block: PackedRows) -> Counter[int]:
        return log_odds_histogram(
            _sigmoid(_forward_pass(layers, block.inputs())[-1][0])
        )

    return blocks.add_up(compute_block_histogram)


def predict_log_odds(
    layers: Sequence[Sequence[Sequence[float]]], features_col: str
) -> Column:
    """Return the log-odds that the fitted layers predict for a feature vector column."""
    layer_arrays = [np.array(layer)[..., None] for layer in layers]

    def score_batch(vectors: pa.Array) -> pa.Array:
        x = to_transposed_matrix(vectors)
        for i, layer in enumerate(layer_arrays):
            # Avoid a matrix product, whose rounding depends on the row's position in the batch.
            x = sum(map(np.multiply, layer, _sigmoid(x) if i else x), layer[-1])
        return pa.array(x[0])

    return F.arrow_udf(score_batch, "double")(vector_to_array(F.col(features_col)))


def _sum_weights_by_label(blocks: Blocks, weight_col: str) -> np.ndarray:
    """Sum the sample weights for each label in one pass."""
    return blocks.add_up(
        lambda block: np.eye(2)[block.label] * block.extra(weight_col).sum()
    )


def _mean_loss_and_gradient(
    blocks: Blocks, layers: Layers, weight_col: str, total_weight: float
) -> tuple[float, Layers]:
    """Compute the weighted mean log loss and its per-layer gradients in one pass."""

    def aggregate_block(block: PackedRows) -> np.ndarray:
        weights = block.extra(weight_col)
        batches = (
            slice(start, start + _BATCH_ROWS)
            for start in range(0, block.n_rows, _BATCH_ROWS)
        )
        return sum(
            _sum_loss_and_gradient(
                layers, block.inputs(batch), block.label, weights[batch]
            )
            for batch in batches
        )

    means = blocks.add_up(aggregate_block) / total_weight
    gradients = np.split(means[1:], np.cumsum([layer.size for layer in layers]))
    return means[0], [
        grad.reshape(layer.shape) for grad, layer in zip(gradients, layers)
    ]


def _sum_loss_and_gradient(
    layers: Layers, features: np.ndarray, label: int, weights: np.ndarray
) -> np.ndarray:
    *activations, log_odds = _forward_pass(layers, features)
    sign = 1 - 2 * label
    neg_margin = sign * log_odds
    loss = (np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin)))) @ weights
    deltas = _sigmoid(neg_margin) * (sign * weights)
    gradients = []
    for i, activation in reversed(list(enumerate(activations))):
        gradients[:0] = activation @ deltas.T, deltas.sum(axis=1)
        if i:
            deltas = layers[i][:-1].dot(deltas)
            deltas *= activation
            deltas *= np.subtract(1, activation, out=activation)
    return np.concatenate([loss, *gradients], axis=None)


def _forward_pass(layers: Layers, features: np.ndarray) -> list[np.ndarray]:
    """Return each layer's input activations, followed by the output log-odds."""
    activations = [features]
    for layer in layers:
        z = layer[:-1].T @ activations[-1]
        z += layer[-1][:, None]
        activations.append(_sigmoid(z) if len(activations) < len(layers) else z)
    return activations


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, overwriting ``x``."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.divide(1, x, out=x)
