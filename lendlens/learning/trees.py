"""Histogram-based training of many decision trees in shared passes over compact row blocks.

Features are binned once, at one byte per value, and cached. Each pass adds one level to every
unfinished tree: tasks build histograms by node and bin, and Spark sums them per tree. Histogram
size is independent of the row count, and every split is computed from the full dataset.
"""

from __future__ import annotations

import math
import sys
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.learning.blocks import (
    CACHE_LEVEL,
    Blocks,
    PackedRows,
    reduce_partitions,
    to_transposed_matrix,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32

# Forests can predict probabilities of exactly 0 and 1, whose log-odds would be infinite.
PROBABILITY_EPSILON = 1e-4

# Resolution of the histogram of a model's log-odds on its training rows.
LOG_ODDS_BINS_PER_UNIT = 20

# Up to this many nodes, one vectorized comparison per node is faster than a lookup per row.
_SMALL_LEVEL_NODES = 16

# The membership and split bitsets for this many nodes fit in the CPU cache.
_NODE_BATCH_SIZE = 4

# A pass takes a fraction of a microsecond per row, so startup would dominate smaller tasks.
_ROWS_PER_TASK = 500_000

# Approximate number of node histograms aggregated by one reduce task.
_NODES_PER_TASK = 5_000

# Gains, and relative differences between gains, below these limits are rounding error.
_MIN_GAIN = 1e-20
_GAIN_TIE_TOLERANCE = 1e-10

# Per node: feature index, threshold and split flag. No value exceeds the threshold of a leaf.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantile_cuts(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds that divide values into ``N_BINS`` bins of similar weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= N_BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    selected = []
    target = stride = cum_weights[-1] / N_BINS
    for i in range(len(midpoints)):
        if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
            selected.append(i)
            target += stride
    return midpoints[selected]


def route_to_nodes(levels: Sequence[Level], columns: np.ndarray) -> np.ndarray:
    """Return each row's node below the last level; ``columns`` has shape (features, rows)."""
    n_rows = columns.shape[1]
    node = np.zeros(n_rows, np.uint8)
    for features, cuts, splits in levels:
        if len(features) <= _SMALL_LEVEL_NODES:
            goes_right = np.zeros(n_rows, bool)
            for i in np.flatnonzero(splits).tolist():
                goes_right |= (node == i) & (columns[features[i]] > cuts[i].item())
        else:
            node = node.astype(np.intp)
            flat_idx = _take_unchecked(features * n_rows, node)
            flat_idx += np.arange(n_rows)
            goes_right = _take_unchecked(columns, flat_idx) > _take_unchecked(
                cuts.astype(columns.dtype), node
            )
        dtype = np.min_scalar_type(2 * len(features) - 1)
        if splits.all():
            node = node.astype(dtype, copy=False) * 2 + goes_right.view(np.uint8)
        else:
            first_child = np.arange(len(splits)) + splits.cumsum() - splits
            node = _take_unchecked(first_child.astype(dtype), node) + goes_right.view(
                np.uint8
            )
    return node


def sum_leaf_values(trees: Sequence[Mapping[str, list]], features_col: str) -> Column:
    """Return a column that sums the fitted trees' leaf values for each feature vector."""
    tree_arrays = [
        (
            [tuple(map(np.array, level)) for level in tree["levels"]],
            np.array(tree["values"]),
        )
        for tree in trees
    ]

    def predict_batch(vectors: pa.Array) -> pa.Array:
        columns = to_transposed_matrix(vectors)
        total = np.zeros(len(vectors))
        for levels, values in tree_arrays:
            total += _take_unchecked(values, route_to_nodes(levels, columns))
        return pa.array(total)

    return F.arrow_udf(predict_batch, "double")(vector_to_array(F.col(features_col)))


class BinnedBlock:
    """A block of binned rows with the same ``label``; ``bins`` has shape (features, rows)."""

    def __init__(self, place: Sequence[int], label: int, bins: np.ndarray, n_cuts: int):
        self.place = place
        self.label = label
        self.bins = bins
        self.n_cuts = n_cuts

    @cached_property
    def pairs(self) -> np.ndarray:
        """Joint bin indices for pairs of features, so one histogram covers both."""
        pairs = self.bins[::2].astype(np.uint16) * N_BINS
        pairs[: len(self.bins) // 2] += self.bins[1::2]
        return pairs

    @cached_property
    def sides(self) -> np.ndarray:
        """Bitsets of the rows that go right, indexed by feature and threshold."""
        return np.stack(
            [_pack_bits(self.bins > cut) for cut in range(self.n_cuts)], axis=1
        )

    def members(self, levels: Sequence[Level]) -> np.ndarray:
        """Return a row membership bitset for each node below the last level."""
        node_bits = _pack_bits(np.ones((1, self.bins.shape[1]), bool))
        for features, cuts, splits in levels:
            right_bits = self.sides[features[splits], cuts[splits]]
            right_bits &= node_bits[splits]
            first_child = np.flatnonzero(splits) + np.arange(len(right_bits))
            node_bits = node_bits.repeat(1 + splits, axis=0)
            node_bits[first_child] ^= right_bits
            node_bits[first_child + 1] = right_bits
        return node_bits


class TreeBuilder(ABC):
    """Base class that builds trees sequentially, splitting by weighted variance reduction.

    For 0/1 labels this is equivalent to minimizing Gini impurity.
    """

    n_trees = 1

    def __init__(self, cuts: Sequence[np.ndarray], max_depth: int, min_rows: int):
        self.cuts = cuts
        self.max_depth = max_depth
        self.min_rows = min_rows
        self.finished: list[tuple[list[Level], np.ndarray]] = []
        self.levels: list[Level] = []
        self.may_split = np.ones(1, bool)

    @abstractmethod
    def tally(self, block: BinnedBlock) -> np.ndarray:
        """Build histograms by statistic, node, candidate and bin. Statistic 0 is the row count."""

    @abstractmethod
    def offer(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's candidate features and the index of the first threshold of each."""

    def target_sums(self, tallies: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute weighted target sums from the per-label histograms."""
        return weights[1] * tallies[1, 0]

    def shrinkage(self) -> float:
        """Return the scale factor for the current tree's leaf values."""
        return 1.0

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across the finished trees."""
        return sum(
            _take_unchecked(values, route_to_nodes(tree, bins))
            for tree, values in self.finished
        )

    def best_splits(
        self, tallies: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best candidate, bin and split flag, and the next level's values."""
        counts = tallies[:, 0]
        weighted_counts = weights[0] * counts[0] + weights[1] * counts[1]
        left = np.cumsum(
            [counts.sum(0), weighted_counts, self.target_sums(tallies, weights)],
            axis=-1,
        )
        parent = left[..., -1:]
        left, right = (
            side.reshape(3, len(self.may_split), -1) for side in (left, parent - left)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            parent_mean, left_mean, right_mean = (
                stats[2] / stats[1] for stats in (parent[:, :, 0], left, right)
            )
            gain = (
                left[1] * right[1] * ((left_mean - right_mean) / parent[1, :, 0]) ** 2
            )
        gain = np.where(np.minimum(left[0], right[0]) >= self.min_rows, gain, 0.0)
        max_gain = gain.max(axis=1, keepdims=True)
        best = (gain >= max_gain * (1 - _GAIN_TIE_TOLERANCE)).argmax(axis=1)
        splits = self.may_split & (max_gain[:, 0] > _MIN_GAIN)
        selected = (np.arange(len(best)), best)
        splits &= len(self.levels) < self.max_depth
        values = np.c_[
            np.where(splits, left_mean[selected], np.nan_to_num(parent_mean[:, 0])),
            right_mean[selected],
        ]
        exists = np.c_[np.ones_like(splits), splits]
        return *np.divmod(best, tallies.shape[-1]), splits, values[exists]

    def deepen(
        self,
        candidate_idx: np.ndarray,
        bins: np.ndarray,
        splits: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Append the level found by ``best_splits`` and finalize the tree if it is complete."""
        features, first_cuts = (
            arr[np.arange(len(candidate_idx)), candidate_idx] for arr in self.offered
        )
        last_bin = max(map(len, self.cuts))
        self.levels.append(
            (features, np.where(splits, first_cuts + bins, last_bin), splits)
        )
        self.may_split = splits.repeat(1 + splits)
        if len(self.levels) >= self.max_depth or not splits.any():
            self.finished.append((self.levels, values * self.shrinkage()))
            self.levels, self.may_split = [], np.ones(1, bool)
        del self.offered

    @cached_property
    def offered(self) -> tuple[np.ndarray, np.ndarray]:
        """The split candidates for the current level."""
        return self.offer()

    def trees(self) -> list[dict[str, list]]:
        """Export the finished trees as plain lists, with thresholds in original feature units."""
        thresholds = np.full(
            (len(self.cuts), max(map(len, self.cuts)) + 1), sys.float_info.max
        )
        for row, cuts in zip(thresholds, self.cuts):
            row[: len(cuts)] = cuts
        return [
            {
                "levels": [
                    [i.tolist(), thresholds[i, c].tolist(), s.tolist()]
                    for i, c, s in levels
                ],
                "values": values.tolist(),
            }
            for levels, values in self.finished
        ]


class Boosting(TreeBuilder):
    """Gradient boosting: the first tree fits -1/1 labels, and the rest fit the log-loss gradient.

    Leaf values sum to half the log-odds. Histograms are built only for the smaller child of each
    split; its sibling's are derived by subtraction from the parent's.
    """

    def __init__(
        self,
        cuts: Sequence[np.ndarray],
        max_depth: int,
        min_rows: int,
        n_trees: int,
        rate: float,
    ):
        super().__init__(cuts, max_depth, min_rows)
        self.n_trees, self.rate = n_trees, rate
        self.is_tallied = self.parent_tallies = None

    def tally(self, block: BinnedBlock) -> np.ndarray:
        node = route_to_nodes(self.levels, block.bins)
        if self.levels:
            rows = np.flatnonzero(_take_unchecked(self.is_tallied, node))
            bins = block.bins.take(rows, axis=1, mode="clip")
            node = _take_unchecked(node, rows)
            block = BinnedBlock(block.place, block.label, bins, block.n_cuts)
        sign = 2.0 * block.label - 1
        target = np.full(len(node), sign)
        if self.finished:
            target = 4 * sign / (1 + np.exp(2 * sign * self.total(block.bins)))
        offsets = node.astype(np.intp) * N_BINS**2
        size = len(self.may_split) * N_BINS**2
        joint = np.empty((2, len(self.may_split), N_BINS, N_BINS))
        ones = np.ones(N_BINS)
        (counts, sums), flat_idx, by_feature = (
            joint.reshape(2, size),
            np.empty_like(offsets),
            [],
        )
        for pair in block.pairs:
            np.add(offsets, pair, out=flat_idx)
            counts[:], sums[:] = np.bincount(flat_idx, None, size), np.bincount(
                flat_idx, target, size
            )
            by_feature += [joint @ ones, ones @ joint]
        return np.stack(by_feature[: len(self.cuts)], axis=2)

    def best_splits(
        self, tallies: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the best splits, followed by the histograms of all nodes."""
        if self.levels:
            n_children = 1 + self.levels[-1][2]
            child_hists = np.add.reduceat(
                tallies, n_children.cumsum() - n_children, axis=2
            )
            sibling_hists = (self.parent_tallies - child_hists).repeat(
                n_children, axis=2
            )
            tallies = np.where(
                self.is_tallied[:, None, None],
                tallies,
                sibling_hists * (sibling_hists[:, :1] > 0),
            )
        return *super().best_splits(tallies, weights), tallies

    def deepen(self, *split_info: np.ndarray) -> None:
        candidate_idx, bins, splits, values, histograms = split_info
        super().deepen(candidate_idx, bins, splits, values)
        nodes = np.arange(len(candidate_idx))
        n_left = histograms[:, 0].sum(axis=0)[nodes, candidate_idx].cumsum(axis=1)
        left_is_smaller = 2 * n_left[nodes, bins] <= n_left[:, -1]
        self.is_tallied = np.c_[splits & left_is_smaller, ~left_is_smaller][
            np.c_[np.ones_like(splits), splits]
        ]
        self.parent_tallies = histograms if self.levels else None

    def offer(self) -> tuple[np.ndarray, np.ndarray]:
        features = np.tile(np.arange(len(self.cuts)), (len(self.may_split), 1))
        return features, np.zeros_like(features)

    def target_sums(self, tallies: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return weights[0] * tallies[0, 1] + weights[1] * tallies[1, 1]

    def shrinkage(self) -> float:
        return self.rate if self.finished else 1.0


class RandomTree(TreeBuilder):
    """A single tree in a forest. Sampling derives from ``seed``, so retries are deterministic."""

    def __init__(
        self,
        cuts: Sequence[np.ndarray],
        max_depth: int,
        min_rows: int,
        seed: Sequence[int],
    ):
        super().__init__(cuts, max_depth, min_rows)
        self.seed = [part % 2**64 for part in seed]

    def draw(self, n_candidates: int) -> np.ndarray:
        """Sample ``ceil(sqrt(n_candidates))`` candidates per node, without replacement."""
        rng = np.random.default_rng([*self.seed, 0, len(self.levels)])
        size = math.ceil(math.sqrt(n_candidates))
        random_keys = rng.random((len(self.may_split), n_candidates))
        return np.sort(random_keys.argpartition(size - 1, axis=1)[:, :size])


class BootstrapTree(RandomTree):
    """A tree fitted on a Poisson bootstrap sample, with a random feature subset per node."""

    def tally(self, block: BinnedBlock) -> np.ndarray:
        n_rows = block.bins.shape[1]
        row_weights = _poisson(
            np.random.default_rng([*self.seed, 1, *block.place]), n_rows
        )
        sampled_rows = np.flatnonzero(row_weights > 0)
        row_weights = _take_unchecked(row_weights, sampled_rows).astype(float)
        node = _take_unchecked(
            route_to_nodes(self.levels, block.bins), sampled_rows
        ).astype(np.intp)
        offsets = node * N_BINS
        size = len(self.may_split) * N_BINS
        candidate_offsets = self.offered[0].T * n_rows
        flat_idx = np.empty_like(node)
        counts = np.empty((len(candidate_offsets), size), np.int64)
        for hist, feature_offsets in zip(counts, candidate_offsets):
            feature_offsets.take(node, out=flat_idx, mode="clip")
            flat_idx += sampled_rows
            hist[:] = np.bincount(
                np.add(offsets, _take_unchecked(block.bins, flat_idx), out=flat_idx),
                row_weights,
                size,
            )
        return counts.reshape(1, len(counts), -1, N_BINS).swapaxes(1, 2)

    def offer(self) -> tuple[np.ndarray, np.ndarray]:
        features = self.draw(len(self.cuts))
        return features, np.zeros_like(features)


class RandomCutTree(RandomTree):
    """A tree fitted without bootstrapping, with a random subset of thresholds per node.

    Every feature must have the same number of thresholds.
    """

    def tally(self, block: BinnedBlock) -> np.ndarray:
        node_bits, (features, cuts) = block.members(self.levels), self.offered
        counts = np.empty((*features.shape, 2), np.int64)
        for start in range(0, len(features), _NODE_BATCH_SIZE):
            batch = slice(start, start + _NODE_BATCH_SIZE)
            right_bits = block.sides[features[batch], cuts[batch]]
            right_bits &= node_bits[batch, None]
            counts[batch, :, 1] = np.bitwise_count(right_bits).sum(
                axis=2, dtype=np.uint16
            )
        node_counts = np.bitwise_count(node_bits).sum(axis=1, dtype=np.uint16)
        counts[..., 0] = node_counts[:, None] - counts[..., 1]
        return counts[None]

    def offer(self) -> tuple[np.ndarray, np.ndarray]:
        cuts_per_feature = len(self.cuts[0])
        return np.divmod(self.draw(len(self.cuts) * cuts_per_feature), cuts_per_feature)


def log_odds_histogram(probabilities: np.ndarray) -> Counter[int]:
    """Count probabilities by log-odds, in bins of width ``1 / LOG_ODDS_BINS_PER_UNIT``."""
    log_odds = -np.log(
        1 / probabilities.clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON) - 1
    )
    bins, counts = np.unique_counts(
        np.rint(log_odds * LOG_ODDS_BINS_PER_UNIT).astype(np.int16)
    )
    return Counter(dict(zip(bins.tolist(), counts.tolist())))


def fit_ensembles(
    rows: Blocks, ensembles: Sequence[Sequence[TreeBuilder]]
) -> list[Counter[int]]:
    """Fit the ensembles with balanced class weights, reading ``rows`` only once.

    Both labels must be present. Returns a histogram of each ensemble's log-odds on the training
    rows, with bin width ``1 / LOG_ODDS_BINS_PER_UNIT``.
    """
    builders = [builder for ensemble in ensembles for builder in ensemble]
    cut_sets = {id(builder.cuts): builder.cuts for builder in builders}
    cut_set_index = {
        builder: list(cut_sets).index(id(builder.cuts)) for builder in builders
    }
    blocks = _bin_blocks(rows, list(cut_sets.values())).persist(CACHE_LEVEL)
    try:
        class_counts = blocks.map(
            lambda block: np.eye(2)[block[1]] * block[2].shape[-1]
        ).reduce(add)
        coalesced = blocks.coalesce(math.ceil(class_counts.sum() / _ROWS_PER_TASK))
        while growing := [
            builder for builder in builders if len(builder.finished) < builder.n_trees
        ]:
            cut_set_ids = [cut_set_index[builder] for builder in growing]
            is_small_pass = (
                sum(len(builder.may_split) for builder in growing) <= _SMALL_LEVEL_NODES
            )
            histograms = _build_histograms(
                coalesced if is_small_pass else blocks, growing, cut_set_ids
            )
            find_splits = (
                _find_splits_on_driver if is_small_pass else _find_splits_distributed
            )
            for i, split_info in find_splits(
                histograms, growing, class_counts.mean() / class_counts
            ):
                growing[i].deepen(*split_info)
        return _aggregate_log_odds_histograms(
            blocks, ensembles, [cut_set_index[ensemble[0]] for ensemble in ensembles]
        )
    finally:
        blocks.unpersist()


def _bin_blocks(rows: Blocks, cut_sets: Sequence[Sequence[np.ndarray]]) -> RDD:
    """Map each block to ``(place, label, bins)``, with bins indexed by cut set and feature."""
    dtype = np.min_scalar_type(
        max(len(thresholds) for cuts in cut_sets for thresholds in cuts)
    )

    def bin_features(block: PackedRows, cuts: Sequence[np.ndarray]) -> list[np.ndarray]:
        pairs = zip(block.columns, cuts)
        return [
            _take_unchecked(thresholds.searchsorted(values).astype(dtype), codes)
            for (values, codes), thresholds in pairs
        ]

    return rows.map(
        lambda block: (
            block.place,
            block.label,
            np.array([bin_features(block, c) for c in cut_sets]),
        )
    )


def _build_histograms(
    blocks: RDD, growing: Sequence[TreeBuilder], cut_set_ids: Sequence[int]
) -> RDD:
    """Emit ``(index in growing, per-label histograms)`` for each partition and builder."""
    n_cuts = {
        set_id: max(map(len, builder.cuts))
        for builder, set_id in zip(growing, cut_set_ids)
    }

    def aggregate_partition(
        partition: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        binned_blocks = [
            {
                set_id: BinnedBlock(block_id, label, bins[set_id], n)
                for set_id, n in n_cuts.items()
            }
            for block_id, label, bins in partition
        ]
        for i, builder in enumerate(growing if binned_blocks else ()):
            by_label = [0, 0]
            for block in (by_cut_set[cut_set_ids[i]] for by_cut_set in binned_blocks):
                by_label[block.label] += builder.tally(block)
            yield i, np.array(np.broadcast_arrays(*by_label))

    return blocks.mapPartitions(aggregate_partition)


def _find_splits_on_driver(
    tallies: RDD, growing: Sequence[TreeBuilder], weights: np.ndarray
) -> list:
    """Find splits on the driver, which saves a stage for histograms under 1 MB in total."""

    def merge(left: dict, right: dict) -> dict:
        return {i: left.get(i, 0) + right.get(i, 0) for i in left | right}

    totals = reduce_partitions(tallies.map(lambda pair: dict([pair])), merge)
    return [(i, growing[i].best_splits(total, weights)) for i, total in totals.items()]


def _find_splits_distributed(
    tallies: RDD, growing: Sequence[TreeBuilder], weights: np.ndarray
) -> list:
    """Sum each tree's histograms in a shuffle and collect only its best splits."""
    n_nodes = (
        sum(len(builder.may_split) for builder in growing) * tallies.getNumPartitions()
    )
    totals = tallies.reduceByKey(
        add, min(len(growing), math.ceil(n_nodes / _NODES_PER_TASK))
    )
    return totals.map(
        lambda pair: (pair[0], growing[pair[0]].best_splits(pair[1], weights))
    ).collect()


def _aggregate_log_odds_histograms(
    blocks: RDD, ensembles: Sequence[Sequence[TreeBuilder]], cut_set_ids: Sequence[int]
) -> list[Counter[int]]:
    def count_log_odds(
        ensemble: Sequence[TreeBuilder], bins: np.ndarray
    ) -> Counter[int]:
        total = sum(builder.total(bins) for builder in ensemble)
        p = (
            (1 + np.tanh(total)) / 2
            if isinstance(ensemble[0], Boosting)
            else total / len(ensemble)
        )
        return log_odds_histogram(p)

    counts = blocks.map(
        lambda block: [
            count_log_odds(ensemble, block[2][i])
            for ensemble, i in zip(ensembles, cut_set_ids)
        ]
    )
    return counts.reduce(lambda left, right: list(map(add, left, right)))


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid. Bounds checking would double the runtime."""
    return values.take(indices, mode="clip")


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean mask into 64-bit words."""
    words = np.zeros((len(mask), math.ceil(mask.shape[1] / 64)), np.uint64)
    packed = np.packbits(mask, axis=1)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def _poisson(rng: np.random.Generator, size: int) -> np.ndarray:
    """Sample Poisson(1) by inverse transform, several times faster than NumPy's sampler."""
    uniform = rng.random(size, np.float32)
    cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(10)]).astype(
        np.float32
    )
    return (uniform >= cdf[:, None]).sum(0, np.uint8)
