"""Reproducible samples, splits, folds and class balancing.

Every assignment is a deterministic function of a row's unique key and a seed. It is independent of
row order and partitioning, and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.draws import draw_index, draw_uniform
from lendlens.functions.scores import is_binary_label

# Initial half-width, in standard deviations, of the search band around the expected sample cutoff.
_BAND_DEVIATIONS = 6

_MAX_COPIES_IN_PLACE = 1000


def in_exact_sample(
    df: DataFrame, key: str, size: int, seed: int, purpose: str
) -> Column:
    """Return a predicate matching exactly ``size`` rows of ``df``, or all rows if it has fewer.

    The sample is the rows with the smallest random draws. Draws are uniform, so the cutoff is known
    to lie in a narrow band. One pass over the keys counts the draws below that band and ranks the
    few inside it, about ``12 * sqrt(size)``. The table is not sorted, and the sample is neither
    collected nor joined.
    """
    n_rows = df.count()
    if not 0 < size < n_rows:
        return F.lit(size > 0)
    draw = draw_uniform(key, seed, purpose)
    margin = 1 + _BAND_DEVIATIONS * math.sqrt(size)
    while True:
        low = (size - margin) / n_rows
        high = (size + margin) / n_rows
        candidates = F.sort_array(
            F.collect_list(F.when(draw >= low, F.struct(draw, key)))
        )
        cutoff_idx = (size - 1 - F.count_if(draw < low)).cast("int")
        cutoff = df.where(draw < high).agg(F.get(candidates, cutoff_idx)).first()[0]
        if cutoff:
            return (draw < cutoff[0]) | (
                (draw == cutoff[0]) & (F.col(key) <= cutoff[1])
            )
        if margin > n_rows:
            raise RuntimeError("The table lost rows while it was being sampled")
        margin *= 2


def sample_exactly(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer."""
    return df.where(in_exact_sample(df, key, size, seed, "sample"))


def exclude_keys(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``."""
    return df.join(excluded_df.select(key).distinct(), key, "left_anti")


def assign_train_test(key: str, test_share: float, seed: int) -> Column:
    """Assign each row to ``test`` with probability ``test_share``, otherwise to ``train``."""
    return F.when(draw_uniform(key, seed, "split") < test_share, "test").otherwise(
        "train"
    )


def assign_fold(key: str, n_folds: int, seed: int) -> Column:
    """Assign each row a 0-based cross-validation fold."""
    return draw_index(key, seed, "fold", n_folds)


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows of each class (0 or 1) present in ``df``."""
    counts = df.where(is_binary_label(F.col(label))).groupBy(label).count()
    return {int(class_label): n_rows for class_label, n_rows in counts.collect()}


def class_size(label: str, class_counts: Mapping[int, int]) -> Column:
    """Return the size of each row's class."""
    return (
        F.when(F.col(label) == 1, class_counts.get(1))
        .otherwise(class_counts.get(0))
        .cast("long")
    )


def class_weight(label: str, class_counts: Mapping[int, int]) -> Column:
    """Return balanced weights that give each class the same total and sum to the row count."""
    return F.lit(sum(class_counts.values())) / (
        len(class_counts) * class_size(label, class_counts)
    )


def oversampling_factor(
    key: str, label: str, class_counts: Mapping[int, int], seed: int
) -> Column:
    """Return the copies per row needed for its class to roughly match the majority class size."""
    ratio = F.lit(max(class_counts.values(), default=0)) / class_size(
        label, class_counts
    )
    should_round_up = draw_uniform(key, seed, "oversample") < ratio - F.floor(ratio)
    return (F.floor(ratio) + should_round_up.cast("int")).cast("int")


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times; ``copies`` must be at least 1.

    Oversampling a very rare class would skew the few partitions that hold it, so large copy counts
    are first split into chunks and repartitioned across the cluster.
    """
    copies_df = df.withColumn("_copies", copies)
    chunk_size = F.lit(_MAX_COPIES_IN_PLACE)
    if (copies_df.agg(F.max("_copies")).first()[0] or 0) > _MAX_COPIES_IN_PLACE:
        chunked_df = (
            copies_df.where(F.col("_copies") > chunk_size)
            .withColumn(
                "_copies", F.explode(F.sequence("_copies", F.lit(1), -chunk_size))
            )
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
            .withColumn("_copies", F.least("_copies", chunk_size))
        )
        copies_df = copies_df.where(F.col("_copies") <= chunk_size).union(chunked_df)
    exploded_copies = F.explode(F.array_repeat(F.lit(1), "_copies"))
    return copies_df.withColumn("_copies", exploded_copies).drop("_copies")
