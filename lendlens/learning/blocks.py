"""Compact columnar blocks of training data for iterative algorithms that make many passes.

Each block holds rows with the same label. Columns are dictionary-encoded with a one- or two-byte
code per row, so the encoding is lossless and a pass has no per-row overhead outside NumPy.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from operator import add
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

T = TypeVar("T")

# Blocks are already pickled. A serialised storage level would add decompression to every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Sized so that a block's working arrays fit in the CPU cache.
_BLOCK_ROWS = 2**15

# Aggregation takes 0.1 microseconds per row, so startup overhead would dominate smaller tasks.
_ROWS_PER_AGGREGATION = 1_000_000

# Above this many partitions, partial aggregates are merged with a two-level treeReduce.
_MAX_COLLECT_PARTITIONS = 64

# A network's loss is averaged over batches of this many oversampled rows, as in Spark ML.
_BATCH_COPIES = 128

_SCHEMA = "place array<bigint>, label bigint, tables array<binary>, codes array<binary>"

# Optional columns stored before the features, with the defaults used when they are absent.
_OPTIONAL_COLUMN_DEFAULTS = {"weight": 1, "copies": 1, "places_cuts": True}


class PackedRows:
    """One block of encoded rows. ``place`` is a unique block ID, stable across task retries."""

    def __init__(
        self, place: list[int], label: int, tables: list[bytes], codes: list[bytes]
    ):
        self.place, self.label = place, label
        tables = [np.frombuffer(table) for table in tables]
        columns = [
            (t, np.frombuffer(buf, _code_dtype(len(t))))
            for t, buf in zip(tables, codes)
        ]
        self.extras = dict(zip(_OPTIONAL_COLUMN_DEFAULTS, columns))
        self.columns = columns[len(_OPTIONAL_COLUMN_DEFAULTS) :]
        self.n_rows = len(columns[0][1])

    def extra(self, name: str) -> np.ndarray:
        """Decode the ``weight``, ``copies`` or ``places_cuts`` column.

        ``places_cuts`` is the row's order within its partition if the row was sampled for
        computing split thresholds, and 0 otherwise.
        """
        return np.take(*self.extras[name])

    def inputs(self, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Decode the selected rows into a matrix of shape (n_features, n_rows)."""
        features = np.empty((len(self.columns), len(self.columns[0][1][rows])))
        for feature_values, (dictionary, codes) in zip(features, self.columns):
            dictionary.take(codes[rows], out=feature_values, mode="clip")
        return features


class Moments(NamedTuple):
    """Per-feature minimum, maximum, weighted mean and weighted sum of squared deviations."""

    weight: float
    squared_weight: float
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, block: PackedRows, weighted: bool) -> Moments:
        """Compute the moments of one block. Results are exact for constant features."""
        x = block.inputs()
        w = block.extra("weight") if weighted else np.ones(block.n_rows)
        low, high = x.min(axis=1), x.max(axis=1)
        mean = (x @ w / w.sum()).clip(low, high)
        x -= mean[:, None]
        return cls(w.sum(), w @ w, low, high, mean, np.square(x, out=x) @ w)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        weight = self.weight + other.weight
        delta = other.mean - self.mean
        return Moments(
            weight,
            self.squared_weight + other.squared_weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.mean + delta * other.weight / weight,
            self.squares
            + other.squares
            + delta**2 * self.weight * other.weight / weight,
        )

    def std(self) -> np.ndarray:
        """Return the sample standard deviation of each feature."""
        return np.sqrt(
            self.squares / (self.weight - self.squared_weight / self.weight or 1)
        )


class Blocks:
    """Labels and feature vectors or arrays packed into blocks, cacheable like a DataFrame."""

    def __init__(self, rows: DataFrame, features_col: str):
        is_array = isinstance(rows.schema[features_col].dataType, ArrayType)
        values = (
            F.col(features_col) if is_array else vector_to_array(F.col(features_col))
        )
        defaults = {"label": 0, **_OPTIONAL_COLUMN_DEFAULTS}
        missing_cols = {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in rows.columns
        }
        selected_df = rows.withColumns(missing_cols).select(
            *defaults, values.alias(features_col)
        )
        self.sparkSession = rows.sparkSession
        self._stored = self._merged = selected_df.mapInArrow(
            _pack_partition, _SCHEMA
        ).rdd.map(tuple)

    @property
    def storageLevel(self) -> StorageLevel:
        """The storage level of the underlying RDD."""
        return self._stored.getStorageLevel()

    def cache(self) -> None:
        """Cache eagerly so that concurrent fits do not hold cores while waiting for each other."""
        self._stored.persist(CACHE_LEVEL)
        n_rows = self.add_up(lambda block: block.n_rows)
        self._merged = self._stored.coalesce(math.ceil(n_rows / _ROWS_PER_AGGREGATION))

    def unpersist(self) -> None:
        """Release the cached blocks."""
        self._stored.unpersist()

    def map(self, func: Callable[[PackedRows], T]) -> RDD[T]:
        """Apply ``func`` to each block and return an RDD of the results."""
        return self._stored.map(lambda block: func(PackedRows(*block)))

    def add_up(
        self, map_func: Callable[[PackedRows], T], merge: Callable[[T, T], T] = add
    ) -> T:
        """Map each block to a small partial aggregate and merge the results in a single pass."""
        return reduce_partitions(
            self._merged.map(lambda block: map_func(PackedRows(*block))), merge
        )

    def moments(self, weighted: bool = False) -> Moments:
        """Compute the moments of all rows in a single pass."""
        return self.add_up(partial(Moments.of, weighted=weighted), Moments.merge)


def reduce_partitions(partials: RDD[T], merge: Callable[[T, T], T]) -> T:
    """Merge small partial aggregates, using ``treeReduce`` when there are many partitions."""
    if partials.getNumPartitions() <= _MAX_COLLECT_PARTITIONS:
        return partials.reduce(merge)
    return partials.treeReduce(merge)


def to_transposed_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length arrays to a matrix of shape (vector_length, n_vectors)."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers, n_packed, n_copies = ([], []), [0, 0], 0

    def flush_block(label: int, last_batch_size: int) -> pa.RecordBatch:
        buffered = np.hstack(buffers[label])
        buffers[label][:] = [buffered[:, _BLOCK_ROWS:]]
        end_offsets, weight, copies, is_sampled, *features = buffered[:, :_BLOCK_ROWS]
        if last_batch_size:
            # Upweight the partition's final partial batch so that it counts as much as a full one.
            copies_in_last_batch = (end_offsets - n_copies + last_batch_size).clip(
                0, copies
            )
            copies = copies + copies_in_last_batch * (
                _BATCH_COPIES / last_batch_size - 1
            )
        dictionaries, codes = zip(
            *map(
                _dictionary_encode,
                [weight, copies, is_sampled * end_offsets, *features],
            )
        )
        block_id = [TaskContext.get().partitionId(), label, n_packed[label]]
        n_packed[label] += _BLOCK_ROWS
        record = {
            "place": block_id,
            "label": label,
            "tables": dictionaries,
            "codes": codes,
        }
        return pa.RecordBatch.from_pylist([record])

    def flush_buffers(
        max_buffered_rows: int, last_batch_size: int = 0
    ) -> Iterator[pa.RecordBatch]:
        for label, chunks in enumerate(buffers):
            while sum(chunk.shape[1] for chunk in chunks) > max_buffered_rows:
                yield flush_block(label, last_batch_size)

    for batch in filter(len, batches):
        labels, *extras = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1]
        )
        end_offsets = n_copies + batch["copies"].to_numpy().cumsum()
        n_copies, matrix = int(end_offsets[-1]), np.vstack(
            [end_offsets, *extras, to_transposed_matrix(batch.columns[-1])]
        )
        for label, chunks in enumerate(buffers):
            chunks.append(matrix.compress(labels == label, axis=1))
        yield from flush_buffers(_BLOCK_ROWS + _BATCH_COPIES)
    yield from flush_buffers(0, n_copies % _BATCH_COPIES)


def _dictionary_encode(values: np.ndarray) -> tuple[bytes, bytes]:
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(_code_dtype(len(encoded.dictionary)))
    return encoded.dictionary.to_numpy().tobytes(), codes.tobytes()


def _code_dtype(n_values: int) -> np.dtype:
    return np.min_scalar_type(n_values - 1)
