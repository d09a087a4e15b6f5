"""Helpers for passing Arrow data to NumPy in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 4 * 2**20

# Per-row overhead on top of the text size, so batches of empty texts are also bounded.
ROW_BYTES = 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at the given start offsets."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    buffers = [None, offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def balanced_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive, similarly sized slices that exceed ``batch_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    total_bytes = int(sizes.sum())
    target_offsets = np.linspace(
        0, total_bytes, -(-total_bytes // batch_bytes), endpoint=False
    )
    bounds = np.unique(
        np.append(np.searchsorted(np.cumsum(sizes) - sizes, target_offsets), len(texts))
    )
    for start, end in pairwise(bounds.tolist()):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF on size-bounded batches. It must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in balanced_batches(texts, batch_bytes)]
        )

    return apply_in_batches(text)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``n_rows``, keeping each group intact."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            table = pa.Table.from_batches([*pending, batch.slice(start, n_rows)])
            keys = table[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            pending = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending:
        yield pa.Table.from_batches(pending)
