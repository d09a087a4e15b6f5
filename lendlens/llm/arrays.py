"""NumPy helpers for flat arrays of contiguous, variable-length segments."""

from __future__ import annotations

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def find_segments(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments."""
    sums = np.zeros(
        len(offsets) - 1, dtype=values.dtype if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def coverage_mask(
    length: int, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.zeros(length + 1, dtype=np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, starts + sizes, np.int32(1))
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads uint64 values uniformly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8 bytes at each offset as a big-endian integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype=">u8", buffer=padded, strides=(1,)).astype(
        np.uint64
    )
