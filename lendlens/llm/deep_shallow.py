"""Deep-shallow suffix sorting: multikey quicksort to a shallow depth, blind tries beyond it.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Quicksort is fast when suffixes differ early, but repeatedly rescans long common prefixes.
A blind trie inspects only the bytes where its suffixes branch, and reads each suffix just once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lendlens.llm.arrays import uint64_windows, sizes_to_offsets, ranges

SHALLOW_BYTES = 32

# Quicksort compares this many bytes at a time, as one integer.
_STEP_BYTES = 8


class _TrieNode(NamedTuple):
    """An internal blind trie node whose suffixes share their first ``depth`` bytes.

    ``leaf`` is a representative leaf of its subtree. A leaf lists the offsets of equal suffixes.
    """

    depth: int
    children: dict
    leaf: list


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    max_depth: int,
    shallow_bytes: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each contiguous bucket of ``starts`` by their first ``max_depth`` bytes.

    Returns the sorted offsets and a mask of suffixes that start a bucket or differ from their
    predecessor within that depth. Every suffix must be at least ``max_depth`` bytes long.
    """
    shallow_depth = min(shallow_bytes, max_depth) // _STEP_BYTES * _STEP_BYTES
    suffixes, is_group_start = _multikey_quicksort(
        data, starts, bucket_sizes, shallow_depth
    )
    if shallow_depth < max_depth:
        raw = data.tobytes()
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(suffixes))
        group_starts = group_starts[sizes > 1]
        sizes = sizes[sizes > 1]
        tied_idx = ranges(group_starts, sizes)
        tied = suffixes[tied_idx].tolist()
        ordered = []
        leaf_sizes = []
        for size in sizes.tolist():
            for leaf in _blind_sort(
                raw, tied[len(ordered) : len(ordered) + size], max_depth
            ):
                ordered += leaf
                leaf_sizes.append(len(leaf))
        suffixes[tied_idx] = ordered
        is_group_start[tied_idx[sizes_to_offsets(leaf_sizes)[:-1]]] = True
    return suffixes, is_group_start


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Three-way partition all unsorted ranges at once; equal partitions advance to the next key."""
    windows = uint64_windows(data)
    rng = np.random.default_rng(0)
    suffixes = starts.copy()
    is_group_start = np.zeros(len(starts), dtype=bool)
    lows = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), dtype=np.int64)
    while True:
        is_group_start[lows[sizes > 0]] = True
        active = np.flatnonzero((sizes > 1) & (depths < max_depth))
        if not len(active):
            return suffixes, is_group_start
        lows = lows[active]
        sizes = sizes[active]
        depths = depths[active]
        active_suffixes, offsets = (
            suffixes[ranges(lows, sizes)],
            sizes_to_offsets(sizes)[:-1],
        )
        keys = windows[active_suffixes + np.repeat(depths, sizes)]
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        masks = (keys < pivots, keys == pivots, keys > pivots)
        n_less, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        lows = np.concatenate([lows, lows + n_less, lows + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + _STEP_BYTES, depths])
        suffixes[ranges(lows, sizes)] = np.concatenate(
            [active_suffixes.compress(mask) for mask in masks]
        )


def _blind_sort(raw: bytes, starts: list[int], length: int) -> Iterator[list[int]]:
    """Build a blind trie of the suffixes and yield its leaves in lexicographic order."""
    root = {0: starts[:1]}
    for start in starts[1:]:
        suffix, node = raw[start : start + length], root[0]
        while type(node) is _TrieNode:
            node = node.children.get(suffix[node.depth]) or node.leaf
        closest = raw[node[0] : node[0] + length]
        if closest == suffix:
            node.append(start)
            continue
        xor_bit_length = (int.from_bytes(suffix) ^ int.from_bytes(closest)).bit_length()
        depth = length - (xor_bit_length + 7) // 8
        siblings, byte, leaf = root, 0, [start]
        while type(node := siblings.get(byte)) is _TrieNode and node.depth <= depth:
            siblings, byte = node.children, suffix[node.depth]
        if node is None:
            siblings[byte] = leaf
        else:
            siblings[byte] = _TrieNode(
                depth, {closest[depth]: node, suffix[depth]: leaf}, leaf
            )
    stack = [root[0]]
    while stack:
        node = stack.pop()
        if type(node) is _TrieNode:
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            yield node
