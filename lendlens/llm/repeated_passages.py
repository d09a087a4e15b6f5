"""Exact substring deduplication using a distributed suffix array.

A window is a suffix truncated to the minimum match length. Identical windows are adjacent in the
suffix array, and only the first occurrence is kept. The array is partitioned by anchor (minimizer):
the n-gram with the smallest hash in a window. Identical windows have the same anchor, and
consecutive windows usually share one, so they are shuffled together as one span, called a stretch.

1. Count anchors across the corpus. A window whose anchor occurs once is unique, so its partition
   of the suffix array is never built.
2. Shuffle the remaining stretches by anchor and deduplicate them.
3. Deep-shallow sort each anchor's suffixes to find the first occurrence of every window.
4. In each shard, remove the candidate windows that are not first occurrences.

Hashes are only used for partitioning. Windows are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.arrays import (
    coverage_mask,
    uint64_windows,
    sizes_to_offsets,
    ranges,
    find_runs,
    splitmix64_mix,
    find_segments,
)
from lendlens.llm.batches import (
    binary_array,
    struct_array,
    text_bytes,
    rebatch_by_group,
)
from lendlens.llm.deep_shallow import sort_suffixes
from lendlens.llm.key_counts import KeyCounts, corpus_counts
from lendlens.llm.shards import Columns, Shard, Shards

MAX_ANCHOR_STRETCHES = 10_000

_STRETCH_SCHEMA = (
    "anchor long, text binary, id long, shard long, offset long, is_crowded boolean"
)
_WINDOW_RANGE_SCHEMA = "shard long, offset long, n_windows long"
_RESULT_SCHEMA = "id long, n_bytes long, removed_spans array<struct<start long, length long>>, kept binary"

_STRETCHES_PER_SORT = 2048
_WINDOWS_PER_SCAN = 2**14
_POSITION_BITS = 24


class _Stretches(NamedTuple):
    """Runs of windows sharing an anchor, sorted by hash; ``offset`` is a shard byte offset."""

    anchor: np.ndarray
    offset: np.ndarray
    n_windows: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_bytes: int = 100,
    max_anchor_stretches: int = MAX_ANCHOR_STRETCHES,
) -> DataFrame:
    """Remove every substring of ``window_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by integer id, then by start offset. Matches may overlap but never cross
    document boundaries. Returns one row per input row with its id, ``n_bytes``, the maximal
    ``removed_spans`` (``start`` and ``length`` in bytes), the remaining ``kept_bytes``, and
    ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Long texts are
    not truncated. Rows with the same id are separate documents, in an arbitrary but deterministic
    order, and null ids sort last. Other columns are ignored; empty input returns no rows.

    To avoid skew, anchors that occur more than ``max_anchor_stretches`` times skip the suffix sort.
    Their windows are shuffled individually by content instead, which gives the same result.
    """
    if not 8 <= window_bytes <= 2**20:
        raise ValueError(f"window_bytes must be from 8 to {2**20}, not {window_bytes}")

    def count_anchors(shard: Shard) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            np.unique(_find_stretches(shard, window_bytes).anchor, return_counts=True)
        ]

    input_df = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    shards = Shards(input_df, "id", "text")
    counts_df = KeyCounts(shards, count_anchors).answers()
    find_candidates = partial(
        _shared_stretches, window=window_bytes, crowded_above=max_anchor_stretches
    )
    first_seen_df = _first_occurrences(
        shards.apply(find_candidates, _STRETCH_SCHEMA, counts_df), window_bytes
    )
    deduped_df = shards.apply(
        partial(_remove_repeats, window=window_bytes),
        _RESULT_SCHEMA,
        counts_df,
        first_seen_df,
    )
    return deduped_df.select(
        F.col("id").alias(id_col),
        "n_bytes",
        "removed_spans",
        F.col("kept").alias("kept_bytes"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def _first_occurrences(stretches_df: DataFrame, window: int) -> DataFrame:
    """Return the ranges of windows in ``stretches_df`` that are first occurrences in the corpus."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor", _STRETCHES_PER_SORT):
            yield _earliest_of_equal_suffixes(batch, window)

    # Reuse a single shuffle for both stretch deduplication and the suffix sort.
    partition_key = F.when(F.col("is_crowded"), F.xxhash64("text")).otherwise(
        F.col("anchor")
    )
    partitioned_df = stretches_df.withColumn("anchor", partition_key).repartition(
        "anchor"
    )
    distinct_df = partitioned_df.groupBy("anchor", "text").agg(
        F.min(F.struct("id", "shard", "offset")).alias("place"),
        F.bool_or("is_crowded").alias("is_crowded"),
    )
    regular_ranges_df = (
        distinct_df.where(~F.col("is_crowded"))
        .select("anchor", "text", "place.*")
        .sortWithinPartitions("anchor", "id", "shard", "offset")
        .mapInArrow(process_partition, _WINDOW_RANGE_SCHEMA)
    )
    window_offsets = F.explode(F.sequence(F.lit(0), F.octet_length("text") - window))
    window_text = F.substring("text", F.col("step") + 1, F.lit(window))
    location = F.col("place").withField("offset", F.col("place.offset") + F.col("step"))
    skewed_ranges_df = (
        distinct_df.where("is_crowded")
        .withColumn("step", window_offsets)
        .groupBy(F.hash(window_text), window_text)
        .agg(F.min(location).alias("place"))
        .select("place.shard", "place.offset", F.lit(1).cast("long").alias("n_windows"))
    )
    return regular_ranges_df.union(skewed_ranges_df)


def _earliest_of_equal_suffixes(batch: pa.Table, window: int) -> pa.RecordBatch:
    """Find first occurrences by suffix sort. Each anchor's stretches must be in corpus order."""
    data, bounds = text_bytes(batch["text"].combine_chunks())
    n_windows = np.diff(bounds) - window + 1
    windows_per_anchor = np.add.reduceat(
        n_windows, find_runs(batch["anchor"].to_numpy())[0]
    )
    suffixes, is_group_start = sort_suffixes(
        data, ranges(bounds[:-1], n_windows), windows_per_anchor, window
    )
    first_positions = np.sort(
        np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
    )
    starts, sizes = find_runs(first_positions - np.arange(len(first_positions)))
    stretch_idx = find_segments(first_positions[starts], bounds)
    offsets = (
        batch["offset"].to_numpy()[stretch_idx]
        + first_positions[starts]
        - bounds[stretch_idx]
    )
    shard_ids = batch["shard"].to_numpy()[stretch_idx]
    return pa.record_batch({"shard": shard_ids, "offset": offsets, "n_windows": sizes})


def _shared_stretches(
    shard: Shard, answers: pa.Table, window: int, crowded_above: int
) -> Columns:
    """Return the shard's first occurrence of each stretch whose anchor repeats in the corpus."""
    stretches, counts = _stretches_with_counts(shard, answers, window)
    data, bounds = text_bytes(shard.texts)
    candidate_idx = np.flatnonzero(counts > 1)
    ends = stretches.offset + stretches.n_windows + window - 1
    raw_bytes, first_idx_by_text = data.tobytes(), {}
    for i, start, end in zip(
        candidate_idx, stretches.offset[candidate_idx], ends[candidate_idx]
    ):
        first_idx_by_text.setdefault(raw_bytes[start:end], i)
    distinct_idx = np.fromiter(first_idx_by_text.values(), dtype=np.int64)
    ids = shard.rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return {
        "anchor": stretches.anchor[distinct_idx].view(np.int64),
        "text": list(first_idx_by_text),
        "id": ids[find_segments(stretches.offset[distinct_idx], bounds)],
        "shard": np.full(len(distinct_idx), shard.number),
        "offset": stretches.offset[distinct_idx],
        "is_crowded": counts[distinct_idx] > crowded_above,
    }


def _remove_repeats(
    shard: Shard, answers: pa.Table, firsts: pa.Table, window: int
) -> Columns:
    stretches, counts = _stretches_with_counts(shard, answers, window)
    data, bounds = text_bytes(shard.texts)
    is_duplicate = coverage_mask(
        len(data), stretches.offset[counts > 1], stretches.n_windows[counts > 1]
    )
    is_duplicate &= ~coverage_mask(
        len(data), firsts["offset"].to_numpy(), firsts["n_windows"].to_numpy()
    )
    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + window - 1
    merge_idx = np.flatnonzero((starts[1:] <= ends[:-1]) & ~np.isin(starts[1:], bounds))
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)
    spans = struct_array(
        start=starts - bounds[find_segments(starts, bounds)], length=ends - starts
    )
    span_offsets = np.searchsorted(starts, bounds)
    deduped_bounds = bounds - sizes_to_offsets(ends - starts)[span_offsets]
    deduped_texts = binary_array(
        data[~coverage_mask(len(data), starts, ends - starts)], deduped_bounds[:-1]
    )
    return {
        "id": shard.rows["id"],
        "n_bytes": np.diff(bounds),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": deduped_texts,
    }


def _stretches_with_counts(
    shard: Shard, answers: pa.Table, window: int
) -> tuple[_Stretches, np.ndarray]:
    """Return the shard's stretches and the corpus-wide count of each stretch's anchor."""
    stretches = _find_stretches(shard, window)
    return stretches, np.repeat(corpus_counts(answers), find_runs(stretches.anchor)[1])


def _find_stretches(shard: Shard, window: int) -> _Stretches:
    """Find stretches in the shard's concatenated text and clip each to its anchor's document."""
    data, bounds = text_bytes(shard.texts)
    n_windows = len(data) - window + 1
    chunk_results = [np.zeros((3, 0), dtype=np.int64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_SCAN):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_SCAN + window - 1]
        hashes, positions = _find_anchors(chunk, window)
        starts = find_runs(positions)[0]
        positions = positions[starts]
        chunk_results.append(
            [
                starts + chunk_start,
                positions + chunk_start,
                hashes[positions].view(np.int64),
            ]
        )
    stretches = np.hstack(chunk_results)
    starts, positions, hashes = stretches[:, find_runs(stretches[1])[0]]
    doc_idx = find_segments(positions, bounds)
    ends = np.minimum(
        np.append(starts, n_windows)[1:], bounds[doc_idx + 1] - window + 1
    )
    starts = np.maximum(starts, bounds[doc_idx])
    valid_idx = np.flatnonzero(starts < ends)
    anchors = splitmix64_mix(hashes[valid_idx].view(np.uint64))
    sort_order = np.argsort(anchors, kind="stable")
    sorted_idx = valid_idx[sort_order]
    return _Stretches(
        anchors[sort_order], starts[sorted_idx], (ends - starts)[sorted_idx]
    )


def _find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every byte n-gram and the position of each window's leftmost minimum.

    The n-grams are about a third of a window: long enough to rarely repeat by chance, but short
    enough for many windows to share one.
    """
    ngram_size = max(window // 24, 1) * 8
    n_ngrams = len(data) - ngram_size + 1
    ngrams_per_window = window - ngram_size + 1
    block_hashes = splitmix64_mix(uint64_windows(data))
    hashes = block_hashes[:n_ngrams]
    for step in range(8, ngram_size, 8):
        hashes = hashes * 0x9E3779B97F4A7C15 + block_hashes[step : step + n_ngrams]
    rolling_min = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        n_ngrams, dtype=np.uint64
    )
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return hashes, (rolling_min & 2**_POSITION_BITS - 1).view(np.int64)
