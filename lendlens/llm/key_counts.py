"""Compute corpus-wide counts of hashed keys and return them to each shard that contains the keys.

Some operators need a global count for nearly every word or every few bytes. One Spark row per key
would be many times larger than the text. Instead, each shard pre-aggregates its keys and sends one
compressed request block to each key range. Each range sums its blocks and responds with the totals
in request order, so responses do not need to include the keys. This also avoids skew: a hot key
that makes up a third of the corpus costs one entry per shard, like any other key.

With very many shards, blocks would shrink to one or two keys. Shards are then aggregated as a tree:
each group (``team``) of at most ``MAX_FAN_OUT`` shards merges its counts and queries the next level
as a single shard. Every group stays the size of one shard's keys, and two levels support 16 million
shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lendlens.llm.arrays import sizes_to_offsets, find_runs
from lendlens.llm.shards import Columns, Shard, Shards

# At this many blocks per shard, the size overhead is about 20% compared with large blocks,
# whereas an extra aggregation level shuffles all the data again.
MAX_FAN_OUT = 4096

# ``shard`` identifies the sender: a shard at the first level, or a shard group at higher levels.
_RESPONSE_SCHEMA = "kind long, bucket long, shard long, counts binary"
_BLOCK_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"


class _KeySums(NamedTuple):
    """Distinct keys and summed counts; ``asked`` maps each requested key to its ``keys`` index."""

    keys: np.ndarray
    sums: np.ndarray
    asked: np.ndarray
    block_sizes: np.ndarray


class KeyCounts:
    """Aggregate the per-shard key counts produced by ``count_keys(shard)``.

    ``count_keys`` yields one pair of arrays per key kind: uniformly distributed unsigned 64-bit
    keys in ascending order, and their counts. Use a zero count to look up a key without adding
    to its total.
    """

    def __init__(
        self,
        shards: Shards,
        count_keys: Callable[[Shard], Iterable[tuple[np.ndarray, np.ndarray]]],
    ):
        n_levels = max(math.ceil(math.log(shards.count, MAX_FAN_OUT)), 1)
        self._fan_out = fan_out = math.ceil(shards.count ** (1 / n_levels))
        self._shards = shards

        def build_requests(shard: Shard) -> Columns:
            blocks_by_kind = [
                _build_blocks(kind, shard.number, keys, counts, fan_out)
                for kind, (keys, counts) in enumerate(count_keys(shard))
            ]
            blocks = pa.concat_tables(blocks_by_kind)
            return dict(zip(blocks.column_names, blocks.columns))

        self._levels = [self._teams(shards.apply(build_requests, _BLOCK_SCHEMA))]
        while (n_covered_shards := fan_out ** len(self._levels)) < shards.count:
            merged = self._levels[-1].applyInArrow(
                _make_request_merger(n_covered_shards * fan_out), _BLOCK_SCHEMA
            )
            self._levels.append(self._teams(merged))

    def answers(self) -> DataFrame:
        """Return the response blocks to pass to ``Shards.apply`` and decode with ``corpus_counts``."""
        *lower_levels, top_level = self._levels
        responses = top_level.applyInArrow(
            lambda blocks: _build_responses(blocks, None), _RESPONSE_SCHEMA
        )
        for level in reversed(lower_levels):
            parent_responses = self._grouped(
                responses, f"bucket div {self._fan_out}", "shard"
            )
            responses = level.cogroup(parent_responses).applyInArrow(
                _build_responses, _RESPONSE_SCHEMA
            )
        return responses

    def totals(self, kind: int) -> DataFrame:
        """Return one row for ``kind``: ``n_keys`` with a positive count, and the ``total`` count."""

        def summarize(blocks: pa.Table) -> pa.Table:
            # Filter here: Spark would push a DataFrame filter below the shuffle and shuffle twice.
            sums = (
                _sum_by_key(blocks).sums
                if blocks["kind"][0].as_py() == kind
                else np.zeros(0, int)
            )
            return pa.table({"n_keys": [np.count_nonzero(sums)], "total": [sums.sum()]})

        subtotals = self._levels[-1].applyInArrow(summarize, "n_keys long, total long")
        return subtotals.agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in subtotals.columns
            ]
        )

    def _teams(self, blocks: DataFrame) -> GroupedData:
        return self._grouped(blocks, "bucket", f"shard div {self._fan_out}")

    def _grouped(
        self, rows: DataFrame, key_range_expr: str, team_expr: str
    ) -> GroupedData:
        keyed = rows.selectExpr(
            "*", f"{key_range_expr} AS key_range", f"{team_expr} AS team"
        )
        group_id = F.col("team") * self._fan_out + F.col("key_range")
        return self._shards.deal(keyed, group_id, "kind", "key_range", "team")


def corpus_counts(responses: pa.Table, kind: int = 0) -> np.ndarray:
    """Return the corpus-wide count of each of a shard's keys, in request order."""
    blocks = responses.filter(pc.equal(responses["kind"], kind)).sort_by("bucket")[
        "counts"
    ]
    return _unpack(blocks)[0].view(np.int64)


def _build_blocks(
    kind: int, sender_id: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.Table:
    buckets = ((keys >> 32) * n_ranges >> 32).view(np.int64)
    starts, sizes = find_runs(buckets)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "kind": np.full(len(starts), kind),
            "bucket": buckets[starts],
            "shard": np.full(len(starts), sender_id),
            "counts": _pack(counts, sizes),
            "keys": _pack(deltas, sizes),
        }
    )


def _make_request_merger(n_ranges: int) -> Callable[[pa.Table], pa.Table]:
    def merge(blocks: pa.Table) -> pa.Table:
        keys, sums, *_ = _sum_by_key(blocks)
        return _build_blocks(
            blocks["kind"][0].as_py(), blocks["team"][0].as_py(), keys, sums, n_ranges
        )

    return merge


def _build_responses(blocks: pa.Table, from_above: pa.Table | None) -> pa.Table:
    """Build a response per block from the parent level's sums, or the group's own at the top."""
    key_sums = _sum_by_key(blocks)
    kind = blocks["kind"][0].as_py()
    sums = key_sums.sums if from_above is None else corpus_counts(from_above, kind)
    counts = _pack(sums[key_sums.asked], key_sums.block_sizes)
    return blocks.select(["kind", "bucket", "shard"]).append_column("counts", counts)


def _sum_by_key(blocks: pa.Table) -> _KeySums:
    deltas, sizes = _unpack(blocks["keys"])
    starts = sizes_to_offsets(sizes)[:-1]
    keys = np.cumsum(deltas)
    # The cumulative sum can overflow, but subtracting the preceding blocks' sum cancels that out.
    keys -= np.repeat(keys[starts] - deltas[starts], sizes)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.bincount(key_indices, _unpack(blocks["counts"])[0]).astype(np.int64)
    return _KeySums(unique_keys, sums, key_indices, sizes)


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress blocks of 64-bit integers by byte plane, so unused bytes take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = pairwise(sizes_to_offsets(sizes).tolist())
    return pa.array(
        [compress(planes[:, start:end].ravel()) for start, end in bounds], "binary"
    )


def _unpack(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress blocks written by ``_pack`` and return the values and block sizes."""
    decompress = zstandard.ZstdDecompressor().decompress
    raw = [decompress(block) for block in blocks.to_pylist()]
    parts = (np.frombuffer(planes, np.uint8).reshape(8, -1).T for planes in raw)
    sizes = np.array([len(planes) // 8 for planes in raw], dtype=np.int64)
    return np.vstack([np.zeros((0, 8), np.uint8), *parts]).ravel().view("<u8"), sizes
