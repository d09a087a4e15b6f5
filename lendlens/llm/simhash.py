"""Near-duplicate detection using SimHash and an inverted index on (position, byte).

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes.
An index from (position, byte) to fingerprints therefore finds every such pair: count the postings
each pair shares, keep pairs with at least ``8 - d`` as candidates, and verify their exact distance.

Each posting list holds 1/256 of the fingerprints, too many for pairwise comparison, so the leading
postings are intersected by a shuffle instead. The first ``w`` matching positions of a close pair
lie within the first ``d + w``. Each combination of ``w`` of those positions and their byte values
defines a bucket (``cell``), and each cell builds its own index of the later positions. ``w`` grows
with the corpus and never affects the result.

Large clusters of near-duplicates can make a cell too big for pairwise comparison. Its fingerprints
are instead matched on their variants with up to half the allowed bits flipped, which is also exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.arrays import ranges, find_runs
from lendlens.llm.batches import map_texts, text_bytes, rebatch_by_group
from lendlens.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from lendlens.llm.rows import ROW, pack_rows, salted_join, unpack_rows
from lendlens.llm.words import split_words
from lendlens.operators.joins import join_lookup
from lendlens.sources.scratch import checkpoint

HASH_SEED = 42
N_BYTES = 8

# Larger cells are split into tiles of about this size, and each tile pair is searched separately.
TILE_SIZE = 512

# Comparing a fingerprint with one tile costs about as much as shuffling this many of its variants.
VARIANTS_PER_TILE = 64

_BATCH_BYTES = 2 * 2**20
_ROWS_PER_INDEX = 2048


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text's word shingles as a long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, so ties give 0. A text with fewer than ``shingle_words``
    words is a single shingle; null and blank texts return zero.
    """
    hash_batch = partial(_fingerprints, shingle_words=shingle_words)
    return map_texts(hash_batch, text, "long", _BATCH_BYTES)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively. Null and blank
    texts form one group, and long texts are not truncated. Rows with the same id count as one
    document and are all returned in the same group. Rows with a null id are never matched and get
    a null component. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = docs.select(
        column(id_col).cast("long").alias("id"),
        fingerprint(column(text_col), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(fingerprints_df, max_distance).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, with all columns.

    Ties on id are broken by row hash. Rows with a null id are always kept.
    """
    packed_df = pack_rows(docs, id=column(id_col).cast("long"), text=column(text_col))
    groups_df = near_duplicate_groups(
        packed_df, "id", "text", shingle_words, max_distance
    )
    canonical_ids_df = groups_df.where(F.col("id") == F.col("component_id")).select(
        "id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.xxhash64(F.to_json(ROW)))
    )
    canonical_df = (
        packed_df.where(F.isnotnull("id"))
        .drop("text")
        .join(canonical_ids_df.hint("merge"), "id", "semi")
    )
    deduped_df = canonical_df.withColumn("place", row_number).where("place = 1")
    return unpack_rows(deduped_df).union(docs.where(column(id_col).isNull()))


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and ``fingerprint`` columns of type long."""
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {N_BYTES - 1}, not {max_distance}"
        )
    fingerprints_df = checkpoint(fingerprints_df)
    valid_df = fingerprints_df.where(F.isnotnull("id"))
    distinct_df = checkpoint(
        valid_df.groupBy("fingerprint").agg(F.min("id").alias("parent"))
    )
    duplicates_df = salted_join(
        valid_df, distinct_df, "fingerprint", spread_by="id"
    ).where("id > parent")
    similarity_edges_df = _build_edges(distinct_df, max_distance, tile_size)
    edges_df = similarity_edges_df.union(
        duplicates_df.select(F.col("id").alias("node"), "parent")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "id")
    joined_df = valid_df.join(components_df.hint("merge"), "id", "left")
    result_df = joined_df.unionByName(
        fingerprints_df.where(F.isnull("id")), allowMissingColumns=True
    )
    return result_df.select(
        "id", "fingerprint", F.coalesce("parent", "id").alias("component_id")
    )


def _build_edges(
    distinct_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build edges connecting near-duplicate fingerprints, each identified by its smallest id."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "cell", _ROWS_PER_INDEX):
            left, right = _find_close_pairs(batch, max_distance)
            ids = batch["parent"].to_numpy()
            yield spanning_stars(ids[left], ids[right])

    masks = _cell_masks(distinct_df.count(), max_distance, tile_size)
    cell_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    members_df = distinct_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    )
    members_df = members_df.withColumn("cell", cell_key)
    tile_counts_df = members_df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    large_cells_df = checkpoint(tile_counts_df.where("n_tiles > 1"))
    members_df = join_lookup(members_df, large_cells_df, ["cell"]).fillna(
        1, ["n_tiles"]
    )
    n_variants = sum(
        math.comb(64, n_bits) for n_bits in range(math.ceil(max_distance / 2) + 1)
    )
    is_skewed = F.col("n_tiles") > math.ceil(n_variants / VARIANTS_PER_TILE)

    tiled_df = _pair_up_tiles(members_df.where(~is_skewed))
    edges_df = (
        tiled_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )
    if large_cells_df.where(is_skewed).count() == 0:
        return edges_df
    skewed_df = members_df.where(is_skewed).select("fingerprint", "parent").distinct()
    return edges_df.union(_build_edges_by_variants(skewed_df, max_distance))


def _build_edges_by_variants(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with a meet-in-the-middle search, avoiding pairwise comparison.

    Fingerprints that share a bit-flipped variant are linked to the smallest id whose fingerprint
    is within ``max_distance // 2`` bits of that variant.
    """
    n_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    initial_columns = {"bit": F.lit(-1), "n_flipped": F.lit(0)}
    variants_df = distinct_df.repartition(n_partitions, "fingerprint").withColumns(
        initial_columns
    )
    for _ in range(math.ceil(max_distance / 2)):
        # Flip bits in ascending order; bit 64 is a sentinel for no further flips.
        variants_df = variants_df.withColumn(
            "bit", F.expr("explode(sequence(least(bit + 1, 64), 64))")
        )
        variants_df = variants_df.withColumns(
            {
                "fingerprint": F.expr(
                    "fingerprint ^ if(bit < 64, shiftleft(1L, bit), 0)"
                ),
                "n_flipped": F.expr("n_flipped + int(bit < 64)"),
            }
        )
    is_within_radius = F.col("n_flipped") <= max_distance // 2
    min_id = F.min(F.when(is_within_radius, F.col("parent"))).over(
        Window.partitionBy("fingerprint")
    )
    matched_df = variants_df.withColumn("hub", min_id).where("hub != parent")
    return matched_df.selectExpr(
        "greatest(hub, parent) AS node", "least(hub, parent) AS parent"
    )


def _cell_masks(n_fingerprints: int, max_distance: int, tile_size: int) -> list[int]:
    """Return bit masks over the leading bytes, sized so an average cell fits in half a tile."""
    width = 2
    while n_fingerprints > 256**width * tile_size / 2:
        width += 1
    width = min(width, N_BYTES - max_distance)
    return [
        int.from_bytes(
            [255 * (p in positions) for p in range(N_BYTES)], "little", signed=True
        )
        for positions in combinations(range(max_distance + width), width)
    ]


def _pair_up_tiles(members_df: DataFrame) -> DataFrame:
    """Split each multi-tile cell into one cell per pair of tiles."""
    n_tiles = F.col("n_tiles")
    tile_id = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    paired_df = members_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    cell_key = F.xxhash64(
        "cell", F.least(tile_id, "other"), F.greatest(tile_id, "other")
    )
    return paired_df.where((tile_id != F.col("other")) | (n_tiles == 1)).select(
        cell_key.alias("cell"), "mask", "fingerprint", "parent"
    )


def _find_close_pairs(
    batch: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs in each cell by matching byte count, then verify Hamming distance."""
    fingerprints, masks = (
        batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    cell_ids = np.unique(batch["cell"].to_numpy(), return_inverse=True)[1].astype(
        np.uint64
    )
    encoded_pairs = []
    for shift in range(0, 8 * N_BYTES, 8):
        row_idx = np.flatnonzero((masks >> shift) == 0)
        index_keys = (cell_ids[row_idx] << 8) | (
            (fingerprints[row_idx] >> shift) & 0xFF
        )
        sort_order = np.argsort(index_keys, kind="stable")
        postings = row_idx[sort_order]
        starts, sizes = find_runs(index_keys[sort_order])
        list_start = np.repeat(starts, sizes)
        n_preceding = np.arange(len(postings)) - list_start
        preceding_idx = postings[ranges(list_start, n_preceding)]
        encoded_pairs.append(
            preceding_idx * len(batch) + np.repeat(postings, n_preceding)
        )
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    left, right = np.divmod(pairs, len(batch))
    is_candidate = (
        match_counts + np.bitwise_count(masks[left]) // 8 >= N_BYTES - max_distance
    )
    left = left[is_candidate]
    right = right[is_candidate]
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[is_match], right[is_match]


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, n_shingles = _shingle_hashes(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, N_BYTES).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles per text."""
    words = split_words(texts)
    word_bytes, bounds = text_bytes(words.values)
    joined_words = np.insert(word_bytes, bounds[1:], ord(" ")).tobytes()
    word_starts = bounds + np.arange(len(bounds))
    width = np.minimum(words.counts, shingle_words)
    n_shingles = words.counts - width + (width > 0)
    first_word_idx = ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(width, n_shingles)] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(joined_words[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(first_word_idx)), n_shingles
