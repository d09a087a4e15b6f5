"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lendlens.llm import queries, simhash
from lendlens.llm.components import EDGE_SCHEMA, connected_components
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.odd_tables import read_rows


def compute_expected_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_expected_groups(fingerprints, max_distance=4):
    rows_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    labels = {doc_id: doc_id for doc_id, _ in rows_with_id}
    for (a, bits_a), (b, bits_b) in combinations(rows_with_id, 2):
        if (bits_a ^ bits_b).bit_count() <= max_distance and labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, to_signed_int64(bits), labels.get(doc_id))
        for doc_id, bits in fingerprints
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    base = make_random_text("base", 600)
    rows = [(5, base), (3, base.upper()), (9, base + " more"), *make_edge_case_rows()]
    actual = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        actual,
        compute_expected_groups(
            [(i, compute_expected_fingerprint(text)) for i, text in rows]
        ),
    )
    assert {row.component_id for row in actual if row.doc_id in (3, 5, 9)} == {3}


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 512), (4, 8), (4, 1), (3, 1), (7, 512)]
)
def test_groups_match_brute_force_across_bit_positions_and_tile_sizes(
    spark, max_distance, tile_size
):
    rng, fingerprints = random.Random(1), []
    for positions in [*combinations(range(8), 4), *combinations(range(8), 5)]:
        bits = rng.getrandbits(64)
        fingerprints += [
            bits,
            bits ^ sum(1 << 8 * p + rng.randrange(8) for p in positions),
        ]
    center = rng.getrandbits(64)
    fingerprints += [
        center ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(130)
    ]
    fingerprints += [
        center ^ sum(1 << bit for bit in rng.sample(range(64), 2)) for _ in range(20)
    ]
    rows = list(enumerate(rng.sample(fingerprints, len(fingerprints))))
    df = table(
        spark,
        "id long, fingerprint long",
        *[(i, to_signed_int64(bits)) for i, bits in rows],
    )
    groups_df = simhash.group_fingerprints(df, max_distance, tile_size)
    assert_same_rows(groups_df.collect(), compute_expected_groups(rows, max_distance))


@pytest.mark.parametrize("n_fingerprints", [10**3, 10**8, 10**11])
def test_cell_masks_cover_all_pairs_sharing_four_bytes(n_fingerprints):
    masks = [
        mask % 2**64
        for mask in simhash._cell_masks(n_fingerprints, 4, simhash.TILE_SIZE)
    ]
    assert n_fingerprints / 2 ** masks[0].bit_count() <= simhash.TILE_SIZE
    for positions in combinations(range(8), 4):
        shared_bits = sum(255 << 8 * p for p in positions)
        assert any(mask & shared_bits == mask for mask in masks)


def test_connected_components_maps_chain_and_star_nodes_to_min_id(spark):
    chain = random.Random(2).sample(range(100, 140), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(900, leaf) for leaf in range(500, 900)]
    expected = [(node, 100) for node in range(101, 140)] + [
        (node, 500) for node in range(501, 901)
    ]
    assert_same_rows(
        connected_components(table(spark, EDGE_SCHEMA, *edges)).collect(), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    duplicate = make_random_text("copy", 80)
    unique = make_random_text("other", 80)
    rows = [
        (7, duplicate),
        (4, duplicate),
        (4, duplicate),
        (8, unique),
        (2, None),
        (3, " "),
        (None, duplicate),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        [r[:2] for r in deduped_df.collect()],
        [(4, duplicate), (8, unique), (2, None), rows[-1]],
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        simhash.near_duplicate_groups(documents(spark, []), max_distance=8)


def test_near_duplicates_query_returns_hex_fingerprints(spark, sample_dir):
    fingerprints = [
        (r["doc_id"], compute_expected_fingerprint(r["text"]))
        for r in read_rows(sample_dir, "documents")
    ]
    expected = [
        (i, f"{bits % 2**64:016x}", group)
        for i, bits, group in compute_expected_groups(fingerprints)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir).collect(), expected)
