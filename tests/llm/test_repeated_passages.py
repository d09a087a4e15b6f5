"""Test deep-shallow suffix sorting and passage deduplication against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lendlens.llm import queries, queries_sql
from lendlens.llm.deep_shallow import sort_suffixes
from lendlens.llm.repeated_passages import (
    MAX_ANCHOR_STRETCHES,
    remove_repeated_passages,
)
from lendlens.llm.shards import SHARD_BYTES_CONF
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def compute_expected_removal(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        drop_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                drop_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for drop, run in groupby(range(len(data)), drop_mask.__getitem__)
            if drop
        ]
        kept_bytes = bytes(byte for byte, drop in zip(data, drop_mask) if not drop)
        yield doc_id, len(data), [(run[0], len(run)) for run in runs], kept_bytes


def run_passage_removal(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in rows
    ]


@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"a" * 9, b"ab" * 20]), max_size=40
    ),
    st.integers(1, 60),
    st.sampled_from([0, 8, 32]),
)
@hypothesis_settings(deadline=None, database=None, max_examples=300)
def test_deep_shallow_sorting_orders_every_bucket(parts, depth, shallow_depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    bucket_sizes = np.array([len(starts) // 3, 0, len(starts) - len(starts) // 3])
    order, is_new_key = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, bucket_sizes, depth, shallow_depth
    )
    keys = [(start >= bucket_sizes[0], text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(is_new_key) == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes", "max_stretches"),
    [(100, 2**23, MAX_ANCHOR_STRETCHES), (100, 20_000, 2), (9, 20_000, 20)],
)
def test_removal_is_exact_for_any_shard_size(spark, window, shard_bytes, max_stretches):
    rng = random.Random(5)
    source = make_random_text("source", 400, "abcé語")

    def concat_random_substrings():
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(5))]
        return "".join(source[start : start + rng.randrange(200)] for start in starts)

    long_text = make_random_text("long", 9000)
    texts = [
        *(concat_random_substrings() for _ in range(80)),
        *EDGE_CASE_TEXTS,
        *[source[:300]] * 40,
    ]
    texts += [
        long_text,
        long_text[20_000:] + long_text[:17_000],
        long_text[:99],
        long_text[:100],
        long_text[100:200],
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    with settings(spark, {SHARD_BYTES_CONF: str(shard_bytes)}):
        docs = with_conflicting_columns(documents(spark, rows))
        actual = run_passage_removal(
            docs, window_bytes=window, max_anchor_stretches=max_stretches
        )
    assert_same_rows(actual, list(compute_expected_removal(rows, window)))


def test_duplicate_and_null_id_rows_count_as_later_occurrences(spark):
    text = make_random_text("copy", 50)
    fully_removed = (len(text), [(0, len(text))], b"")
    actual = run_passage_removal(
        documents(spark, [(None, text), (7, text), (7, text), (None, None)])
    )
    expected = [
        (7, len(text), [], text.encode()),
        (7, *fully_removed),
        (None, *fully_removed),
        (None, 0, [], b""),
    ]
    assert_same_rows(actual, expected)


def test_split_multibyte_character_becomes_replacement_character(spark):
    rows = [(1, "abcdefgh" + "é"), (2, "abcdefgh" + "è!")]
    result_df = remove_repeated_passages(
        documents(spark, rows), window_bytes=8
    ).orderBy("doc_id")
    assert [row.kept_text for row in result_df.collect()] == ["abcdefghé", "\ufffd!"]


def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark):
    assert run_passage_removal(documents(spark, [])) == []
    assert run_passage_removal(documents(spark, [(1, "short")])) == [
        (1, 5, [], b"short")
    ]


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, tiny_dir):
    result_df = queries.repeated_passages(spark, tiny_dir)
    assert_matches_sql(result_df, tiny_dir, queries_sql.REPEATED_PASSAGES)
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
