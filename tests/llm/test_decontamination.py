"""Test suffix-array decontamination against a brute-force search over all alignments."""

import random
import re
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lendlens.llm import queries, queries_sql, word_suffixes
from lendlens.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from lendlens.llm.shards import SHARD_BYTES_CONF
from lendlens.llm.word_suffixes import STOP, WordSuffixArray
from lendlens.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
    table,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_expected_contamination(text, items, window):
    words, matches = split(text), []
    for item_id, item in [(i, split(item_text)) for i, item_text in set(items)]:
        starts = [pos for pos, word in enumerate(words) if word in item]
        for start, item_start in ((a, b) for a in starts for b in range(len(item))):
            pairs = zip(words[start : start + len(item)], item[item_start:])
            length = [*(a == b for a, b in pairs), False].index(False)
            extends_left = (
                start and item_start and words[start - 1] == item[item_start - 1]
            )
            if length >= min(window, len(item)) and not extends_left:
                matches.append((start, length, item_id and str(item_id), item_start))
    matched_positions = {
        start + offset for start, length, *_ in matches for offset in range(length)
    }
    return (
        len(words),
        len(matched_positions),
        sorted({m[2] for m in matches} - {None}),
        sorted(map(str, matches)),
    )


@given(st.lists(st.integers(0, 3), max_size=60))
@hypothesis_settings(deadline=None, database=None)
def test_suffixes_are_sorted_up_to_stop_token(word_ids):
    words = [*word_ids, STOP]
    starts = WordSuffixArray(np.array(words)).suffixes.tolist()
    suffixes = [words[start : words.index(STOP, start)] for start in starts]
    assert suffixes == sorted(suffixes)
    assert sorted(starts) == [pos for pos, word in enumerate(words) if word != STOP]


@given(
    *[st.lists(st.sampled_from([STOP, 1, 1, 1, 2, 2, 3]), max_size=40)] * 2,
    st.integers(1, 4),
)
@hypothesis_settings(deadline=None, database=None, max_examples=300)
def test_search_finds_all_maximal_matches(probe_words, shard_words, min_length):
    probe = [*probe_words, STOP]
    shard = [*shard_words, STOP]
    expected = []
    for a, b in product(range(len(probe)), range(len(shard))):
        length = [x == y != STOP for x, y in zip(probe[a:], shard[b:])].index(False)
        if length >= min_length and not probe[a - 1] == shard[b - 1] != STOP:
            expected.append((a, b, length))
    index = WordSuffixArray(np.array(shard))
    matches = index.longest_matches(np.array(probe), np.full(len(probe), min_length))
    assert sorted(zip(*matches)) == expected


def test_binary_search_count_is_linear_in_item_length():
    item = np.append(np.random.default_rng(7).integers(1, 500, 2000), STOP)
    index = WordSuffixArray(np.tile(item, 3))
    with patch.object(index, "_bisect", wraps=index._bisect) as bisect_spy:
        matches = index.longest_matches(item, np.full(len(item), 10))
    assert matches.length.tolist() == [2000] * 3
    assert sum(len(call.args[0]) for call in bisect_spy.call_args_list) < 10 * len(item)


def test_repeated_word_search_cost_is_linear_in_match_count():
    item, shard = (
        np.append(np.ones(n_words, dtype=int), STOP) for n_words in (200, 20_000)
    )
    index = WordSuffixArray(shard)
    with patch.object(
        word_suffixes, "ranges", wraps=word_suffixes.ranges
    ) as ranges_spy:
        matches = index.longest_matches(item, np.full(len(item), 10))
    assert len(matches.length) == (20_000 - 9) + (200 - 10)
    assert sum(call.args[1].sum() for call in ranges_spy.call_args_list) < 3 * len(
        matches.length
    )


@pytest.mark.parametrize(
    ("block_bytes", "shard_bytes"), [(BLOCK_BYTES, 2**23), (500, 300)]
)
def test_finds_all_maximal_matches_for_any_block_and_shard_size(
    spark, block_bytes, shard_bytes
):
    rng = random.Random(4)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "é", "4"], k=n_words))

    items = [
        (i, make_text(n_words)) for i, n_words in enumerate((3, 4, 5, 9, 14, 14), 8)
    ]
    items += [
        (20, None),
        (21, "..."),
        (22, "ab " * 6),
        (23, "ONE"),
        (None, "école"),
        items[0],
    ]
    items += [(9, " ".join(make_random_text("long", 60_000).split()[-7:]))]
    rows = [*((i, make_text(i)) for i in range(60)), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = table(spark, ITEMS_SCHEMA, *items)
    with settings(spark, {SHARD_BYTES_CONF: str(shard_bytes)}):
        actual = find_contamination(
            docs, benchmark, 5, block_bytes=block_bytes
        ).collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                r.n_hit,
                r.item_ids,
                sorted(str(tuple(m)) for m in r.matches),
            )
            for r in actual
        ],
        [
            (doc_id, *compute_expected_contamination(text, items, 5))
            for doc_id, text in rows
        ],
    )


def test_drops_only_documents_matching_a_full_window(spark):
    item = make_random_text("item", 20).split()
    clean_rows = [(1, " ".join(item[:9])), (2, " ".join(item[9:18])), (3, None)]
    contaminated_rows = [
        (4, "Quote: " + "-".join(item[5:15]).upper()),
        (None, " ".join(item)),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows, n_partitions=1)
    )
    result_df = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, (1, " ".join(item))))
    assert_same_rows(result_df.collect(), docs.where("doc_id <= 3").collect())
    assert drop_contaminated(docs, table(spark, ITEMS_SCHEMA)).count() == 5
    assert drop_contaminated(
        docs.limit(0), table(spark, ITEMS_SCHEMA, (1, "a"))
    ).isEmpty()


def test_query_matches_reference_sql_without_shuffle(spark, tiny_dir):
    result_df = queries.benchmark_overlap(spark, tiny_dir)
    assert_matches_sql(result_df, tiny_dir, queries_sql.BENCHMARK_OVERLAP)
    assert not result_df.where("contaminated").isEmpty()
    tables = [read_table(spark, tiny_dir, name) for name in ("documents", "benchmark")]
    assert "Exchange" not in get_physical_plan(drop_contaminated(*tables))
