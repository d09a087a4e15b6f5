"""Test the sharded backoff automaton against the recursive n-gram probability formula."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlens.llm import queries
from lendlens.llm.backoff_automaton import END, BackoffAutomaton, NgramTrie
from lendlens.llm.ngram_scoring import score_with_ngrams
from lendlens.llm.shards import SHARD_BYTES_CONF
from tests.helpers import assert_same_rows, get_physical_plan, settings
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.odd_tables import read_rows


def compute_expected_scores(rows, is_held_out, order, smoothing=8.0):
    def extract_ngrams(text):
        tokens = [None, *split_words(lower_ascii(text)), None]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        gram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for gram in extract_ngrams(text)
    ]
    counts = Counter(
        gram[start:] for gram in train_ngrams for start in range(len(gram))
    )
    denominator = len(train_ngrams) + sum(len(gram) == 1 for gram in counts) + 1

    def compute_probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / denominator
        context_count = counts[gram[:-1]]
        backoff_prob = compute_probability(gram[1:])
        prior = smoothing * context_count**0.75
        return (
            (counts[gram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    for doc_id, text in rows:
        ngrams = extract_ngrams(text)
        n_known = sum(counts[gram[-1:]] > 0 for gram in ngrams)
        unigram_score = sum(
            math.log10(compute_probability(gram[-1:])) for gram in ngrams
        )
        score = sum(math.log10(compute_probability(gram)) for gram in ngrams)
        metrics = (
            len(ngrams),
            n_known,
            len(train_ngrams),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )
        yield doc_id, is_held_out(doc_id), *metrics


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 2**23), (2, 2**23), (3, 2**15), (5, 2**17)]
)
def test_scores_match_formula_for_any_shard_size(spark, order, shard_bytes):
    rows = [
        *((i, make_random_text(i % 40, 3 * i, "aB")) for i in range(70)),
        *make_edge_case_rows(),
    ]
    with settings(spark, {SHARD_BYTES_CONF: str(shard_bytes)}):
        docs = with_conflicting_columns(documents(spark, rows))
        actual = score_with_ngrams(
            docs, F.col("doc_id") % 3 == 1, order=order
        ).collect()
    expected = compute_expected_scores(
        rows, lambda doc_id: doc_id is None or doc_id % 3 == 1, order
    )
    assert_same_rows(actual, list(expected))


def test_next_token_probabilities_sum_to_one():
    texts = pa.array(["a b a c a b", "b b a", "", "unseen a b c"])
    trie = NgramTrie(texts, np.array([True, True, True, False]), order=3)
    unigram_counts = trie.counts[trie.levels[0]]
    denominator = unigram_counts.sum() + np.count_nonzero(unigram_counts) + 1
    automaton = BackoffAutomaton(trie, trie.counts, denominator, smoothing=2.0)
    for history in ([], [1], [1, 2], [2, 2], [3, 3], [4], [4, 1]):
        sequences = [
            np.array([END, *history, token]) for token in range(len(unigram_counts))
        ]
        assert sum(
            10 ** automaton.traverse(seq)[-1] for seq in sequences
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    (row,) = score_with_ngrams(documents(spark, [(1, "a b")]), F.lit(True)).collect()
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_with_ngrams(documents(spark, []), F.lit(False)).isEmpty()


def test_query_beats_unigram_baseline_on_held_out_texts_and_shuffles_texts_once(
    spark, tiny_dir
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    scores_df = queries.fluency_scores(spark, tiny_dir)
    actual = scores_df.collect()
    assert_same_rows(actual, list(compute_expected_scores(rows, is_held_out, 3)))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
    assert (
        get_physical_plan(scores_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
