"""Score a corpus with a distributed n-gram language model trained on that corpus.

The model is not pruned, so it grows with the corpus and cannot be broadcast. Each shard requests
the corpus-wide counts of its own n-grams, builds the corresponding part of the automaton, and uses
it to score its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.arrays import segment_sums
from lendlens.llm.backoff_automaton import BackoffAutomaton, NgramTrie
from lendlens.llm.key_counts import KeyCounts, corpus_counts
from lendlens.llm.shards import Columns, Shard, Shards

_SCORE_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_with_ngrams(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    smoothing: float = 8.0,
) -> DataFrame:
    """Train an n-gram model on the rows that are not ``held_out`` and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
    The result has one row per input row: its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (corpus total), ``base_score`` (log10 probability under
    add-one unigrams), ``score`` (under the ``BackoffAutomaton``) and its ``perplexity``.

    A null or empty text consists of only the end token. Texts are not truncated. Every row is
    counted regardless of its id, including duplicates. A null ``held_out`` is treated as true.
    With no training rows, all tokens are unknown and all scores are 0. Other columns are ignored,
    and empty input returns no rows.

    Words are identified by 64-bit hashes. For longer n-grams, the hash width is the bit length of
    the corpus size in bytes plus 18, clamped to 48-64 bits, which gives a collision rate of about
    one in a million.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    shards = Shards(docs, id_col, text_col, held_out=F.coalesce(held_out, F.lit(True)))
    hash_bits = min(max(shards.n_bytes.bit_length() + 18, 48), 64)
    counts = KeyCounts(shards, partial(_count_ngrams, order=order, hash_bits=hash_bits))
    totals = shards.to_every_shard(counts.totals(kind=0))
    score_fn = partial(
        _score_shard, order=order, hash_bits=hash_bits, smoothing=smoothing
    )
    id_type = docs.select(column(id_col)).dtypes[0][1]
    scores = shards.apply(
        score_fn, f"id {id_type}, {_SCORE_SCHEMA}", counts.answers(), totals
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


def _count_ngrams(
    shard: Shard, order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    trie = _build_trie(shard, order)
    for keys, ngram_ids in _sorted_keys(trie, hash_bits):
        yield keys, trie.counts[ngram_ids]


def _score_shard(
    shard: Shard,
    answers: pa.Table,
    totals: pa.Table,
    order: int,
    hash_bits: int,
    smoothing: float,
) -> Columns:
    trie = _build_trie(shard, order)
    counts = np.zeros(len(trie.arcs), dtype=np.int64)
    for kind, (_, ngram_ids) in enumerate(_sorted_keys(trie, hash_bits)):
        counts[ngram_ids] = corpus_counts(answers, kind)
    vocab_size = totals["n_keys"][0].as_py()
    n_train_tokens = totals["total"][0].as_py()
    denominator = n_train_tokens + vocab_size + 1
    log_probs = BackoffAutomaton(trie, counts, denominator, smoothing).traverse(
        trie.tape
    )
    token_counts = counts[trie.levels[0]][trie.tape[1:]]
    return {
        "id": shard.rows["id"],
        "held_out": shard.rows["held_out"],
        "n_tokens": np.diff(trie.offsets),
        "n_known": segment_sums(token_counts > 0, trie.offsets),
        "train_tokens": np.full(len(shard.rows), n_train_tokens),
        "base_score": segment_sums(
            np.log10((token_counts + 1) / denominator), trie.offsets
        ),
        "score": segment_sums(log_probs, trie.offsets),
    }


def _build_trie(shard: Shard, order: int) -> NgramTrie:
    return NgramTrie(shard.texts, ~shard.rows["held_out"].to_numpy(), order)


def _sorted_keys(
    trie: NgramTrie, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys in ascending order and their trie indices for each n-gram length."""
    for length, (level, hashes) in enumerate(zip(trie.levels, trie.hashes()), start=1):
        unused_bits = 0 if length == 1 else 64 - hash_bits
        sort_order = np.argsort(hashes)
        yield hashes[sort_order] >> unused_bits << unused_bits, sort_order + level.start
