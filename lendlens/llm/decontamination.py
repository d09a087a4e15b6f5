"""Benchmark contamination detection using one suffix array per shard of the training corpus.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
binary-searches it for every benchmark suffix. The corpus is never shuffled. Words are encoded as
IDs from the benchmark vocabulary; an out-of-vocabulary word cannot be part of a match, so it
terminates a suffix. Words are compared exactly, not by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.arrays import sizes_to_offsets, find_segments
from lendlens.llm.batches import map_texts, struct_array
from lendlens.llm.rows import pack_rows, unpack_rows
from lendlens.llm.shards import shard_bytes
from lendlens.llm.word_suffixes import STOP, WordSuffixArray
from lendlens.llm.words import NON_ALPHANUMERIC, split_words
from lendlens.operators.joins import estimate_row_bytes
from lendlens.sources.scratch import checkpoint

BLOCK_BYTES = 16 * 2**20

_MATCH_SCHEMA = "struct<start long, length long, item_id string, item_start long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with the passages they share with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A match must span at least ``window_words`` words, or the whole of a shorter item.
    The following columns are added, replacing any with the same name:

    - ``matches``: every longest match, with its ``start`` and ``length`` in document words, its
      ``item_id`` as a string, and its ``item_start``. Matches of different items may overlap.
    - ``n_words`` and ``n_hit``: the total word count and the number covered by any match.
    - ``item_ids``: the distinct matched item IDs, sorted as strings.

    The benchmark is sized and broadcast in blocks of about ``block_bytes``; each block costs one
    pass over the corpus. Null texts, empty texts and an empty benchmark produce no matches. An
    item with a null ID still matches, but is omitted from ``item_ids``. Benchmark items are
    deduplicated. Each row is evaluated in full and independently, regardless of its ID; empty
    input returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spark = docs.sparkSession
    for block_idx, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        probe = spark.sparkContext.broadcast(_build_probe(block))
        result = _find_matches(
            column(text_col), probe, window_words, shard_bytes(spark)
        )
        matches = result.matches
        if block_idx:
            # Checkpoint earlier passes so a task never holds more than one broadcast block.
            docs = checkpoint(docs)
            matches = F.concat("matches", matches)
        docs = docs.withColumns(
            {"n_words": result.n_words, "matches": F.sort_array(matches)}
        )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return docs.withColumns(
        {"n_hit": _count_covered_words(F.col("matches")), "item_ids": item_ids}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows where ``find_contamination`` finds no match, with all columns unchanged."""
    annotated = find_contamination(
        pack_rows(docs, text=column(text_col)), benchmark, window_words
    )
    return unpack_rows(annotated.where(F.size("matches") == 0))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = checkpoint(
        benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(estimate_row_bytes(items))).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return (items.where(block_id == i).toArrow() for i in range(n_blocks))


def _build_probe(items: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Return the items' IDs, vocabulary, ``STOP``-delimited word IDs and word counts."""
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    sequence = np.insert(word_ids + 1, words.offsets[1:], STOP)
    return items["item_id"].combine_chunks(), vocabulary, sequence, words.counts


def _find_matches(
    text: Column, probe: Broadcast, window_words: int, batch_bytes: int
) -> Column:
    def search_shard(texts: pa.Array) -> pa.Array:
        item_ids, vocabulary, item_words, item_lengths = probe.value
        words = split_words(texts, NON_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.values, vocabulary).fill_null(STOP - 1).to_numpy() + 1
        )
        suffix_array = WordSuffixArray(np.insert(word_ids, words.offsets[1:], STOP))
        min_length = np.repeat(np.minimum(item_lengths, window_words), item_lengths + 1)
        hits = suffix_array.longest_matches(item_words, min_length)
        doc_starts = sizes_to_offsets(words.counts + 1)
        item_starts = sizes_to_offsets(item_lengths + 1)
        item_idx = find_segments(hits.probe_start, item_starts)
        matches = struct_array(
            start=hits.shard_start
            - doc_starts[find_segments(hits.shard_start, doc_starts)],
            length=hits.length,
            item_id=item_ids.take(item_idx),
            item_start=hits.probe_start - item_starts[item_idx],
        )
        by_doc = pa.ListArray.from_arrays(
            np.searchsorted(hits.shard_start, doc_starts), matches
        )
        return struct_array(n_words=words.counts, matches=by_doc)

    return map_texts(
        search_shard, text, f"n_words long, matches array<{_MATCH_SCHEMA}>", batch_bytes
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(end: Column, n_words: Column) -> Column:
        return F.struct(
            end.cast("long").alias("end"), n_words.cast("long").alias("n_words")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        return make_state(end, acc.n_words + end - F.greatest(acc.end, match.start))

    return F.aggregate(
        matches, make_state(F.lit(0), F.lit(0)), merge_match, lambda acc: acc.n_words
    )
