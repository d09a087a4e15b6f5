"""Test that each shard receives corpus-wide counts for its keys at any aggregation depth."""

from collections import Counter

import numpy as np
import pytest

from lendlens.llm import key_counts
from lendlens.llm.arrays import splitmix64_mix
from lendlens.llm.key_counts import KeyCounts, corpus_counts
from lendlens.llm.shards import SHARD_BYTES_CONF, Shards
from tests.helpers import get_physical_plan, settings


@pytest.mark.parametrize("max_fan_out", [key_counts.MAX_FAN_OUT, 3])
def test_counts_are_exact_and_corpus_is_shuffled_once(spark, monkeypatch, max_fan_out):
    def count_numbers(shard):
        numbers = np.array(b" ".join(shard.texts.to_pylist()).split(), dtype=np.uint64)
        keys, first_indices, counts = np.unique(
            splitmix64_mix(numbers), return_index=True, return_counts=True
        )
        return keys, counts, numbers[first_indices]

    def read_counts(shard, responses):
        return {"number": count_numbers(shard)[2], "n": corpus_counts(responses)}

    monkeypatch.setattr(key_counts, "MAX_FAN_OUT", max_fan_out)
    docs = spark.range(500).selectExpr(
        "id", "concat_ws(' ', 7, id % 90, id * id) AS text"
    )
    with settings(spark, {SHARD_BYTES_CONF: "1000"}):
        shards = Shards(docs, "id", "text")
    counts = KeyCounts(shards, lambda shard: [count_numbers(shard)[:2]])
    result_df = shards.apply(read_counts, "number long, n long", counts.answers())
    expected = Counter(number for i in range(500) for number in (7, i % 90, i * i))
    assert shards.count > 9 and set(result_df.collect()) == set(expected.items())
    assert counts.totals(kind=0).first() == (len(expected), 1500)
    assert (
        get_physical_plan(result_df).partition("== Initial Plan ==")[0].count("Range (")
        == 1
    )
