"""Test that shard sizes stay balanced under data skew."""

import pytest
from pyspark.sql import functions as F

from lendlens.llm.shards import SHARD_BYTES_CONF, Shards
from tests.helpers import get_physical_plan, settings, values


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [
        ("if(id % 3 = 0, 0, id)", "string(id)"),
        ("if(id % 3 = 0, null, id)", "string(id)"),
        ("id", "if(id % 3 = 0, 'copy', string(id))"),
    ],
)
def test_shards_stay_balanced_with_skewed_ids_or_texts(spark, doc_id, text):
    docs = spark.range(3000).selectExpr(f"{doc_id} AS doc_id", f"{text} AS text")
    with settings(spark, {SHARD_BYTES_CONF: "10000"}):
        shards = Shards(docs, "doc_id", "text")
    sizes = values(
        shards.apply(lambda shard: {"n_rows": [len(shard.rows)]}, "n_rows long")
    )
    assert sum(sizes) == 3000 and max(sizes) < 1.3 * 3000 / shards.count < 1000


def test_every_task_gets_one_shard_and_each_side_is_shuffled_once(spark):
    docs = spark.range(3000).selectExpr("id", "string(id) AS text")
    with settings(spark, {SHARD_BYTES_CONF: "10000"}):
        shards = Shards(docs, "id", "text")
    side_input_df = shards.to_every_shard(spark.range(1))
    counts_df = shards.apply(
        lambda shard, side_rows: {"n_letters": [len(side_rows)]},
        "n_letters long",
        side_input_df,
    )
    result_df = counts_df.select(F.spark_partition_id(), "n_letters")
    assert result_df.collect() == [
        (partition_id, 1) for partition_id in range(shards.count)
    ]
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange")
        == 2
    )
