"""Partition a corpus into size-bounded shards for multi-pass operators."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.functions.names import column
from lendlens.llm.batches import ROW_BYTES, map_texts

SHARD_BYTES_CONF = "spark.lendlens.shardBytes"

_MIN_SHARD_BYTES = 256 * 2**10
_TASKS_PER_CORE = 32

Columns = dict[str, object]


def shard_bytes(spark: SparkSession) -> int:
    """Return the target bytes of text per shard. Indexing needs about 25 times that in memory."""
    return int(spark.conf.get(SHARD_BYTES_CONF, str(8 * 2**20)))


class Shard(NamedTuple):
    """The documents in one shard, sorted by id regardless of input order."""

    number: int
    rows: pa.Table
    texts: pa.Array


class Shards:
    """Documents hash-partitioned by id and text, so that a retried task sees the same shard.

    Hashing both columns avoids skew from duplicate texts or duplicate ids. Texts are compressed
    and shuffled once, and every pass within a query reuses that shuffle. For a large corpus,
    each task processes many shards sequentially.
    """

    def __init__(
        self, docs: DataFrame, id_col: str, text_col: str, **extra_columns: Column
    ):
        spark = docs.sparkSession
        doc_id = column(id_col)
        text = F.coalesce(column(text_col), F.lit(""))
        self.n_bytes = docs.agg(F.sum(F.octet_length(text) + ROW_BYTES)).first()[0] or 0
        n_cores = spark.sparkContext.defaultParallelism
        min_parallelism = min(n_cores, self.n_bytes // _MIN_SHARD_BYTES)
        self.count = max(
            math.ceil(self.n_bytes / shard_bytes(spark)), min_parallelism, 1
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.n_tasks = min(self.count, max(n_partitions, _TASKS_PER_CORE * n_cores))
        shard_id = F.pmod(F.xxhash64(doc_id, text), F.lit(self.count))
        sharded_df = docs.select(
            shard_id.alias("shard"),
            doc_id.alias("id"),
            map_texts(_compress_texts, text, "binary").alias("text"),
            *[value.alias(name) for name, value in extra_columns.items()],
        )
        self._groups = self.deal(sharded_df, F.col("shard"), "shard")

    def deal(self, df: DataFrame, group_id: Column, *keys: str) -> GroupedData:
        """Group rows by ``keys`` and assign the groups to tasks round-robin by ``group_id``.

        With so few large groups, hash partitioning would leave a third of the tasks idle and
        assign several groups to others.
        """
        assigned_df = df.withColumn("task", (group_id % self.n_tasks).cast("int"))
        return assigned_df.repartitionById(self.n_tasks, "task").groupBy("task", *keys)

    def apply(
        self, func: Callable[..., Columns], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func(shard, *parts)`` on every non-empty shard.

        Each of ``side_inputs`` must have a ``shard`` column; ``func`` receives the rows of each
        that belong to the current shard.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        part_cols = [f"part_{number}" for number in range(len(side_inputs))]

        def process_shard(rows: pa.Table, side_data: pa.Table | None) -> pa.Table:
            if not len(rows):
                return arrow_schema.empty_table()
            parts = [side_data[name].drop_null().combine_chunks() for name in part_cols]
            columns = func(_load_shard(rows), *map(pa.Table.from_struct_array, parts))
            return pa.table(columns, schema=arrow_schema)

        if not side_inputs:
            return self._groups.applyInArrow(
                lambda rows: process_shard(rows, None), schema
            )
        packed_dfs = [
            df.select("shard", F.struct("*").alias(name))
            for name, df in zip(part_cols, side_inputs)
        ]
        side_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), packed_dfs
        )
        cogrouped = self._groups.cogroup(self.deal(side_df, F.col("shard"), "shard"))
        return cogrouped.applyInArrow(process_shard, schema)

    def to_every_shard(self, single_row_df: DataFrame) -> DataFrame:
        """Replicate a single row to every shard, for use as a side input to ``apply``."""
        shard_ids = F.sequence(F.lit(0).cast("long"), F.lit(self.count - 1))
        return single_row_df.withColumn("shard", F.explode(shard_ids))


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary()
    )


def _load_shard(rows: pa.Table) -> Shard:
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        [decompress(text) for text in rows["text"].to_pylist()], pa.large_binary()
    )
    return Shard(
        rows["shard"][0].as_py(), rows.drop_columns(["task", "shard", "text"]), texts
    )
