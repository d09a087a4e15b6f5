"""Check running totals, ranks and lookups against plain Python, on small- and large-data paths."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import (
    SizedTable,
    with_running_aggregates,
    descending_order,
    with_group_aggregates,
    with_row_number,
)
from tests.helpers import assert_same_rows, get_physical_plan, settings, table


def get_max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [["g"], []])
def test_running_aggregates_match_python_reference(spark, at_any_size, by):
    rng = random.Random(5)
    group_keys = ["hot"] * 20 + [None] * 8 + [f"g{i}" for i in range(30)]
    rows = [
        (rng.choice(group_keys), x, rng.randrange(5), rng.choice([None, rng.random()]))
        for x in range(600)
    ]
    rows_by_group = defaultdict(list)
    for row in rows:
        rows_by_group[row[0] if by else None].append(row)
    expected = [
        (
            *row,
            sum(other[2] for other in group[:i]),
            sum(other[2] for other in group),
            max(
                (other[3] for other in group[:i] if other[3] is not None), default=None
            ),
        )
        for group in rows_by_group.values()
        for i, row in enumerate(group)
    ]
    df = table(
        spark, "g string, x int, n bigint, v double", *rng.sample(rows, len(rows))
    )
    actual = with_running_aggregates(
        SizedTable.measure(df), by, ["x"], sums=["n"], maxima=["v"]
    )
    assert_same_rows(actual.rows.collect(), expected)


def test_row_number_sorts_descending_with_nulls_last_and_ties_by_code_point(
    spark, at_any_size
):
    rows = [("\U0001f3e0", 1.0), ("\uffee", 1.0), ("a", None), ("b", 2.0), ("B", 2.0)]
    sized_table = SizedTable.measure(table(spark, "name string, x double", *rows))
    ranked_df = with_row_number(sized_table, [], [*descending_order("x"), "name"]).rows
    assert {row.name: row.place for row in ranked_df.collect()} == {
        "B": 1,
        "b": 2,
        "\uffee": 3,
        "\U0001f3e0": 4,
        "a": 5,
    }


@pytest.mark.parametrize(("by", "totals"), [(["g"], [3, 3, 12, 12]), ([], [15] * 4)])
def test_group_aggregates_are_added_to_all_rows_including_null_keys(
    spark, at_any_size, by, totals
):
    df = table(spark, "g string, n bigint", ("a", 1), ("a", 2), (None, 4), (None, 8))
    result_df = with_group_aggregates(
        SizedTable.measure(df), by, {"total": F.sum("n")}
    ).rows
    assert [row.total for row in result_df.orderBy("n").collect()] == totals


def test_large_group_with_narrow_value_range_is_sorted_across_partitions(
    spark, as_if_huge
):
    df = spark.range(50_000).selectExpr("'only' AS g", "1e9 + id / 1e6 AS x", "1 AS n")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_running_aggregates(
            SizedTable.measure(df), ["g"], ["x"], ["n"]
        ).rows
        assert get_max_partition_fraction(result_df.where("n_before >= 0")) < 0.2


def test_group_aggregates_avoid_partition_skew_on_hot_key(spark, as_if_huge):
    df = spark.range(20_000, numPartitions=64).selectExpr(
        "if(id < 16000, -1, id div 2) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_group_aggregates(
            SizedTable.measure(df), ["k"], {"size": F.count("*")}
        ).rows
        assert get_max_partition_fraction(result_df.where("size > 0")) < 0.35
        assert dict(result_df.groupBy("size").count().collect()) == {
            16_000: 16_000,
            2: 4000,
        }


def test_small_lookup_table_is_broadcast(spark):
    joined_df = join_lookup(
        spark.range(100), spark.range(5).withColumn("v", F.lit("x")), ["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_large_lookup_table_uses_sort_merge_join_without_skew(spark, as_if_huge):
    df = spark.range(20_000, numPartitions=64).selectExpr(
        "id", "if(id < 19000, 0, id) AS k"
    )
    lookup_df = spark.range(19_500).selectExpr("id AS k", "string(id) AS name")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(df, lookup_df, ["k"])
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.35
        assert joined_df.agg(F.count("*"), F.count("name")).first() == (20_000, 19_500)
