"""Test that raked probabilities and the resulting samples match the target marginals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.llm import queries
from lendlens.llm.mixing import TemperatureWeights, sample_mixture, mixture_report, rake
from lendlens.llm.topics import count_words_and_assign_topic
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, settings, table
from tests.llm.corpora import with_conflicting_columns

DOCS_SCHEMA = "doc_id long, source string, size long"


def report(mixture_df, *group_cols):
    rows = mixture_report(mixture_df, group_cols).collect()
    return {(row.column_name, row.value): row for row in rows}


def test_matches_three_correlated_marginals(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', concat('s', id % 4)) AS source",
        "if(id % 3 = 0 AND id % 5 > 0 OR id % 7 < 3, 'en', null) AS lang",
        "if(id % 11 < 3 OR id % 12 = 0, 'law', 'news') AS topic",
        "10 + id % 13 * 20 AS n_tokens",
    )
    targets = {
        "source": TemperatureWeights(0),
        "lang": {"en": 1, None: 1},
        "topic": {"law": 2, "news": 3},
    }
    mixture_df = sample_mixture(docs, targets, token_share=0.25)
    token_budget = docs.agg(F.sum("n_tokens")).first()[0] / 4
    shares = {"en": 0.5, None: 0.5, "law": 0.4, "news": 0.6}
    for (_, value), row in report(mixture_df, *targets).items():
        assert row.expected_tokens == pytest.approx(
            shares.get(value, 0.2) * token_budget, rel=1e-4
        )
        assert row.sampled_tokens == pytest.approx(row.expected_tokens, rel=0.07)
    repartitioned_df = sample_mixture(docs.repartition(5), targets, token_share=0.25)
    assert (
        mixture_df.select("doc_id", "sampled")
        .exceptAll(repartitioned_df["doc_id", "sampled"])
        .isEmpty()
    )


def test_join_based_raking_matches_in_memory_raking(spark):
    token_counts = [("x", "p", 90), ("x", None, 35), ("y", "p", 30), ("y", None, 10)]
    cells = table(spark, "a string, b string, tokens long", *token_counts)
    targets = {"a": {"x": 2, "y": 1}, "b": TemperatureWeights(0.5)}
    in_memory = rake(cells, targets, 0.3, tolerance=0.01).collect()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(rake(cells, targets, 0.3, tolerance=0.01).collect(), in_memory)
    # Raking only scales rows and columns, so it preserves the table's odds ratio.
    p = {(row.a, row.b): row.probability for row in in_memory}
    assert p["x", "p"] * p["y", None] == pytest.approx(p["x", None] * p["y", "p"])


def test_handles_edge_cases_and_infeasible_targets(spark):
    rows = [(1, "big", 450), (1, "big", 450), (None, "big", None), (2, "big", -5)]
    rows += [(3, "small", 50), (4, "unlisted", 25), (5, None, 25), (6, "hollow", 0)]
    weights = {"big": 1, "small": 1, "hollow": 5, "absent": 5}
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, *rows))
    actual = sample_mixture(
        docs, {"source": weights}, token_share=0.9, tokens_col="size"
    ).collect()
    assert_same_rows([row[:3] for row in actual], rows)
    assert {(row.source, row.probability) for row in actual if row.probability} == {
        ("big", 0.5),
        ("small", 1.0),
    }
    assert [row.doc_id for row in actual if row.sampled and row.source != "big"] == [3]
    assert len({row.sampled for row in actual if row.doc_id == 1}) == 1


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert sample_mixture(
        table(spark, DOCS_SCHEMA), {"source": TemperatureWeights(0.5)}, 0.5, "size"
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        sample_mixture(table(spark, DOCS_SCHEMA), {"source": {"a": -1}}, 0.5, "size")


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = table(
        spark, "text string", None, "plain", "LAW, court; a doctor", "court or doctor"
    )
    actual = texts.select(count_words_and_assign_topic(F.col("text"))).collect()
    expected = [(0, "general"), (1, "general"), (4, "law"), (3, "health")]
    assert [tuple(row[0]) for row in actual] == expected


def test_query_applies_temperature_weights_to_every_marginal(spark, sample_dir):
    rows = queries.mixture_margins(spark, sample_dir).collect()
    for name, target in queries.MIXTURE.items():
        tokens, expected = np.array(
            [row[2:4] for row in rows if row.column_name == name]
        ).T
        weights = tokens**target.exponent
        assert len(tokens) > 1
        assert expected == pytest.approx(
            weights / weights.sum() * tokens.sum() / 2, rel=1e-3
        )
