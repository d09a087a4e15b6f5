"""Integration tests for the corpus pipeline stages on sample and edge-case tables."""

from collections import Counter

import pytest

import corpus_pipeline
from lendlens.llm.decontamination import find_contamination
from lendlens.sources.tables import read_table
from tests.helpers import table
from tests.llm.corpora import make_random_text, with_conflicting_columns
from tests.llm.test_line_dedup import compute_expected_dedup
from tests.llm.test_simhash import compute_expected_fingerprint, compute_expected_groups


@pytest.fixture(scope="module")
def awkward(spark, tiny_dir):
    """Build synthetic documents with nulls in every column, duplicates, and long or contaminated text."""
    rows = [
        (1, None, "aa", "web", None),
        (2, "", "aa", "web", 0),
        (3, "42 !", None, None, 4),
    ]
    rows += [
        (4, make_random_text("long", 60_000), "aa", "web", None),
        (6, make_random_text(6, 40), None, None, None),
    ]
    rows += [
        (doc_id, make_random_text("copy", 40), "aa", "books", 1) for doc_id in (5, 5, 7)
    ]
    rows += [
        (8, read_table(spark, tiny_dir, "benchmark").first().text, "aa", "web", None)
    ]
    rows += [(None, make_random_text("nameless", 40), "aa", "web", None), (None,) * 5]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(table(spark, schema, *rows))


def read_stage_tables(spark, data_dir, output_dir):
    corpus_pipeline.run_pipeline(spark, data_dir, str(output_dir))
    return [
        read_table(spark, str(output_dir), name) for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    source, benchmark = (
        read_table(spark, sample_dir, n) for n in ("documents", "benchmark")
    )
    tables = read_stage_tables(spark, sample_dir, tmp_path)
    assert [stage.dtypes for stage in tables] == [source.dtypes] * 5
    identified, cleaned, deduplicated, decontaminated, sampled = (
        {row.doc_id: row.text for row in stage.collect()} for stage in tables
    )
    assert len(identified) > 0.99 * source.count()
    assert (
        cleaned
        == {row[0]: row[-1] for row in compute_expected_dedup(identified.items())}
        != identified
    )
    assert tables[1].where("n_chars != length(text)").isEmpty()
    groups = compute_expected_groups(
        [
            (doc_id, compute_expected_fingerprint(text))
            for doc_id, text in cleaned.items()
        ]
    )
    assert (
        deduplicated
        == {canonical_id: cleaned[canonical_id] for _, _, canonical_id in groups}
        != cleaned
    )
    contaminated = find_contamination(tables[2], benchmark).where("n_hit > 0").collect()
    assert contaminated and decontaminated.keys() == deduplicated.keys() - {
        row.doc_id for row in contaminated
    }
    assert (
        sampled.items() < decontaminated.items()
        and 0.4 < len(sampled) / len(decontaminated) < 0.6
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [1, 2, 3, None]),
        ("line_dedup", []),
        ("simhash_near_dedup", [2, 5, 7]),
        ("benchmark_decontamination", [8]),
    ],
)
def test_filter_stage_drops_expected_edge_case_rows(
    spark, tiny_dir, awkward, name, gone
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, awkward, tiny_dir)
    assert filtered_df.dtypes == awkward.dtypes
    before, after = (
        Counter(df.drop("n_chars").collect()) for df in (awkward, filtered_df)
    )
    assert after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(gone)


def test_mixing_leaves_rows_unchanged_and_samples_duplicates_together(
    spark, tiny_dir, awkward
):
    sampled_df = corpus_pipeline.mix_sources(spark, awkward, tiny_dir)
    before = Counter(awkward.collect())
    after = Counter(sampled_df.collect())
    assert (
        sampled_df.dtypes == awkward.dtypes and set() < after.items() < before.items()
    )


def test_empty_input_passes_through_every_stage(spark, tiny_dir, tmp_path):
    docs = with_conflicting_columns(read_table(spark, tiny_dir, "documents")).limit(0)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, tiny_dir, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    tables = read_stage_tables(spark, str(tmp_path), tmp_path / "stages")
    assert [(stage.dtypes, stage.count()) for stage in tables] == [(docs.dtypes, 0)] * 5
