"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

from lendlens.llm import queries, queries_sql
from lendlens.llm.line_dedup import drop_common_lines, find_common_lines
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
)

FOOTER = "A footer of some length"


def normalize_line(line):
    return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))


def compute_expected_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize_line(line)) >= 20 and doc_id is not None:
                doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
            for line in lines
        ]
        kept_text = text and "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
        yield doc_id, len(lines), [
            i for i, keep in enumerate(keep_mask) if not keep
        ], kept_text


def test_handles_edge_cases_and_skewed_lines(spark, at_any_size):
    rng = random.Random(6)
    lines = [FOOTER] * 9 + [
        f"\t{FOOTER.upper()} \r",
        FOOTER + "\xa0",
        "",
        "x" * 19,
        " " * 30,
    ]
    lines += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🙂" * 19,
        *(make_random_text(i, 8) for i in range(60)),
    ]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for i in range(80)]
    rows += [
        rows[0],
        (1, FOOTER),
        (None, f"a\n{FOOTER}"),
        (None, f"{FOOTER}\nb"),
        *make_edge_case_rows(),
    ]
    rows += [
        (-1, "\n".join([FOOTER, "kept"] * 20_000)),
        (-2, "\n".join([make_random_text("own", 9)] * 5)),
    ]
    result_df = find_common_lines(with_conflicting_columns(documents(spark, rows)))
    actual_df = result_df.select("doc_id", "n_lines", "dropped_lines", "kept_text")
    assert_same_rows(actual_df.collect(), list(compute_expected_dedup(rows)))


def test_drop_common_lines_changes_only_text_column(spark):
    docs = with_conflicting_columns(
        documents(spark, [(i, f"{FOOTER}\n{i}") for i in range(3)])
    )
    expected_df = with_conflicting_columns(
        documents(spark, [(0, "0"), (1, "1"), (2, f"{FOOTER}\n2")])
    )
    cleaned_df = drop_common_lines(docs)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(cleaned_df.collect(), expected_df.collect())


def test_empty_input_returns_empty_result(spark):
    assert find_common_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.common_lines(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.COMMON_LINES)
