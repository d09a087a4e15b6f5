"""Test line-level quality rules, the removed-text threshold and word statistics."""

from collections import Counter

from pyspark.sql import functions as F

from lendlens.llm import queries
from lendlens.llm.quality import clean_lines
from lendlens.sources.tables import read_table
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.odd_tables import read_rows

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic lines mapped to the rule they violate, or None if they pass.
LINE_CASES = {
    "The committee met on Tuesday.": None,
    "He said: “Is that all?”": None,
    "It costs $5. Write to the office today": None,
    "これは文です。": None,
    " \t": None,
    "Hi!": None,
    "A long review. " * 15 + "It even discusses the privacy policy.": None,
    "Home | News | Sport | Contact.": "navigation",
    "» Read more...": "navigation",
    "© 2020 Someone. All Rights Reserved.": "boilerplate",
    "BUY!! NOW!! CHEAP!!": "noisy_punctuation",
    "word### other$$$ more%%% end.": "noisy_punctuation",
    "version 1.2 heading without an end": "no_punctuation",
}


def compute_expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + i
            for start, w in enumerate(windows)
            if window_counts[w] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    phrase = "v w x y z "
    rows = [
        (1, phrase + make_random_text(1, 40) + " " + phrase),
        (2, phrase + make_random_text(1, 39) + " " + phrase),
    ]
    rows += [
        (3, "a\n a\na\n \n \nA\na"),
        (4, "a b c d E a b c d e"),
        *make_edge_case_rows(),
    ]
    result_df = clean_lines(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *compute_expected_statistics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *STATISTICS).collect(), expected)
    assert [row[-1] for row in expected[:2]] == [False, True]
    blank_df = result_df.where("doc_id IN (1000, 1001)").select(
        "clean_text", "lost_share", "kept"
    )
    assert_same_rows(blank_df.collect(), [(None, 0.0, False), ("", 0.0, False)])


def test_each_rule_removes_only_violating_lines(spark):
    (row,) = clean_lines(documents(spark, [(1, "\n".join(LINE_CASES))])).collect()
    assert dict(zip(LINE_CASES, row.line_faults)) == LINE_CASES
    assert row.clean_text == "\n".join(
        line for line, violation in LINE_CASES.items() if not violation
    )


def test_rejects_document_when_over_half_of_text_is_removed(spark):
    valid_text = make_random_text(1, 30)
    rows = [
        (extra, valid_text + "\n" + "x" * (len(valid_text) - 1 + extra))
        for extra in (0, 1)
    ]
    actual = clean_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.clean_text, row.kept) for row in actual] == [
        (valid_text, True),
        (valid_text, False),
    ]
    assert actual[0].lost_share == 0.5


def test_second_pass_on_clean_text_recomputes_lost_share(spark):
    valid_text = make_random_text(1, 30)
    first_pass_df = clean_lines(
        documents(spark, [(1, valid_text + "\n" + "x" * 1000)]), rules={}
    )
    (row,) = clean_lines(first_pass_df, text_col="clean_text").collect()
    assert (row.clean_text, row.lost_share, row.kept) == (
        valid_text,
        1001 / len(row.text),
        False,
    )


def test_empty_input_returns_empty_result(spark):
    assert clean_lines(documents(spark, [])).isEmpty()


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    rows = read_rows(sample_dir, "documents")
    expected = [
        (row["doc_id"], *compute_expected_statistics(row["text"])) for row in rows
    ]
    assert_same_rows(result_df.select("doc_id", *STATISTICS).collect(), expected)
    labelled_df = result_df.where("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
    assert "Exchange" not in get_physical_plan(
        clean_lines(read_table(spark, sample_dir, "documents"))
    )
