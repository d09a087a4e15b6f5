"""Test URL filtering by site rules and weighted vocabulary. All URLs are synthetic."""

import pytest

from lendlens.llm import queries, queries_sql
from lendlens.llm.url_filter import ALLOW, BLOCK, SiteRule, Vocabulary, classify_urls
from tests.helpers import assert_matches_sql, get_physical_plan, table
from tests.llm.corpora import with_conflicting_columns

RULE_CASES = {
    "https://shop.com/x": ("shop.com", "/x", "com/", ALLOW),
    "https://shop.com/porn": ("shop.com", "/porn", "com/", ALLOW),
    "https://shop.com": ("shop.com", "", None, ALLOW),
    "http://Blog.EXAMPLE.com/en/1?x=/#y": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "ftp://net/es/": ("net", "/es/", "net/es/", BLOCK),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
    "http://É.org?to=http://a.net/fr/": ("É.org", "", None, ALLOW),
    "http://a\n.net/fr/\nb#c": ("a\n.net", "/fr/\nb", "net/fr/", BLOCK),
    "a.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}

TERM_CASES = {
    "http://a.org/PORN": BLOCK,
    "warez": BLOCK,
    "http://a.org/%70orn": BLOCK,
    "http://a.org/" + "x/" * 200_000 + "keygen": BLOCK,
    "http://casino777.org/bonus": BLOCK,
    "http://a.org/?q=poker+slots": BLOCK,
    "http://a.org/casino/casino-casino": ALLOW,
    "http://a.org/free-hot-bonus": ALLOW,
    "http://essex.org/sextant/adulthood/nutcracker": ALLOW,
    "http://a.org/éporn/pornè": ALLOW,
}


def run_url_filter(spark, urls, *args):
    return classify_urls(
        with_conflicting_columns(table(spark, "url string", *urls)), *args
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = run_url_filter(spark, [*RULE_CASES, None], queries.SITE_RULES).collect()
    assert len(rows) == len(RULE_CASES) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == RULE_CASES


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    result_df = run_url_filter(spark, TERM_CASES)
    assert {row.url: row.verdict for row in result_df.collect()} == TERM_CASES
    assert "Exchange" not in get_physical_plan(result_df)


def test_counts_all_overlapping_terms(spark):
    vocabulary = Vocabulary([], {"red": 0.25, "red-hat": 0.5, "Hat": 0.25, "at": 9.0})
    (row,) = run_url_filter(spark, ["http://a.org/red-hat"], [], vocabulary).collect()
    assert (row.soft_terms, row.soft_weight, row.verdict) == (
        ["hat", "red", "red-hat"],
        1,
        BLOCK,
    )


def test_first_rule_wins_ties_and_empty_vocabulary_blocks_nothing(spark):
    rules = [SiteRule(BLOCK, "a.org"), SiteRule(ALLOW, "a.org")]
    result_df = run_url_filter(
        spark, ["http://a.org/", "http://b.org/porn"], rules, Vocabulary([], {})
    )
    assert [row.verdict for row in result_df.collect()] == [BLOCK, ALLOW]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert run_url_filter(spark, []).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        run_url_filter(spark, [], [SiteRule("deny", "a.org")])


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.URL_VERDICTS)
