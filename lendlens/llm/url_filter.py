"""URL filtering with explicit site rules, falling back to a weighted keyword blocklist."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.words import lower_ascii

ALLOW = "allow"
BLOCK = "block"


class SiteRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class Vocabulary(NamedTuple):
    """A keyword blocklist. One strict term or several distinct soft terms block a URL.

    Soft terms block a URL when at least ``min_soft_terms`` match and their total weight is at
    least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# Keywords typical of adult, gambling, piracy and spam sites. Soft terms also have legitimate uses.
DEFAULT_VOCABULARY = Vocabulary(
    strict=("camgirl", "camgirls", "hentai", "keygen", "porn", "porno", "warez"),
    soft={
        **dict.fromkeys(
            ("casino", "escort", "escorts", "nsfw", "nude", "viagra", "xxx"), 0.75
        ),
        **dict.fromkeys(
            ("adult", "betting", "crack", "erotic", "jackpot", "payday"), 0.5
        ),
        **dict.fromkeys(
            ("pills", "poker", "replica", "roulette", "sex", "slots", "torrent"), 0.5
        ),
        **dict.fromkeys(("bonus", "cheap", "dating", "free", "hot", "webcam"), 0.25),
    },
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


def classify_urls(
    df: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url_col: str = "url",
) -> DataFrame:
    """Add an allow or block ``verdict`` and match details to every row, without a shuffle.

    The detail columns are ``host``, ``path``, the matched ``rule``, ``strict_terms``,
    ``soft_terms`` and ``soft_weight``. The longest matching rule takes precedence, with ties
    broken by list order. If no rule matches, the vocabulary determines the verdict.

    A URL that is null or lacks ``://`` has an empty host and path; null and empty URLs are
    allowed. URLs are never truncated, and duplicate rows get the same verdict. Existing columns
    with the output names are overwritten. Empty input returns no rows.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    url = F.coalesce(column(url_col), F.lit(""))
    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    hits = vocabulary_hits(url, vocabulary)
    hit_cols = {
        name: hits[name] for name in ("strict_terms", "soft_terms", "soft_weight")
    }
    parsed_df = df.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2), **hit_cols}
    )
    meets_soft_threshold = (F.size("soft_terms") >= vocabulary.min_soft_terms) & (
        F.col("soft_weight") >= vocabulary.min_soft_weight
    )
    fallback = F.when(
        (F.size("strict_terms") > 0) | meets_soft_threshold, BLOCK
    ).otherwise(ALLOW)
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    return parsed_df.withColumns(
        {"rule": rule["text"], "verdict": F.coalesce(rule.verdict, fallback)}
    )


def vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    """Return the distinct strict and soft terms in a URL, and the total soft term weight.

    All terms are found in one Aho-Corasick pass over the lowercased, percent-decoded URL. A term
    matches only if no letter directly precedes or follows it, so ``sex`` does not match ``essex``.
    """
    strict = {term.lower() for term in vocabulary.strict}
    soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    def match_url(
        raw_url: str, automaton: ahocorasick.Automaton
    ) -> tuple[list, list, float]:
        padded = f" {unquote(raw_url).lower()} "
        terms = {
            term
            for end, term in (automaton.iter(padded) if len(automaton) else ())
            if not padded[end - len(term)].isalpha() and not padded[end + 1].isalpha()
        }
        soft_terms = sorted(terms - strict)
        return (
            sorted(terms & strict),
            soft_terms,
            sum(soft[term] for term in soft_terms),
        )

    @F.arrow_udf(_HITS_SCHEMA)
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        list_type = pa.list_(pa.string())
        dtype = pa.struct(
            {
                "strict_terms": list_type,
                "soft_terms": list_type,
                "soft_weight": pa.float64(),
            }
        )
        for urls in batches:
            yield pa.array(
                [match_url(url or "", automaton) for url in urls.to_pylist()], dtype
            )

    if any(not term or term != term.strip() for term in strict | soft.keys()):
        raise ValueError("A term must not be empty, or begin or end with white space")
    return find_terms(F.make_valid_utf8(url))


def _longest_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    """Return the ``text`` and ``verdict`` of the longest matching rule, or null if none matches."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<text string, verdict string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )
        text = F.lit(domain + rule.path)
        verdict = F.lit(rule.verdict)
        best_match = best_match.when(
            is_match, F.struct(text.alias("text"), verdict.alias("verdict"))
        )
    return best_match
