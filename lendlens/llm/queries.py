"""Queries that run each operator on a full table in a data directory with production parameters.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``pages`` (``page_id``,
``url``) and ``benchmark`` (``item_id``, ``text``). Results have one row per document or page, with
long texts replaced by digests; the underlying operators return the full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.decontamination import find_contamination
from lendlens.llm.language_id import identify_languages, train_language_model
from lendlens.llm.line_dedup import find_common_lines
from lendlens.llm.mixing import TemperatureWeights, sample_mixture, mixture_report
from lendlens.llm.ngram_scoring import score_with_ngrams
from lendlens.llm.quality import clean_lines
from lendlens.llm.repeated_passages import remove_repeated_passages
from lendlens.llm.rows import pack_rows
from lendlens.llm.simhash import near_duplicate_groups
from lendlens.llm.token_counts import count_tokens, tokenizer_path
from lendlens.llm.topics import count_words_and_assign_topic
from lendlens.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from lendlens.sources.tables import read_table

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# Sample half of the tokens. The source distribution is flattened most, and topics least.
MIXTURE = {
    "source": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.7),
    "topic": TemperatureWeights(0.9),
}
MIXTURE_TOKEN_SHARE = 0.5


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (linked by Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, line removal metrics and quality filter result."""
    return clean_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _array_size(F.array_compact("line_faults")).alias("n_lines_removed"),
        "lost_share",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context."""
    tokenizer = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_counts = count_tokens(_read_documents(spark, data_dir), tokenizer)
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and report removals per document."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), window_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents and report removals per document."""
    flagged = find_common_lines(
        _read_documents(spark, data_dir), min_documents=3, min_chars=20
    )
    return flagged.select(
        "doc_id",
        "n_lines",
        _array_size(F.col("dropped_lines")).alias("n_dropped"),
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_with_ngrams(
        _read_documents(spark, data_dir), held_out=_assign_fold(7) == 2, order=3
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under ``MIXTURE`` and whether it was sampled."""
    mixed = mix_documents(_read_documents(spark, data_dir))
    return mixed.select("doc_id", *MIXTURE, "n_tokens", "probability", "sampled")


def mixture_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, expected and sampled token counts for each source, language and topic."""
    return mixture_report(source_mixture(spark, data_dir), list(MIXTURE))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _assign_fold(3) == 1)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Apply ``MIXTURE``, counting words as tokens and assigning topics by keyword.

    Rows are returned in ``pack_rows`` format.
    """
    features = count_words_and_assign_topic(F.col("text"))
    metadata_cols = {name: F.col(name) for name in ("doc_id", "source", "lang")}
    enriched = pack_rows(
        docs, **metadata_cols, topic=features.topic, n_tokens=features.n_words
    )
    return sample_mixture(enriched, MIXTURE, MIXTURE_TOKEN_SHARE)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")
