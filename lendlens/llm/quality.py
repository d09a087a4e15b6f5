"""Quality filtering: remove non-prose lines, then flag documents by how much text was removed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.arrays import coverage_mask, ranges, splitmix64_mix, segment_sums
from lendlens.llm.batches import map_texts, struct_array, text_bytes
from lendlens.llm.words import WHITE_SPACE, Words, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

# Button and link labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_NOISE_MARKS = r"[#*$%&<>=~^!?]+"
_MENU_SEPARATORS = r"[|•›]"
_MAX_NOISE_SHARE = 0.15
_MIN_NOISE_MARKS = 4
_MAX_MENU_ENTRY_CHARS = 30
_MAX_NOTICE_CHARS = 200


def lacks_sentence(line: Column) -> Column:
    """Check whether the line contains no sentence-ending punctuation."""
    return ~line.rlike(_SENTENCE_END)


def is_noisy(line: Column) -> Column:
    """Check whether the line has a high ratio of symbols, exclamation marks and question marks."""
    n_marks = F.octet_length(line) - F.octet_length(
        F.regexp_replace(line, _NOISE_MARKS, "")
    )
    return n_marks >= F.greatest(
        _MAX_NOISE_SHARE * F.length(line), F.lit(_MIN_NOISE_MARKS)
    )


def is_navigation(line: Column) -> Column:
    """Check whether the line is a link label or a menu of short, delimited entries."""
    n_entries = F.regexp_count(line, F.lit(_MENU_SEPARATORS)) + 1
    is_menu = n_entries >= F.greatest(F.length(line) / _MAX_MENU_ENTRY_CHARS, F.lit(3))
    return is_menu | line.rlike(rf"(?iU)^\W*+({'|'.join(NAVIGATION_LABELS)})\W*$")


def is_boilerplate(line: Column) -> Column:
    """Check for a short line containing a boilerplate phrase; longer paragraphs do not match."""
    pattern = rf"(?i)\b({'|'.join(BOILERPLATE_PHRASES)})\b"
    return (F.length(line) <= _MAX_NOTICE_CHARS) & line.rlike(pattern)


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "noisy_punctuation": is_noisy,
    "no_punctuation": lacks_sentence,
}


def clean_lines(
    docs: DataFrame,
    text_col: str = "text",
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_lost_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove lines that violate a rule and flag the documents to keep, without a shuffle.

    Adds the following columns, overwriting any that already exist:

    - ``line_faults``: the first rule each line violates, or null. Blank lines pass.
    - ``clean_text``: the remaining lines. ``lost_share``: the fraction of characters removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see
      ``text_statistics``. These are computed before cleaning.
    - ``base_failed``: the text has too few words, or too many in repeated passages.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    A document exactly at a threshold passes. A null or empty text is left unchanged, has a
    ``lost_share`` of 0, and fails the minimum word count. Texts are not truncated, duplicate rows
    get the same result, and empty input returns no rows.
    """

    def find_first_violation(line: Column) -> Column:
        violation = F.when(~_has_word(line), F.lit(None).cast("string"))
        for name, predicate in rules.items():
            violation = violation.when(predicate(line), name)
        return violation

    text = column(text_col)
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    valid_lines = F.zip_with(
        lines, "line_faults", lambda line, violation: F.when(violation.isNull(), line)
    )
    cleaned = F.when(text.isNotNull(), F.array_join(valid_lines, "\n"))
    lost_share = F.try_divide(F.length(text) - F.length(cleaned), F.length(text))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return (
        docs.withColumns(
            {
                **text_statistics(text),
                "line_faults": F.transform(lines, find_first_violation),
            }
        )
        .withColumns(
            {"clean_text": cleaned, "lost_share": F.coalesce(lost_share, F.lit(0.0))}
        )
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share)
        )
    )


def text_statistics(text: Column) -> dict[str, Column]:
    """Return text statistics by column name, splitting words on ASCII whitespace.

    Counts words, characters in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line,
    and words in any five-word window that occurs more than once. All counts are zero for null.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_repeat_words long"
    counts = map_texts(_word_statistics, text, schema)
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), _has_word)
    return {
        "n_words": counts.n_words,
        "word_chars": counts.word_chars,
        "n_symbols": counts.n_symbols,
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": counts.n_repeat_words,
    }


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _word_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        mask = data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )

    words = split_words(texts, lower=False)
    continuation_bytes = bytes(range(0x80, 0xC0))
    return struct_array(
        n_words=words.counts,
        word_chars=np.diff(offsets)
        - count_bytes(WHITE_SPACE.encode() + continuation_bytes),
        n_symbols=count_bytes(SYMBOLS.encode()),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words covered by a window whose 64-bit hash repeats within that text."""
    word_ids = words.numbered()[0].astype(np.uint64)
    n_windows = np.maximum(words.counts - REPEAT_WINDOW_WORDS + 1, 0)
    starts = ranges(words.offsets[:-1], n_windows)
    hashes = np.repeat(np.arange(1, len(n_windows) + 1, dtype=np.uint64), n_windows)
    for offset in range(REPEAT_WINDOW_WORDS):
        hashes = splitmix64_mix(hashes) + word_ids[starts + offset]
    repeated = starts[pd.Index(hashes).duplicated(keep=False)]
    return segment_sums(
        coverage_mask(len(word_ids), repeated, REPEAT_WINDOW_WORDS), words.offsets
    )
