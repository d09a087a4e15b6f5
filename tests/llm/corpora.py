"""Small test corpora covering edge-case rows. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.helpers import table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "two WORDS",
    "  three\tshort\nwords  ",
    "\x00 nul\x00 and\x1fcontrol\x7fbytes",
    "École ÉCOLE école İstanbul STRASSE ß",
    "no\xa0break\u3000wide\u2028line\x85next \xa0 \u3000 end\xa0",
    "日本語のテキストには空白がない。" * 20,
    "🙂 é e\u0301 " * 40,
    "a" * 700,
    "ab " * 300,
    "12 345 !? ...",
)

# Output and intermediate column names used by operators, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "salt",
        "shard",
        "line",
        "lines",
        "position",
        "digest",
        "place",
        "key",
    ),
    *(
        "fingerprint",
        "component_id",
        "parent",
        "matches",
        "n_words",
        "n_tokens",
        "n_bytes",
    ),
    *(
        "kept",
        "kept_text",
        "score",
        "rejected",
        "held_out",
        "topic",
        "probability",
        "sampled",
    ),
    *("tokens", "margin_0", "host", "rule", "verdict", "text_hash", "a.b", "two words"),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, n_partitions=3):
    return table(spark, "doc_id long, text string", *rows).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words, letters="abcdefgh"):
    """Generate a sentence of random words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n_words)]
    return " ".join(words) + "."


def make_edge_case_rows():
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (2000, make_random_text("long", 60_000))]
    rows += [(2001, make_random_text("twice", 40))] * 2 + [
        (2002, make_random_text(1, 30)),
        (2002, make_random_text(2, 30)),
    ]
    return [*rows, (None, make_random_text("nameless", 30)), (None, None)]
