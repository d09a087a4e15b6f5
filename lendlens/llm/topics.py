"""Approximate keyword-based topic labels, so that unlabelled corpora can also be mixed by topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lendlens.llm.arrays import find_segments
from lendlens.llm.batches import map_texts, struct_array
from lendlens.llm.words import NON_ALPHANUMERIC, split_words

GENERAL = "general"

# Lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "business": (
        "bank",
        "company",
        "investment",
        "loan",
        "market",
        "mortgage",
        "price",
        "revenue",
    ),
    "health": (
        "clinical",
        "disease",
        "doctor",
        "health",
        "hospital",
        "patient",
        "symptoms",
    ),
    "law": (
        "contract",
        "copyright",
        "court",
        "law",
        "legal",
        "license",
        "licensed",
        "rights",
    ),
    "science": (
        "biology",
        "equation",
        "experiment",
        "hypothesis",
        "physics",
        "research",
        "theory",
    ),
    "sport": (
        "championship",
        "coach",
        "football",
        "league",
        "olympic",
        "tennis",
        "tournament",
    ),
    "technology": (
        "api",
        "computer",
        "database",
        "password",
        "server",
        "software",
        "token",
    ),
}


def count_words_and_assign_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return a struct of the text's ``n_words`` and the ``topic`` with the most keyword matches.

    Ties go to the topic listed first. Null texts and texts with no matches are ``general``.
    """
    topic_names = [GENERAL, *keywords]
    word_to_topic_id = {
        word: topic_names.index(topic) for topic in keywords for word in keywords[topic]
    }

    def classify_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_ALPHANUMERIC)
        keyword_idx = pc.index_in(
            words.values, pa.array(list(word_to_topic_id), pa.large_binary())
        )
        text_idx = find_segments(
            pc.indices_nonzero(keyword_idx.is_valid()).to_numpy(), words.offsets
        )
        topic_ids = np.array(list(word_to_topic_id.values()), dtype=int)[
            keyword_idx.drop_null().to_numpy()
        ]
        match_counts = np.zeros((len(texts), len(topic_names)), dtype=np.int64)
        np.add.at(match_counts, (text_idx, topic_ids), 1)
        return struct_array(
            n_words=words.counts,
            topic=pa.array(topic_names).take(match_counts.argmax(axis=1)),
        )

    return map_texts(classify_batch, text, "n_words long, topic string")
