"""Language identification: train on a bounded sample of labelled rows, then classify every text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.draws import draw_uniform
from lendlens.functions.names import column
from lendlens.llm.batches import map_texts, struct_array
from lendlens.llm.rows import pack_rows, unpack_rows
from lendlens.llm.subword_classifier import (
    Classifier,
    ClassifierSettings,
    train_classifier,
)
from lendlens.operators.joins import join_lookup
from lendlens.sources.scratch import checkpoint

UNDETERMINED = "und"

_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """A trained classifier and its language labels, ordered by class index."""

    languages: list[str]
    classifier: Classifier


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 2000,
    sample_chars: int = 4000,
    settings: ClassifierSettings = ClassifierSettings(),
) -> LanguageModel:
    """Train a model on at most ``sample_rows`` rows, roughly balanced across languages.

    Texts longer than ``sample_chars`` are cropped to that length at a random offset. Together,
    these two parameters bound the data collected to the driver. Rows with a null language or no
    letters are excluded, and duplicate texts count once. Sampling uses a hash of the text, so the
    model does not depend on ids, other columns or row order. If there are no usable rows, the
    model has no languages.
    """
    labelled = docs.select(
        column(text_col).alias("text"), column(lang_col).cast("string").alias("lang")
    ).where(F.isnotnull("lang"))
    lang_counts = checkpoint(labelled.groupBy("lang").agg(F.count("*").alias("n_rows")))
    # The row's expected rank in a random ordering of the rows with the same language.
    rank = draw_uniform("text", settings.seed, "language sample") * F.col("n_rows")
    n_offsets = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    start = (draw_uniform("text", settings.seed, "language passage") * n_offsets).cast(
        "int"
    ) + 1
    passage = F.make_valid_utf8(F.substring("text", start, F.lit(sample_chars)))
    candidates = (
        join_lookup(labelled, lang_counts, ["lang"], "inner")
        .where((rank < sample_rows) & F.col("text").rlike(_LETTER))
        .select(rank.alias("place"), "lang", passage.alias("text"))
        .distinct()
    )
    sample = candidates.orderBy("place", "lang", "text").limit(sample_rows).toArrow()
    labels = np.array(sample["lang"].to_pylist(), dtype=object)
    languages, class_ids = np.unique(labels, return_inverse=True)
    classifier = train_classifier(sample["text"].combine_chunks(), class_ids, settings)
    return LanguageModel(languages.tolist(), classifier)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to every row.

    A text is rejected if its score is below the model's ``min_confidence``; ``lang_pred`` is
    still the most likely language, with ties broken in code point order. Null texts and texts
    without letters are labelled ``und`` with a score of 0 and rejected. A model with no languages
    also labels all other texts ``und``, but does not reject them.

    Prediction uses only the text, without truncation, and requires no shuffle. Duplicate rows get
    the same result, existing output columns are overwritten, and empty input returns no rows.
    """
    labels = [*model.languages, UNDETERMINED]
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(
        tuple(model.classifier)
    )

    def predict(texts: pa.Array) -> pa.Array:
        classifier = Classifier(*broadcast_classifier.value)
        probabilities = classifier.probabilities(texts)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        is_classifiable = has_letter & (len(labels) > 1)
        score = np.where(is_classifiable, probabilities.max(axis=1), 0.0)
        class_ids = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(labels) - 1
        )
        return struct_array(
            lang_pred=pa.array(labels).take(class_ids),
            score=score,
            rejected=np.where(
                is_classifiable, score < classifier.threshold, ~has_letter
            ),
        )

    fields = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    schema = ", ".join(map(" ".join, fields.items()))
    prediction = map_texts(predict, F.make_valid_utf8(column(text_col)), schema)
    return docs.withColumns({name: prediction[name] for name in fields})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Drop the rows rejected by ``identify_languages``, leaving all columns unchanged."""
    predictions = identify_languages(pack_rows(docs, text=column(text_col)), model)
    return unpack_rows(predictions.where(~F.col("rejected")))
