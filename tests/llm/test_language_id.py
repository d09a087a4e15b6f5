"""Test language ID held-out accuracy, calibration and rejection. The toy languages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.llm import queries
from lendlens.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from lendlens.llm.subword_classifier import ClassifierSettings
from lendlens.sources.tables import read_table
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnéü"}
FAST_SETTINGS = ClassifierSettings(n_steps=4000)


def make_labelled_rows(seed, n_words, n_texts):
    text_seeds = [
        (lang, f"{seed}{lang}{i}") for lang in ALPHABETS for i in range(n_texts)
    ]
    return [
        (make_random_text(text_seed, n_words, ALPHABETS[lang]), lang)
        for lang, text_seed in text_seeds
    ]


TRAINING_ROWS = make_labelled_rows("train", 200, 50)


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "dd"), ("123", "ee"), ("no label", None)]
    return table(spark, LABELLED_SCHEMA, *TRAINING_ROWS, *invalid_rows)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(
        with_conflicting_columns(training), settings=FAST_SETTINGS
    )


def test_training_ignores_invalid_rows_and_row_order(training, model):
    retrained = train_language_model(training.repartition(5), settings=FAST_SETTINGS)
    assert model.languages == retrained.languages == list(ALPHABETS)
    assert np.array_equal(model.classifier.embeddings, retrained.classifier.embeddings)


def test_single_word_scores_are_calibrated(spark, model):
    predictions_df = identify_languages(
        table(spark, LABELLED_SCHEMA, *make_labelled_rows("test", 1, 600)), model
    )
    results = predictions_df.withColumn(
        "right", F.col("lang") == F.col("lang_pred")
    ).toPandas()
    assert results.right.mean() < 0.97
    assert results.score.mean() == pytest.approx(results.right.mean(), abs=0.04)
    assert (
        results.right[results.rejected].mean()
        < 0.7
        < 0.9
        < results.right[~results.rejected].mean()
    )


def test_unambiguous_texts_are_accepted_despite_label_noise(spark):
    rows = [
        (text, "aa" if i % 7 == 0 else lang)
        for i, (text, lang) in enumerate(TRAINING_ROWS)
    ]
    model = train_language_model(
        table(spark, LABELLED_SCHEMA, *rows), settings=FAST_SETTINGS
    )
    predictions_df = identify_languages(
        table(spark, LABELLED_SCHEMA, *make_labelled_rows("test", 60, 50)), model
    )
    assert predictions_df.where("rejected OR lang != lang_pred").isEmpty()


def test_classifies_full_text_and_rejects_unknown_languages(spark, model):
    mixed_text = (
        make_random_text(1, 3000, ALPHABETS["aa"])
        + make_random_text(2, 30_000, ALPHABETS["cc"]).upper()
    )
    docs = with_conflicting_columns(
        documents(spark, [(1, mixed_text), (2, make_random_text(3, 80, "жщыюя"))])
    )
    assert identify_languages(docs, model).where("doc_id = 1").first().lang_pred == "cc"
    assert_same_rows(
        drop_unidentified(docs, model).collect(), docs.where("doc_id = 1").collect()
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    rows = predictions_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_small_training_sample_includes_rare_language(spark):
    rows = [(make_random_text(i, 50), "aa") for i in range(2000)] + [
        (make_random_text(i, 50, "xyz"), "zz") for i in "ab"
    ]
    model = train_language_model(
        table(spark, LABELLED_SCHEMA, *rows), sample_rows=12, settings=FAST_SETTINGS
    )
    assert model.languages == ["aa", "zz"]


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = train_language_model(table(spark, LABELLED_SCHEMA))
    actual = identify_languages(
        documents(spark, [(1, "words"), (2, "42")]), model
    ).collect()
    assert_same_rows(
        actual, [(1, "words", "und", 0.0, False), (2, "42", "und", 0.0, True)]
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    results = queries.languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    held_out = results[results.held_out]
    assert len(results) == docs.count() and 0.28 < results.held_out.mean() < 0.39
    assert (
        (held_out.lang == held_out.lang_pred).mean()
        > 0.98
        > 0.01
        > held_out.rejected.mean()
    )
