"""Tests for language identification, using held-out accuracy and synthetic languages."""

import random

import numpy as np
import pytest

from loadstone.llm import language, queries
from loadstone.llm.language import fit_language_model
from tests.comparison import assert_rows_equal
from tests.llm.corpora import corpus, with_conflicting_columns
from tests.samples import table

LANGUAGES = [f"lang{i}" for i in range(11)]


def generate_language_text(lang, seed, num_words):
    syllable_rng = random.Random(lang)
    text_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzäéñж", k=3))
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_training_df(spark, *rows):
    return with_conflicting_columns(table(spark, "lang string, text string", *rows))


def predict_languages(spark, model, texts):
    return (
        corpus(spark, texts)
        .select("doc_id", model.predict().alias("found"))
        .select("doc_id", "found.*")
    )


@pytest.fixture
def examples(spark):
    rows = [
        (lang, generate_language_text(lang, seed, 200))
        for lang in LANGUAGES
        for seed in range(8)
    ]
    return make_training_df(
        spark,
        *rows,
        rows[0],
        (None, "never learned"),
        ("lang0", None),
        ("digits", "123"),
    )


def test_identifies_unseen_texts_and_returns_und_without_letters(spark, examples):
    mixed_text = f"{generate_language_text('lang1', 1, 2_000)} {generate_language_text('lang9', 1, 30_000)}"
    texts = [
        *(generate_language_text(lang, 99, 12).upper() for lang in LANGUAGES),
        mixed_text,
        None,
        "",
        "12 + 3 ?",
    ]
    predictions = (
        predict_languages(spark, fit_language_model(examples), texts)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        *LANGUAGES,
        "lang9",
        "und",
        "und",
        "und",
    ]
    assert all(0.6 < row.score <= 1 for row in predictions[:-3])
    assert [row.score for row in predictions[-3:]] == [0, 0, 0]


def test_scores_are_corrected_for_filter_false_positives(spark, examples, monkeypatch):
    monkeypatch.setattr(language, "SLOT_BITS", 12)
    model = fit_language_model(examples)
    cjk_text = "".join(
        random.Random(0).choices(
            [chr(code_point) for code_point in range(0x4E00, 0x9000)], k=5_000
        )
    )
    known, unknown = (
        predict_languages(
            spark, model, [generate_language_text("lang3", 99, 100), cjk_text]
        )
        .orderBy("doc_id")
        .collect()
    )
    assert model.false_positive_rates.min() > 0.2
    assert known.lang_pred == "lang3"
    assert unknown.score < 0.05


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_training_df(spark, ("b", "same words"), ("a", "same words"))
    )
    assert_rows_equal(
        predict_languages(spark, model, ["same", "ЖЖ"]), [(0, "a", 1.0), (1, "a", 0.0)]
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_training_df(spark))
    assert_rows_equal(predict_languages(spark, model, ["words"]), [(0, "und", 0.0)])
    assert predict_languages(spark, model, []).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")
    rows = predictions_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang"),
        "doc_id",
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
