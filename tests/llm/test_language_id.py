"""Tests for language identification accuracy on held-out texts."""

import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.llm.language_id import (
    fit_linear_svm,
    identify_languages,
    train_language_model,
)
from airledger.llm.queries import document_languages
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents, make_degenerate_rows

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": ["sk", "en", "et", "or", "øj"],
    "nb": ["sk", "en", "et", "or", "øy"],
    "sv": ["sk", "en", "et", "or", "öj"],
    "ru": ["на", "ст", "ко", "ые"],
    "uk": ["на", "ст", "ко", "ії"],
    "xx": ["ba", "zu", "qi"],
}


def make_language_samples(rng, samples_per_language):
    def make_text(lang):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(25))

    return [
        (n, make_text(lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * samples_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_language_samples(Random(1), 40)
    rows += [rows[0]] * 500 + [
        (1, None, "da"),
        (2, "123", "fi"),
        (3, "unlabelled", None),
    ]
    return train_language_model(documents(spark, rows), examples_per_class=30)


def test_linear_svm_finds_maximum_margin():
    vectors = [(np.array([feature]), np.ones(1)) for feature in (0, 1)]
    assert fit_linear_svm(vectors, [1, -1], cost=1.0)[:3] == pytest.approx(
        [2 / 3, -2 / 3, 0]
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families.rivals == ("Germanic", "Slavic", "xx")
    assert model.weights.shape[1] == 3 + 3 + 1
    rows = make_language_samples(Random(2), 20)
    predictions = identify_languages(documents(spark, [row[:2] for row in rows]), model)
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(n, lang) for n, _, lang in rows]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_degenerate_rows(), (1, "12 + 3 … 🙂"), (2, "я")]
    predictions = identify_languages(documents(spark, rows), model)
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    ]
    assert_rows_equal(
        predictions.selectExpr("doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"),
        expected,
    )


@pytest.mark.parametrize(
    ("examples", "answer"), [([], "und"), ([(1, "one", "en")], "en")]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, examples, answer):
    model = train_language_model(documents(spark, examples))
    assert (
        identify_languages(documents(spark, [(1, "deux")]), model).first().lang_pred
        == answer
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).toPandas()
    rows = predictions.merge(
        pq.read_table(f"{sample_dir}/documents.parquet").to_pandas(), how="right"
    )
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98
