"""Tests for language identification: gradients, held-out accuracy, full-text prediction and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from afterclick.llm.byte_network import READ_BYTES, ByteConvNet
from afterclick.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_identifier,
)
from afterclick.llm.queries import document_languages
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import SYLLABLES, odd_documents, make_random_text, write_corpus


@pytest.fixture(scope="module")
def identifier(odd_docs):
    return train_identifier(odd_docs, steps=150)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(3, 4, rng)
    network.embedding = network.embedding.astype(np.float64)
    windows = rng.integers(257, size=(READ_BYTES, 5))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels), strict=True
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        original_value = parameter[max_index]
        parameter[max_index] += 1e-5
        assert (compute_loss() - base_loss) / (
            parameter[max_index] - original_value
        ) == pytest.approx(gradient[max_index], rel=1e-2)
        parameter[max_index] = original_value


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus_dir, tmp_path):
    relabelled = [
        (i, text, "xx" if is_held_out(i) else lang, "other", n)
        for i, text, lang, _, n in odd_documents()
    ]
    predictions_df = document_languages(spark, write_corpus(tmp_path, relabelled[::-1]))
    assert_same_rows(
        predictions_df.drop("score"),
        document_languages(spark, odd_corpus_dir).drop("score"),
    )


def test_prediction_uses_full_text_not_just_prefix(identifier):
    texts = [make_random_text(1, 30, lang) for lang in SYLLABLES] + [
        f"{make_random_text(2, 2_000, 'en')} {make_random_text(3, 6_000, 'de')}"
    ]
    predictions = identifier.predict(pa.array(texts)).to_pylist()
    assert [prediction["language"] for prediction in predictions] == [*SYLLABLES, "de"]
    assert min(prediction["score"] for prediction in predictions[:-1]) > 0.9
    assert predictions[-1]["score"] == pytest.approx(0.75, abs=0.1)


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    odd_docs, identifier
):
    predictions_df = identify_languages(odd_docs, identifier)
    assert predictions_df.columns == [*odd_docs.columns, "lang_pred"]
    assert_same_rows(predictions_df.drop("score", "lang_pred"), odd_docs.drop("score"))
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_target_languages_meeting_min_score(odd_docs, identifier):
    expected_df = identify_languages(odd_docs, identifier).filter(
        "lang_pred IN ('de', 'ru') AND score >= 0.9"
    )
    filtered_df = filter_by_language(
        odd_docs, identifier, least_score=0.9, wanted={"de", "ru"}
    )
    assert filtered_df.columns == odd_docs.columns and 20 < filtered_df.count() < 70
    assert_same_rows(filtered_df.select("doc_id"), expected_df.select("doc_id"))


@pytest.mark.parametrize(
    ("label", "expected"), [(None, {("und", 0)}), ("en", {("und", 0), ("en", 1)})]
)
def test_training_on_zero_or_one_language_gives_trivial_predictions(
    odd_docs, label, expected
):
    identifier = train_identifier(
        odd_docs.withColumn("lang", lit(label).cast("string"))
    )
    rows = identify_languages(odd_docs, identifier).collect()
    assert {(row.lang_pred, round(row.score, 6)) for row in rows} == expected
