"""Tests for the distributed n-gram model: parity with an in-memory reference, and held-out gain over unigrams."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from afterclick.llm import language_model
from afterclick.llm.language_model import (
    BUCKETS_PER_ORDER,
    fit_weights,
    score_documents,
)
from afterclick.llm.queries import language_model_scores
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_texts, split, make_texts_df


def grams(text, order):
    tokens = [*[" start"] * (order - 1), *split(text, lower=True), " end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        all_ngrams = [
            ngram[start:]
            for text in texts
            for ngram in grams(text, order)
            for start in range(order)
        ]
        self.grams = Counter(all_ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in all_ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def predict(self, ngram, held_out):
        bucket, estimates = 0, [1 / (self.vocabulary + 1)]
        for n in range(1, len(ngram) + 1):
            context_count = (
                self.contexts[ngram[-n:-1]] - held_out.contexts[ngram[-n:-1]]
            )
            estimates.append(
                (self.grams[ngram[-n:]] - held_out.grams[ngram[-n:]])
                / (context_count or 1)
            )
            bucket = (
                n * BUCKETS_PER_ORDER + context_count.bit_length()
                if context_count
                else bucket
            )
        return bucket, estimates


@pytest.fixture
def fitted(monkeypatch):
    """Record the mixture weights of each model fitted during a test."""
    weights = []

    def fit_and_record(*args):
        weights.append(fit_weights(*args))
        return weights[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_and_record)
    return weights


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_scores_match_reference_model(odd_docs, fitted, order):
    scores_df = score_documents(odd_docs, col("doc_id") % 3 != 0, order)
    is_training = {
        doc_id: doc_id is not None and doc_id % 3 != 0
        for doc_id, _ in make_edge_case_texts()
    }
    model = ReferenceNgramModel(
        [text for doc_id, text in make_edge_case_texts() if is_training[doc_id]], order
    )
    empty_model = ReferenceNgramModel([], order)
    train_tokens, expected = model.contexts[()], []
    for doc_id, text in make_edge_case_texts():
        unigram_counts = [model.grams[ngram] for ngram in grams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + model.vocabulary + 1))
            for count in unigram_counts
        )
        predictions = (
            model.predict(ngram, empty_model) for ngram in grams(text, order)
        )
        score = sum(
            math.log10(fitted[0][:, bucket] @ estimates)
            for bucket, estimates in predictions
        )
        expected.append(
            (
                doc_id,
                is_training[doc_id],
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
                train_tokens,
            )
        )
    assert_same_rows(scores_df, expected)


@pytest.mark.usefixtures("small_blocks")
def test_weights_match_log_likelihood_of_exact_deleted_interpolation(spark, fitted):
    rng, texts = random.Random(4), []
    for _ in range(150):
        words = [0, 1]
        for _ in range(60):
            words.append(
                (3 * words[-2] + words[-1]) % 31
                if rng.random() < 0.6
                else rng.randrange(31)
            )
        texts.append(" ".join(map(str, words)))
    score_documents(make_texts_df(spark, list(enumerate(texts))))

    model = ReferenceNgramModel(texts, 3)
    doc_models = {text: ReferenceNgramModel([text], 3) for text in texts}
    buckets, estimates = map(
        np.array,
        zip(*(model.predict(g, doc_models[t]) for t in texts for g in grams(t, 3))),
    )
    exact_weights = fit_weights(buckets, estimates.T, np.ones(len(buckets)))
    actual, expected = (
        np.log((weights[:, buckets] * estimates.T).sum(axis=0)).mean()
        for weights in (fitted[0], exact_weights)
    )
    assert actual == pytest.approx(expected, abs=1e-3)
    assert fitted[0].sum(axis=0) == pytest.approx(1)
    assert (
        fitted[0][3, 3 * BUCKETS_PER_ORDER + 4] > 0.5
        and fitted[0][3, 2 * BUCKETS_PER_ORDER + 4] == 0
    )


def test_expectation_maximisation_recovers_known_weights():
    uniform = np.full(4, 0.25)
    peaked = np.array([0.7, 0.3, 0, 0])
    buckets = np.full(4, BUCKETS_PER_ORDER)
    weights = fit_weights(
        buckets, np.stack([uniform, peaked]), 1e7 * (0.2 * uniform + 0.8 * peaked)
    )
    assert weights[:, BUCKETS_PER_ORDER] == pytest.approx([0.2, 0.8], abs=1e-3)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert any(row.n_known < row.n_tokens for row in held_out)
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize("training_rows", [0, 1])
def test_scores_are_finite_with_little_or_no_training_data(spark, training_rows):
    scores_df = score_documents(
        make_texts_df(spark, [(0, "a b"), (1, "b c"), (2, None)]),
        col("doc_id") < training_rows,
    )
    assert all(
        -20 < row.score < 0 if training_rows else row.score == row.base_score == 0
        for row in scores_df.collect()
    )
