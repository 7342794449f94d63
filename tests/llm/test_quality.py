"""Test per-group thresholds and compare text statistics with a Python reference. Low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from afterclick.llm.quality import (
    drop_low_quality,
    fit_thresholds,
    assess_quality,
    compute_text_stats,
    sketch_signals,
)
from afterclick.llm.queries import quality_verdicts
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import make_edge_case_texts, make_random_text, split

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def make_table_row_text(seed):
    return make_random_text(seed, 40).replace(" ", " | ")


def test_edge_case_statistics_match_reference(spark, odd_corpus_dir):
    rows = quality_verdicts(spark, odd_corpus_dir).collect()
    assert_same_rows(
        (row[:7] for row in rows),
        [
            (doc_id, *reference_statistics(text))
            for doc_id, text in make_edge_case_texts()
        ],
    )
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in rows)


def test_separates_documents_by_quality_label(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    texts = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        (row[:7] for row in rows_by_id.values()),
        [(doc_id, *reference_statistics(text)) for doc_id, text in texts],
    )
    labelled_rows = [
        (rows_by_id[doc_id], quality)
        for doc_id, quality in run_sql(sample_dir, "SELECT doc_id, quality FROM labels")
    ]
    keep_rates = [
        np.mean(
            [
                row.kept
                for row, quality in labelled_rows
                if quality == label and not row.base_failed
            ]
        )
        for label in (0, 1)
    ]
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.98


def test_outlier_thresholds_depend_on_source(spark):
    docs = [(i, make_random_text(i, 40), "en", "news") for i in range(400)]
    docs += [(1_000 + i, make_table_row_text(i), "en", None) for i in range(60)]
    probe_groups = {
        "news": ("en", "news"),
        "tables": ("en", None),
        "new source": ("en", "blog"),
        "new lang": (None, None),
    }
    docs += [
        (-i, make_table_row_text("probe"), *group)
        for i, group in enumerate(probe_groups.values(), 1)
    ]
    rejected = (
        assess_quality(create_local_table(spark, docs, SCHEMA))
        .filter("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in rejected) == [-4, -3, -1]
    assert all("symbols" in row.outliers for row in rejected)


def test_merged_sketches_match_full_dataset_quartiles(spark):
    docs = [
        (
            n,
            " ".join(f"{'x' * (n % 40)}{word_index:03}" for word_index in range(12)),
            "en",
            "web",
        )
        for n in range(400)
    ]
    stats_df = compute_text_stats(create_local_table(spark, docs, SCHEMA))
    partial_sketches_df = sketch_signals(stats_df.filter("doc_id < 30")).union(
        sketch_signals(stats_df.filter("doc_id >= 30"))
    )
    merged_thresholds, full_thresholds = (
        fit_thresholds(sketch, reach=0).first()
        for sketch in (partial_sketches_df, sketch_signals(stats_df))
    )
    assert merged_thresholds == full_thresholds
    assert tuple(merged_thresholds.fences["word_length"]) == pytest.approx(
        (12, 32), rel=0.006
    )


def test_applies_only_base_rules_when_corpus_is_too_small_for_thresholds(spark):
    docs = [
        (1, make_table_row_text(1), "en", "web"),
        (2, make_random_text(2, 10), None, None),
        (3, make_random_text(3, 9), "en", "web"),
    ]
    assert_same_rows(
        drop_low_quality(create_local_table(spark, docs, SCHEMA)), docs[:2]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_filtering_keeps_all_columns(spark, odd_docs, odd_corpus_dir):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        quality_verdicts(spark, odd_corpus_dir).filter("kept").select("doc_id"),
    )
