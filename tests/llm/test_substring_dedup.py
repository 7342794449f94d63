"""Test recompression-based substring deduplication against a brute-force index of all windows."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterclick.llm.arrays import combine_hashes
from afterclick.llm.substring_dedup import remove_repeated_passages, window_anchors
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    make_numbered_words,
    make_edge_case_texts,
    split,
    make_texts_df,
)

SYMBOLS = st.lists(st.integers(0, 2), max_size=30)


def anchors(symbols, window_size):
    hashes = combine_hashes(np.array(symbols, np.uint64), 1)
    return window_anchors(
        hashes, np.arange(len(symbols) - window_size + 1), window_size
    )


def reference_substring_dedup(docs, window_size):
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split(text))
        for doc_id, text in docs
    ]
    min_rank_by_passage = {}
    for _, rank, words in ranked_docs:
        for passage in zip(*(words[offset:] for offset in range(window_size))):
            min_rank_by_passage[passage] = min(
                min_rank_by_passage.get(passage, rank), rank
            )
    for doc_id, rank, words in ranked_docs:
        passages = enumerate(zip(*(words[offset:] for offset in range(window_size))))
        removed_positions = {
            start + offset
            for start, passage in passages
            if min_rank_by_passage[passage] < rank
            for offset in range(window_size)
        }
        yield doc_id, [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ], len(words), len(removed_positions), sorted(removed_positions)


def collect_dedup_results(result_df):
    for row in result_df.collect():
        removed_positions = [pos for span in row.removed for pos in range(*span)]
        yield row.doc_id, split(row.text), row.n_words, row.n_removed, removed_positions


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(SYMBOLS, SYMBOLS.filter(lambda window: len(window) > 1), SYMBOLS)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    assert (
        anchors(prefix + window + suffix, len(window))[len(prefix)]
        == anchors(window, len(window))[0]
    )


def test_distinct_anchor_count_is_well_below_window_count():
    assert len(set(anchors(range(10_000), 13))) < 4_500
    assert len(set(anchors(range(10_000), 50))) < 1_500


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(2, "abcdefghijklmnopqrstuvwxyz"), (13, "ab"), (50, "a" * 20 + "b")],
)
def test_finds_all_repeats_in_runs_and_periodic_text(spark, window, alphabet):
    rng = random.Random(window)
    docs = [
        (rng.randrange(-40, 40), " ".join(rng.choices(alphabet, k=rng.randrange(200))))
        for _ in range(80)
    ]
    expected = list(reference_substring_dedup(docs, window))
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)
    assert_same_rows(
        collect_dedup_results(
            remove_repeated_passages(make_texts_df(spark, docs), window)
        ),
        expected,
    )


@pytest.mark.usefixtures("small_blocks")
def test_edge_case_rows_match_reference(odd_docs):
    assert_same_rows(
        collect_dedup_results(remove_repeated_passages(odd_docs)),
        reference_substring_dedup(make_edge_case_texts(), 13),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = make_numbered_words("w", 13)
    docs = [(1, f" {passage}\n"), (2, f"Title\n\n{passage}\nlast\tline\n"), (3, None)]
    deduplicated_df = remove_repeated_passages(make_texts_df(spark, docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [docs[0], (2, "Title\n\nlast\tline\n"), (3, "")])
