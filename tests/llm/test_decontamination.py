"""Tests that winnowing finds exactly the same matching windows as a brute-force search."""

import random

import pytest

from afterclick.llm.decontamination import (
    PLAIN_WORD_PATTERN,
    drop_contaminated,
    find_overlaps,
    measure_contamination,
)
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    BENCHMARK_ITEMS,
    make_numbered_words,
    make_edge_case_texts,
    split,
    make_texts_df,
)


def make_items_df(spark, rows):
    return create_local_table(spark, rows, "item_id long, text string")


def reference_contamination(text, items, window=13):
    words = split(text, True, PLAIN_WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text, True, PLAIN_WORD_PATTERN)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
    )
    return len(words), len(hit_positions), spans, sorted(matched_ids - {None})


def collect_contamination(df):
    return [
        (r.doc_id, r.n_words, r.n_hit, list(map(tuple, r.spans)), r.item_ids)
        for r in df.collect()
    ]


@pytest.mark.parametrize(
    ("window", "gram", "alphabet"),
    [(13, 8, "ab"), (6, 2, "abcd"), (7, 1, "abc"), (3, 9, "abcdefg")],
)
def test_finds_all_overlaps_with_frequent_hash_ties(spark, window, gram, alphabet):
    rng = random.Random(window)
    docs = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(150)))) for i in range(150)
    ]
    items = [(i, " ".join(rng.choices(alphabet, k=window + i - 2))) for i in range(9)]
    overlaps_df = find_overlaps(
        make_texts_df(spark, docs), make_items_df(spark, items), window, gram
    )
    expected = [
        (doc_id, *reference_contamination(text, items, window)) for doc_id, text in docs
    ]
    assert sum(row[2] > 0 for row in expected) > 10
    assert_same_rows(
        collect_contamination(overlaps_df.selectExpr("*", "key.rank AS doc_id")),
        [row for row in expected if row[2]],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_edge_cases_match_reference_without_broadcast(spark, odd_docs):
    contamination_df = measure_contamination(
        odd_docs, make_items_df(spark, BENCHMARK_ITEMS)
    )
    actual = collect_contamination(
        contamination_df.select("doc_id", "n_words", "n_hit", "spans", "item_ids")
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *reference_contamination(text, BENCHMARK_ITEMS))
            for doc_id, text in make_edge_case_texts()
        ],
    )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = [
        (
            n_words,
            f"{make_numbered_words('item', 13)} {make_numbered_words('own', n_words - 13)}",
        )
        for n_words in (260, 261)
    ] + [(0, None)]
    clean_df = drop_contaminated(
        make_texts_df(spark, docs),
        make_items_df(spark, [(1, make_numbered_words("item", 30))]),
    )
    assert_same_rows(clean_df, docs[1:])


def test_empty_benchmark_drops_no_documents(spark, odd_docs):
    assert_same_rows(drop_contaminated(odd_docs, make_items_df(spark, [])), odd_docs)
