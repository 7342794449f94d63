"""Test signatures against the published SuperMinHash algorithm and duplicate groups against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from afterclick.llm import near_dedup, similar_sets
from afterclick.llm.arrays import combine_hashes
from afterclick.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from afterclick.llm.superminhash import (
    EMPTY_SLOT,
    SIGNATURE_SIZE,
    compute_signatures,
    slots_per_band,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    make_numbered_words,
    make_edge_case_texts,
    split,
    make_texts_df,
)


def reference_signature(elements):
    signature = [EMPTY_SLOT] * SIGNATURE_SIZE
    for element in elements:
        permutation = list(range(SIGNATURE_SIZE))
        for rank, bits in enumerate(
            combine_hashes(
                np.full(SIGNATURE_SIZE, element),
                np.arange(SIGNATURE_SIZE, dtype=np.uint64),
            ).tolist()
        ):
            swap_index = rank + ((bits & 0xFFFFFFFF) * (SIGNATURE_SIZE - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | bits >> 32
            )
    return signature


def reference_duplicate_groups(docs, similarity):
    tokenized_docs = [split(text, lower=True) for _, text in docs]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_docs
    ]
    group_ids = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(similarity)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    return group_ids


def make_random_sets(seed, *sizes):
    return [
        np.random.default_rng([seed, size]).integers(2**64, size=size, dtype=np.uint64)
        for size in sizes
    ]


def test_early_termination_does_not_change_signatures():
    sets = make_random_sets(0, 0, 1, 2, 17, 300, 3_000)
    assert compute_signatures(sets).tolist() == [
        reference_signature(elements) for elements in sets
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = [make_random_sets(seed, 100)[0] for seed in range(400)]
    estimates = (
        compute_signatures([union[:90] for union in unions])
        == compute_signatures([union[10:] for union in unions])
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.004)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / SIGNATURE_SIZE


def test_lower_thresholds_use_shorter_bands():
    assert [slots_per_band(similarity) for similarity in (0.5, 0.8, 0.85, 1)] == [
        2,
        6,
        7,
        SIGNATURE_SIZE,
    ]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("one_bucket", "most_copies"), [(False, 1), (True, 1), (True, 1_000)]
)
def test_groups_near_threshold_match_all_pairs_reference(
    spark, monkeypatch, one_bucket, most_copies
):
    monkeypatch.setattr(similar_sets, "WEIGHT_PER_CHUNK", 1_500)
    monkeypatch.setattr(similar_sets, "MOST_DIRECT_COPIES", most_copies)
    if one_bucket:
        monkeypatch.setattr(
            near_dedup,
            "band_hashes",
            lambda signature, _: np.zeros((len(signature), 1), np.int64),
        )
    rng = random.Random(8)
    texts = [make_numbered_words("w", 150)]
    for _ in range(130):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 3, 4, 4])):
            words[rng.randrange(150)] = f"x{rng.randrange(1_000)}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    group_ids = reference_duplicate_groups(docs, 0.8)
    assert 10 < len(set(group_ids)) < 80
    groups_df = group_near_duplicates(make_texts_df(spark, docs)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, group_ids.index(group_id))
            for doc_id, group_id in enumerate(group_ids)
        ],
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    sizes = {1: ("a", 100), 2: ("a", 85), 3: ("a", 73), 4: ("b", 100), 5: ("b", 84)}
    docs = [
        (doc_id, make_numbered_words(prefix, n_shingles + 4))
        for doc_id, (prefix, n_shingles) in sizes.items()
    ]
    groups_df = group_near_duplicates(make_texts_df(spark, docs), 0.85).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)])


def test_keeps_exactly_one_row_per_group(odd_docs):
    rows_by_group = {}
    for group_id, row in zip(
        reference_duplicate_groups(make_edge_case_texts(), 0.8), make_edge_case_texts()
    ):
        rows_by_group.setdefault(group_id, []).append(row)
    expected = [
        min(rows, key=lambda row: (row[0] is None, row[0]))
        for rows in rows_by_group.values()
    ]
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_large_exact_and_near_duplicate_groups_reduce_to_one_row_each(spark):
    text_expr = f"if(id % 2 = 0, '{make_numbered_words('a', 60)}', '{make_numbered_words('b', 60)} ' || id)"
    docs = spark.range(8_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    assert_same_rows(drop_near_duplicates(docs).select("doc_id"), [(0,), (1,)])


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    assign_tiles = similar_sets._deal_into_tiles

    def assign_tiles_and_count(families_df):
        tile_row_counts.append(assign_tiles(families_df).count())
        return assign_tiles(families_df)

    monkeypatch.setattr(similar_sets, "_deal_into_tiles", assign_tiles_and_count)
    docs = [
        (
            n,
            f"{make_numbered_words('template', 100)} {make_numbered_words(f'page{n // 2}-', 15 + n % 2)}",
        )
        for n in range(6_000)
    ]
    groups_df = group_near_duplicates(make_texts_df(spark, docs)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df, [(n, n - n % 2) for n in range(6_000)])
    assert sum(tile_row_counts) < 20 * len(docs)
