"""Tests that raked sampling probabilities meet the marginal targets and that samples follow them."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from afterclick.llm import mixing
from afterclick.llm.mixing import (
    MarginalTarget,
    sample_mixture,
    classify_topic_by_keywords,
    compute_sampling_probabilities,
)
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_texts, split, make_texts_df


def plan_probabilities(spark, token_counts, margins, token_share):
    cells_df = create_local_table(
        spark,
        [(list(cell), n) for cell, n in token_counts.items()],
        "cell array<string>, tokens long",
    )
    return {
        tuple(row.cell): row.probability
        for row in compute_sampling_probabilities(
            cells_df, margins, token_share
        ).collect()
    }


def expected_tokens(token_counts, probabilities, axis):
    totals = Counter()
    for cell, n in token_counts.items():
        totals[cell[axis]] += n * probabilities[cell]
    return totals


@pytest.mark.parametrize("cells_per_task", [mixing.CELLS_PER_TASK, 2])
def test_probabilities_match_reference_raking(spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    targets = [
        {"web": 0.5, "books": 0.3, "code": 0.2},
        {"en": 0.6, "de": 0.4},
        {"law": 0.25, "sport": 0.75},
    ]
    table = np.random.default_rng(3).integers(1_000, 9_000, (3, 2, 2))
    fitted = table.astype(float)
    for _ in range(100):
        for axis, shares in enumerate(targets):
            axis_view = fitted.swapaxes(0, axis)
            axis_view *= (
                0.1
                * table.sum()
                * np.array([*shares.values()])
                / axis_view.sum(axis=(1, 2))
            )[:, None, None]
    margins = [MarginalTarget(str(axis), shares) for axis, shares in enumerate(targets)]
    probabilities = plan_probabilities(
        spark, dict(zip(product(*targets), table.ravel().tolist())), margins, 0.1
    )
    assert probabilities == pytest.approx(
        dict(zip(product(*targets), (fitted / table).ravel())), rel=1e-4
    )


def test_other_cells_compensate_for_cell_capped_at_probability_one(spark):
    token_counts = {
        ("web", "en"): 9_000,
        ("web", "de"): 900,
        ("books", "en"): 900,
        ("books", "de"): 100,
    }
    probabilities = plan_probabilities(
        spark,
        token_counts,
        [MarginalTarget("source", exponent=0), MarginalTarget("lang", {"de": 0.4})],
        1_500 / 10_900,
    )
    assert probabilities["books", "de"] == 1
    assert expected_tokens(token_counts, probabilities, 0) == pytest.approx(
        {"web": 750, "books": 750}, rel=1e-3
    )
    assert expected_tokens(token_counts, probabilities, 1) == pytest.approx(
        {"en": 900, "de": 600}, rel=1e-3
    )


def test_handles_missing_excluded_null_and_rare_values(spark):
    token_counts = {
        ("web",): 8_000,
        ("spam",): 990,
        ("rare",): 10,
        (None,): 1_000,
        ("blank",): 0,
    }
    margin = MarginalTarget(
        "source", {"web": 0.3, "spam": 0, "rare": 0.1, "absent": 0.5}
    )
    expected = {
        ("web",): 600 / 8_000,
        ("spam",): 0,
        ("rare",): 1,
        (None,): 0.2,
        ("blank",): 0,
    }
    assert plan_probabilities(spark, token_counts, [margin], 0.1) == pytest.approx(
        expected
    )


def test_last_margin_takes_precedence_on_conflict(spark):
    token_counts = {("web", "en"): 1_000, ("books", "de"): 1_000}
    probabilities = plan_probabilities(
        spark,
        token_counts,
        [MarginalTarget("source", {"web": 0.9}), MarginalTarget("lang", {"en": 0.2})],
        0.25,
    )
    assert probabilities == pytest.approx({("web", "en"): 0.1, ("books", "de"): 0.4})


def test_sample_matches_target_token_shares(spark):
    columns = (
        "if(id % 4 = 0, 'books', 'web') AS source",
        "if(id % 8 < 3, 'de', 'en') AS lang",
    )
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "'' AS text", "10 + id % 8 * 9 AS size", *columns
    )
    sampled_df = sample_mixture(
        docs,
        [MarginalTarget("source", {"books": 0.4}), MarginalTarget("lang", {"de": 0.3})],
        0.2,
        "size",
    )
    token_shares_df = sampled_df.filter("kept").selectExpr(
        "sum(size) / (60000 * 41.5)",
        "sum(if(source = 'books', size, 0)) / sum(size)",
        "sum(if(lang = 'de', size, 0)) / sum(size)",
    )
    assert list(map(float, token_shares_df.first())) == pytest.approx(
        [0.2, 0.4, 0.3], abs=0.015
    )


def test_edge_case_sampling_is_independent_of_join_strategy(odd_docs, request):
    def collect_sample(docs, **options):
        sampled_df = sample_mixture(
            docs,
            [MarginalTarget("lang", exponent=0.9), MarginalTarget("topic")],
            0.3,
            **options,
        )
        return sampled_df.select("doc_id", "text", "n_tokens", "kept", "key").collect()

    rows = collect_sample(odd_docs)
    assert_same_rows(
        (row[:3] for row in rows),
        [(*row, len(split(row[1]))) for row in make_edge_case_texts()],
    )
    assert all(row.key == "mine" and (row.n_tokens or not row.kept) for row in rows)
    assert len(set(rows)) == len(set(make_edge_case_texts())) and set(
        collect_sample(odd_docs, seed=1)
    ) != set(rows)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(collect_sample(odd_docs.repartition(5)), rows)


def test_assigns_first_topic_with_matching_keyword(spark):
    docs = make_texts_df(
        spark, [(1, "goal in court"), (2, "goal"), (3, "other"), (4, None)]
    )
    topics_df = docs.select(
        "doc_id",
        classify_topic_by_keywords("text", {"law": ["court"], "sport": ["goal"]}),
    )
    assert_same_rows(
        topics_df, [(1, "law"), (2, "sport"), (3, "general"), (4, "general")]
    )


@pytest.mark.parametrize("shares", [{"a": 0.7, "b": 0.4}, {"a": -0.1}])
def test_rejects_invalid_shares(shares):
    with pytest.raises(ValueError, match="shares of source"):
        MarginalTarget("source", shares)
