"""Test distributed row numbering, running totals and sampling against window functions and expected frequencies."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from afterclick.functions.draws import random_index
from afterclick.operators import pair_sampling
from afterclick.operators.ordering import add_row_index, add_running_totals
from afterclick.operators.sampling import (
    cdf_intervals,
    random_split,
    range_join,
    resample_by_draws,
    shuffle_rows,
)
from afterclick.plans import blocks, common_sql, linkage_steps
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_matches_distribution, assert_same_rows, run_sql
from tests.datasets import awkward_pairs

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame whose dominant null group spans several range partitions; `mark` is mostly null."""
    return spark.range(5_000).selectExpr(
        "id",
        "if(id % 5 < 3, NULL, string(id % 40)) grp",
        "id % 7 amount",
        "if(id % 1999 = 1, id, NULL) mark",
    )


def test_row_index_matches_global_row_number(lopsided):
    indexed = add_row_index(lopsided, ["grp", "id"])
    assert indexed.size == 5_000
    assert_same_rows(
        indexed.rows, lopsided.selectExpr("*", "row_number() OVER (ORDER BY grp, id)")
    )


@pytest.mark.parametrize("groups", [["grp"], []], ids=["grouped", "global"])
def test_running_totals_match_window_function_and_split_large_groups(lopsided, groups):
    totals_df = add_running_totals(
        lopsided, groups, ["id"], {"so_far": "amount"}, {"last_mark": "mark"}
    )
    window = f"OVER (PARTITION BY {groups[0] if groups else 0} ORDER BY id)"
    assert_same_rows(
        totals_df,
        lopsided.selectExpr("*", f"sum(amount) {window}", f"last(mark, true) {window}"),
    )
    assert (
        max(
            row["count"]
            for row in totals_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_000
    )


@pytest.mark.parametrize("width", [1, 2, 100])
def test_cdf_intervals_are_left_open_and_right_closed(spark, width):
    intervals = cdf_intervals(
        create_local_table(
            spark, [("c", 3), ("a", 2), ("b", 0)], "value string, n long"
        ),
        ["value"],
    )
    assert_same_rows(intervals, [("a", 2, 0, 2), ("b", 0, 2, 2), ("c", 3, 2, 5)])
    joined_df = range_join(spark.range(-1, 7), intervals, "id", width).select(
        "id", "value"
    )
    assert_same_rows(joined_df, [(1, "a"), (2, "a"), (3, "c"), (4, "c"), (5, "c")])


def test_resample_by_draws_orders_values_nulls_first(spark):
    df = create_local_table(
        spark, [("b", 1), (None, 2), ("b", 3), ("a", 4)], "cookie string, draw long"
    )
    expected = [(1, None, 0, 1), (2, "a", 1, 2), (3, "b", 2, 4), (4, "b", 2, 4)]
    assert_same_rows(resample_by_draws(df, "cookie", "draw", "drawn"), expected)


def test_random_index_is_uniform_and_independent_across_tags_seeds_and_rows(spark):
    draw_args = [
        ("id", 1, "a"),
        ("id", 1, "b"),
        ("id", 2, "a"),
        (col("id") + 1, 1, "a"),
    ]
    rows = (
        spark.range(40_000)
        .select(
            *(random_index(row_id, 3, seed, tag) for row_id, seed, tag in draw_args)
        )
        .collect()
    )
    assert_matches_distribution(
        map(tuple, rows), dict.fromkeys(product([1, 2, 3], repeat=4), 1)
    )


def test_random_split_returns_disjoint_splits_of_exact_size(spark):
    shuffled = shuffle_rows(spark.range(100), "id", seed=1)
    split_rows = random_split(shuffled, 30, 50).collect()
    assert Counter(row.true_match for row in split_rows) == {True: 30, False: 50}
    assert len({row.id for row in split_rows}) == 80
    with pytest.raises(ValueError, match="cannot take"):
        random_split(shuffled, 30, 71)


def test_sort_records_returns_globally_ordered_rows(spark, awkward_dir):
    keys = [
        (row[1] is not None, row[1], row[0])
        for row in linkage_steps.sort_records(spark, awkward_dir).collect()
    ]
    assert keys == sorted(keys)


def test_blocked_pairs_are_sampled_uniformly(spark, awkward_dir):
    pairs = {pair[:5]: pair for pair in awkward_pairs()}
    sample = blocks.sample_blocked_pairs(spark, awkward_dir).collect()
    assert sorted(row.draw_id for row in sample) == list(
        range(1, blocks.PAIR_SAMPLE_SIZE + 1)
    )
    sampled_pairs = [pairs[row[1:]] for row in sample]
    for field in ("page_url", "rn", "post_id", "location"):
        assert_matches_distribution(
            (getattr(pair, field) for pair in sampled_pairs),
            Counter(getattr(p, field) for p in pairs.values()),
        )


@pytest.mark.parametrize("scale", [1, 10**13])
def test_article_sampling_is_weighted_by_pair_count_without_long_overflow(spark, scale):
    sizes = [("a", 1, 1), ("b", 2, 3), ("c", 0, 9), ("d", 3, 1)]
    rows = [(url, scale * shares, scale * posts) for url, shares, posts in sizes]
    sizes_df = create_local_table(
        spark, rows, "page_url string, _shares long, _posts long"
    )
    sample = pair_sampling.sample_articles(sizes_df, draws=3_000, seed=7).collect()
    assert sorted(row.draw_id for row in sample) == list(range(1, 3_001))
    assert_matches_distribution(
        (row.page_url for row in sample),
        {url: shares * posts for url, shares, posts in sizes},
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_delay_percentile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    delays = [
        d
        for (d,) in run_sql(
            data_dir,
            f"WITH {common_sql.LOG_PAIRS_CTE} SELECT d FROM pairs WHERE d NOTNULL ORDER BY d",
        )
    ]
    percentiles = dict(blocks.approx_intent_quantiles(spark, data_dir).collect())
    assert sorted(percentiles) == list(blocks.PERCENTS)
    for percent, delay in percentiles.items():
        assert 100 * bisect_left(delays, delay) / len(delays) <= percent + 0.5
        assert 100 * bisect_right(delays, delay) / len(delays) >= percent - 0.5


def test_empty_input_returns_empty_sample_and_null_percentiles(spark, empty_dir):
    assert blocks.sample_blocked_pairs(spark, empty_dir).collect() == []
    assert_same_rows(
        blocks.approx_intent_quantiles(spark, empty_dir),
        [(pct, None) for pct in blocks.PERCENTS],
    )
