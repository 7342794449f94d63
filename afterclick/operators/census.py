"""Exact pair counts, at a cost that scales with the number of records rather than the number of pairs.

A *tally* is a table of labelled pair counts grouped by `t_intent_time`, `score_location`, `score_device`,
`true_match` and `is_true`. Its size depends on the delay range, not on the data volume, and all accuracy metrics,
threshold sweeps and weight estimates can be computed from it.

Many counts are derived by subtraction: out-of-band pairs are all pairs minus the in-band pairs, and pairs that
disagree on location are all pairs minus those that agree.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from afterclick.concurrency import run_concurrently
from afterclick.functions.similarity import device_similarity
from afterclick.models import Band, LinkModel
from afterclick.operators.blocking import (
    Blocking,
    pair_deduplicated_records,
    pair_unskewed_articles,
)
from afterclick.operators.containment import with_mentioned_cities
from afterclick.operators.linking import TRUE_DELAY_EXPR, compare_pairs, is_true_pair
from afterclick.operators.records import LinkageDataset
from afterclick.operators.reshaping import (
    aggregate_grouping_sets,
    count_by_all_columns,
    union_by_name,
)
from afterclick.sources.workspace import checkpoint

COMPARISON_COLUMNS = ("t_intent_time", "score_location", "score_device")
ARTICLE_CITY_KEYS = ["page_url", "city"]

GroupingColumns = Sequence[Column | str]


def count_pairs(
    shares: DataFrame, posts: DataFrame, blocking: Blocking, group_cols: GroupingColumns
) -> DataFrame:
    """Count `pairs` by `group_cols`, omitting empty groups. Pass only the columns needed for grouping.

    Records of skewed articles are deduplicated before the join, so fewer columns means fewer rows to join.
    """
    pairs, skewed = pair_unskewed_articles(shares, posts, blocking)
    return _sum_signed_counts(
        (
            [pairs]
            if skewed is None
            else [pairs, pair_deduplicated_records(*skewed, blocking)]
        ),
        group_cols,
    )


def count_compared_pairs(
    shares: DataFrame,
    posts: DataFrame,
    blocking: Blocking,
    group_cols: GroupingColumns,
    using: Sequence[str] = (),
) -> DataFrame:
    """Count pairs by groups derived from `COMPARISON_COLUMNS`, URL, times, categories and the columns in `using`.

    Skewed articles are pre-aggregated per second: once ignoring location, and once per city for the posts that
    mention it. Each post then joins to a few rows per second of the band, regardless of the number of shares.
    """
    pairs, skewed = pair_unskewed_articles(
        *_select_comparison_inputs(shares, posts, using), blocking
    )
    return _sum_signed_counts(
        [
            compare_pairs(pairs),
            *(_count_skewed_article_pairs(skewed, blocking, using) if skewed else []),
        ],
        group_cols,
    )


def count_links(
    shares: DataFrame,
    posts: DataFrame,
    model: LinkModel,
    grouping_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count the model's links per article for each grouping set. The `view` column holds the grouping set's name."""
    blocking = Blocking(model.bounded_band)
    pairs, skewed = pair_unskewed_articles(shares, posts, blocking)
    links = compare_pairs(pairs).filter(model.accepts())
    counts = [
        aggregate_grouping_sets(
            links,
            "view",
            grouping_sets,
            F.sum("pairs").alias("pairs"),
            within=["page_url"],
        )
    ]
    for name, columns in grouping_sets.items() if skewed else ():
        partial_counts = [
            df.filter(model.accepts())
            for df in _count_skewed_article_pairs(skewed, blocking, columns)
        ]
        counts.append(
            _sum_signed_counts(partial_counts, ["page_url", *columns]).withColumn(
                "view", lit(name)
            )
        )
    return union_by_name(*counts)


def count_labelled_pairs(
    shares: DataFrame,
    posts: DataFrame,
    band: Band,
    group_cols: GroupingColumns,
    using: Sequence[str] = (),
) -> DataFrame:
    """Count the compared pairs inside `band` and the true pairs outside it, by `group_cols` and `is_true`."""
    posts = posts.withColumn("r_intent_time", expr(TRUE_DELAY_EXPR))
    blocking = Blocking(band, also_delay="r_intent_time")
    using = [*using, "true_match", "r_intent_time"]
    return count_compared_pairs(
        shares, posts, blocking, [*group_cols, is_true_pair()], using
    )


def tally_pairs_in_band(
    shares: DataFrame, posts: DataFrame, band: Band, by: Sequence[str] = ()
) -> DataFrame:
    """Tally the pairs inside `band` and all true pairs, which is sufficient to compute precision and recall.

    `by` lists additional grouping columns from either side. To group by `city` or `location`, pass a copy of
    that column.
    """
    return count_labelled_pairs(
        shares, posts, band, [*by, *COMPARISON_COLUMNS, "true_match"], using=by
    )


def tally_all_pairs(
    shares: DataFrame, posts: DataFrame, band: Band, by: Sequence[str] = ()
) -> DataFrame:
    """Tally all blocked pairs. Non-matching pairs outside `band` are aggregated under a null delay."""
    return add_remaining_pairs(
        tally_pairs_in_band(shares, posts, band, by), shares, posts, by
    )


def add_remaining_pairs(
    tally: DataFrame,
    shares: DataFrame,
    posts: DataFrame,
    by: Sequence[str] = (),
    with_agreements: bool = True,
) -> DataFrame:
    """Add all remaining blocked pairs, under a null delay, to a tally that already contains every true pair.

    If `with_agreements` is False, the added pairs are all reported as disagreeing. This skips most of the work
    and does not affect the results of a model that could not link them anyway.
    """
    remainder_values = {"t_intent_time": lit(None).cast("long"), "is_true": lit(False)}
    if with_agreements:
        partial_counts = _count_unbounded_pairs(shares, posts, by)
    else:
        share_counts = count_by_all_columns(_prune_columns(shares, *by), "_shares")
        partial_counts = [
            _multiply_counts(
                share_counts,
                count_by_all_columns(
                    _prune_columns(posts, *by, "true_match"), "_posts"
                ),
            )
        ]
        remainder_values |= {"score_location": lit(0), "score_device": lit(0)}
    partial_counts = [
        _with_offsetting_counts(tally, remainder_values),
        *(df.withColumns(remainder_values) for df in partial_counts),
    ]
    group_cols = [*by, *COMPARISON_COLUMNS, "true_match", "is_true"]
    return _sum_signed_counts(
        [union_by_name(*(df.select(*group_cols, "pairs") for df in partial_counts))],
        group_cols,
    )


def _count_skewed_article_pairs(
    skewed: LinkageDataset, blocking: Blocking, using: Sequence[str]
) -> list[DataFrame]:
    shares, posts = _select_comparison_inputs(*skewed, using)
    posts_with_city = with_mentioned_cities(posts, shares).drop("location")
    all_pairs, same_city_pairs = run_concurrently(
        shares.sparkSession,
        lambda: pair_deduplicated_records(
            shares.drop("city"), posts.drop("location"), blocking
        ),
        lambda: pair_deduplicated_records(
            shares, posts_with_city, replace(blocking, keys=ARTICLE_CITY_KEYS)
        ),
    )
    return _split_counts_by_agreement(all_pairs, same_city_pairs)


def _count_unbounded_pairs(
    shares: DataFrame, posts: DataFrame, by: Sequence[str]
) -> list[DataFrame]:
    """Count pairs with no time limit. Each side is scanned and aggregated once, and those counts are reused."""
    shares, posts = run_concurrently(
        shares.sparkSession,
        lambda: checkpoint(
            count_by_all_columns(
                _prune_columns(shares, *by, "share_category", "city"), "_shares"
            )
        ),
        lambda: checkpoint(
            count_by_all_columns(
                _prune_columns(posts, *by, "post_category", "true_match", "location"),
                "_posts",
            )
        ),
    )
    all_pairs = _multiply_counts(
        _sum_out_column(shares, "city", "_shares"),
        _sum_out_column(posts, "location", "_posts"),
    )
    posts_per_city = _sum_out_column(
        with_mentioned_cities(posts, shares), "location", "_posts"
    )
    return _split_counts_by_agreement(
        all_pairs, _multiply_counts(shares, posts_per_city, ARTICLE_CITY_KEYS)
    )


def _sum_out_column(counts: DataFrame, column: str, count_col: str) -> DataFrame:
    return counts.groupBy(*counts.drop(column, count_col).columns).agg(
        F.sum(count_col).alias(count_col)
    )


def _multiply_counts(
    share_counts: DataFrame,
    post_counts: DataFrame,
    join_keys: str | list[str] = "page_url",
) -> DataFrame:
    """Count pairs with no time limit by multiplying counts. Non-key columns must have low cardinality."""
    joined = share_counts.join(post_counts, join_keys)
    return joined.withColumn("pairs", expr("_shares * _posts")).drop(
        "_shares", "_posts"
    )


def _split_counts_by_agreement(
    all_pairs: DataFrame, same_city_pairs: DataFrame
) -> list[DataFrame]:
    """Derive signed counts of compared pairs from the counts of all pairs and of those that agree on location."""
    location_mismatch = {"score_location": lit(0)}
    partial_counts = all_pairs.withColumns(location_mismatch), _with_offsetting_counts(
        same_city_pairs.withColumn("score_location", lit(1)), location_mismatch
    )
    return [
        df.withColumn(
            "score_device", device_similarity("share_category", "post_category")
        )
        for df in partial_counts
    ]


def _with_offsetting_counts(
    counts: DataFrame, offset_values: Mapping[str, Column]
) -> DataFrame:
    """Add a negated copy of each row under `offset_values`, to cancel the double counting of its pairs there."""
    signed = counts.withColumn("_sign", expr("explode(array(1, -1))"))
    overrides = {
        name: when(expr("_sign < 0"), value).otherwise(col(name))
        for name, value in offset_values.items()
    }
    return signed.withColumns({**overrides, "pairs": expr("_sign * pairs")}).drop(
        "_sign"
    )


def _select_comparison_inputs(
    shares: DataFrame, posts: DataFrame, using: Sequence[str]
) -> LinkageDataset:
    return LinkageDataset(
        _prune_columns(shares, *using, "share_time", "share_category", "city"),
        _prune_columns(posts, *using, "post_time", "post_category", "location"),
    )


def _prune_columns(df: DataFrame, *keep_cols: str) -> DataFrame:
    return df.select(
        [column for column in df.columns if column in ("page_url", *keep_cols)]
    )


def _sum_signed_counts(
    partial_counts: Sequence[DataFrame], group_cols: GroupingColumns
) -> DataFrame:
    """Sum signed counts. Each input is aggregated before the union, so aggregation is pipelined with its join."""
    sums = [
        df.groupBy(*group_cols).agg(F.sum("pairs").alias("pairs"))
        for df in partial_counts
    ]
    if len(sums) > 1:
        return _sum_signed_counts([union_by_name(*sums)], sums[0].drop("pairs").columns)
    return sums[0].filter("pairs > 0")
