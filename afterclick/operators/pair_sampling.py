"""Sample blocked pairs uniformly without materializing the full join.

Each draw samples an article weighted by its pair count, then one of its shares and one of its posts by position.
Only the records of sampled articles need to be indexed.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from afterclick.functions.draws import random_index, random_decimal_index
from afterclick.functions.numbers import total
from afterclick.functions.times import intent_time
from afterclick.operators.ordering import add_running_totals
from afterclick.operators.reshaping import union_by_name
from afterclick.operators.sampling import choose_bin_width, cdf_intervals, range_join
from afterclick.sources.workspace import broadcast_if_small, checkpoint

MAX_BROADCAST_ARTICLES = 50_000
PERCENTILE_ACCURACY = 10_000


def sample_pairs(
    shares: DataFrame, posts: DataFrame, draws: int, seed: int
) -> DataFrame:
    """Sample pairs independently with replacement, regardless of delay. `draw_id` starts at 1."""
    columns = {
        "share": shares.drop("page_url").columns,
        "post": posts.drop("page_url").columns,
    }
    records = union_by_name(
        shares.selectExpr("*", "'share' AS _side", "rn AS _id"),
        posts.selectExpr("*", "'post' AS _side", "post_id AS _id"),
    ).filter("page_url IS NOT NULL")
    block_sizes = records.groupBy("page_url").agg(
        expr("count_if(_side = 'share') AS _shares"),
        expr("count_if(_side = 'post') AS _posts"),
    )
    sampled = checkpoint(sample_articles(block_sizes, draws, seed))

    articles = sampled.select("page_url").distinct()
    filtered = records.join(
        broadcast_if_small(articles, MAX_BROADCAST_ARTICLES) or articles,
        "page_url",
        "left_semi",
    )
    indexed = add_running_totals(
        filtered, ["page_url", "_side"], ["_id"], {"_position": lit(1)}
    )
    for side in columns:
        side_records = indexed.filter(col("_side") == side).select(
            "_position", "page_url", *columns[side]
        )
        positions = sampled.withColumn(
            "_position", random_index("draw_id", f"_{side}s", seed, side)
        )
        sampled = positions.join(side_records, ["_position", "page_url"])
    delay = intent_time("share_time", "post_time").alias("t_intent_time")
    return sampled.select("draw_id", *columns["share"], *columns["post"], delay)


def sample_articles(block_sizes: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample one row of `block_sizes` (`page_url`, `_shares`, `_posts`) per draw, weighted by its pair count."""
    blocks = checkpoint(block_sizes.filter("_shares > 0 AND _posts > 0"))
    # The pair count of a very large log can overflow a long, so count and sample using decimals.
    pair_count = col("_shares").cast("decimal(14,0)") * col("_posts").cast(
        "decimal(14,0)"
    )
    n_articles, total_pairs = map(
        int, blocks.agg(count("*"), total(pair_count)).first()
    )
    intervals = cdf_intervals(blocks.withColumn("n", pair_count), ["page_url"])

    draw_ids = blocks.sparkSession.range(1, draws + 1).toDF("draw_id")
    pair_index = random_decimal_index("draw_id", total_pairs, seed, "article")
    return range_join(
        draw_ids,
        intervals,
        pair_index,
        Decimal(choose_bin_width(total_pairs, n_articles)),
    )


def estimate_delay_percentiles(
    shares: DataFrame,
    posts: DataFrame,
    percents: Sequence[int],
    seed: int,
    rank_error: float = 0.005,
    failure_probability: float = 1e-6,
) -> DataFrame:
    """Estimate delay percentiles over all blocked pairs with a non-null delay.

    The sample size comes from the Dvoretzky-Kiefer-Wolfowitz inequality: all percentiles are within `rank_error`
    with probability at least 1 - `failure_probability`, regardless of the number of pairs.
    """
    sampling_error = rank_error - 1 / PERCENTILE_ACCURACY
    draws = math.ceil(math.log(2 / failure_probability) / (2 * sampling_error**2))
    shares = shares.select("rn", "page_url", "share_time").filter(
        "share_time IS NOT NULL"
    )
    posts = posts.select("post_id", "page_url", "post_time").filter(
        "post_time IS NOT NULL"
    )
    percentiles = percentile_approx(
        "t_intent_time", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        sample_pairs(shares, posts, draws, seed)
        .agg(percentiles.alias("values"))
        .select("values", posexplode(lit(list(percents))).alias("position", "pct"))
        .select("pct", get("values", "position").alias("t_intent_time"))
    )
