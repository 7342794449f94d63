"""As-of joins, block statistics and sessionisation over events per article or user, with unbounded lookback."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    struct,
    when,
    xxhash64,
)

from afterclick.functions.numbers import to_indicator, floor_div, total
from afterclick.operators.ordering import add_running_totals
from afterclick.operators.reshaping import union_by_name

BURST_GAP_SECONDS = 300


def _scan_timelines(
    shares: DataFrame, posts: DataFrame, **forward_fill: Column
) -> DataFrame:
    """Union shares and posts into one timeline per article, with the running share count in `earlier_shares`.

    Within the same second, posts sort first, followed by shares in descending `rn` order. Null timestamps sort
    first and are never counted. The cost is that of a sort, regardless of skew across articles.
    """
    shares = shares.filter("page_url IS NOT NULL")
    events = union_by_name(
        shares.selectExpr(
            "page_url", "share_time AS time", "true AS is_share", "~rn AS id"
        ),
        posts.selectExpr(
            "page_url", "post_time AS time", "false AS is_share", "post_id AS id"
        ),
    )
    counts = {"earlier_shares": expr("int(is_share AND time IS NOT NULL)")}
    return add_running_totals(
        events, ["page_url"], ["time", "is_share", "id"], counts, forward_fill
    )


def nearest_earlier_share(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """As-of join each post to the latest strictly earlier share of its article, and count the earlier shares.

    Ties between shares in the same second are broken by the smallest `rn`.
    """
    timeline = _scan_timelines(
        shares.filter("share_time IS NOT NULL"),
        posts,
        rn=expr("if(is_share, ~id, NULL)"),
        share_time=expr("if(is_share, time, NULL)"),
    )
    return timeline.filter("NOT is_share").selectExpr(
        "id AS post_id", "rn", "time - share_time AS t_intent_time", "earlier_shares"
    )


def summarize_blocks(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """For each article in both tables, return record, pair and positive-delay pair counts, and the min and max delay."""
    is_share, time = col("is_share"), col("time")
    share_time = when(is_share, time)
    post_time = when(~is_share, time)
    return (
        _scan_timelines(shares, posts)
        .groupBy("page_url")
        .agg(
            count_if(is_share).alias("shares"),
            count_if(~is_share).alias("posts"),
            (count_if(is_share) * count_if(~is_share)).alias("pairs"),
            total("earlier_shares", ~is_share).alias("forward_pairs"),
            (F.min(post_time) - F.max(share_time)).alias("min_intent_time"),
            (F.max(post_time) - F.min(share_time)).alias("max_intent_time"),
        )
        .filter("pairs > 0")
    )


def collapse_bursts(
    shares: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionise share clicks into bursts per cookie and article, merging clicks less than `gap_seconds` apart.

    Clicks in the same time bucket of `gap_seconds` always belong to the same burst, so they are pre-aggregated. The
    window that merges buckets into bursts therefore sees at most one row per bucket, even with high-frequency bot
    traffic. A click with a null cookie, URL or timestamp forms its own burst.
    """
    is_incomplete = isnull("cookie") | isnull("page_url") | isnull("share_time")
    partition_keys = ["_reader", "cookie", "page_url", "_alone"]
    keyed = shares.withColumn("_alone", when(is_incomplete, col("rn"))).withColumn(
        "_reader", xxhash64(*partition_keys[1:])
    )
    time_buckets = keyed.groupBy(
        *partition_keys, floor_div("share_time", gap_seconds).alias("_slice")
    ).agg(
        F.min(struct("share_time", "rn")).alias("first"),
        F.max("share_time").alias("last_time"),
        count("*").alias("presses"),
    )
    window = Window.partitionBy(*partition_keys).orderBy("_slice")
    is_new_burst = (
        col("first.share_time") - lag("last_time").over(window) >= gap_seconds
    )
    return (
        time_buckets.withColumn("_starts", to_indicator(is_new_burst))
        .withColumn("_burst", F.sum("_starts").over(window))
        .groupBy(*partition_keys, "_burst")
        .agg(
            F.min("first").alias("first"),
            F.max("last_time").alias("last_time"),
            F.sum("presses").alias("presses"),
        )
        .selectExpr(
            "first.rn AS first_rn",
            "cookie",
            "page_url",
            "first.share_time AS first_time",
            "last_time",
            "presses",
        )
    )
