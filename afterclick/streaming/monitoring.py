"""Streaming monitors for bursts of shares that make linking harder, and for drops in link accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count
from pyspark.sql.streaming import StreamingQuery

from afterclick.functions.accuracy import f1
from afterclick.functions.numbers import total
from afterclick.functions.times import utc_day
from afterclick.models import COST, LinkModel
from afterclick.operators.blocking import time_range_filter
from afterclick.operators.census import count_labelled_pairs
from afterclick.operators.evaluation import outcome_aggregates
from afterclick.operators.linking import TRUE_DELAY_EXPR
from afterclick.operators.records import conform_labelled_posts, conform_labelled_shares
from afterclick.operators.reshaping import union_by_name
from afterclick.sources.schemas import RELEASED_POSTS, RELEASED_SHARES, Layout
from afterclick.sources.store import Delivery, Store, StoredTable
from afterclick.sources.tables import scan_parquet
from afterclick.streaming.event_time import explode_sliding_windows
from afterclick.streaming.feeds import Inbox, Outbox

CROWDED_WINDOWS = Layout(
    "crowded_articles",
    {
        "page_url": "string",
        "window_start": "bigint",
        "shares": "bigint",
        "cookies": "bigint",
    },
)
DAILY_COUNTS = ("posts", "tp", "fp", "fn")
DAILY_ACCURACY = StoredTable(
    Layout(
        "daily_accuracy",
        {"post_day": "date", **dict.fromkeys(DAILY_COUNTS, "bigint"), "f1": "double"},
    ),
    key=["post_day"],
)


def crowded_articles(
    inbox: Inbox,
    outbox: Outbox,
    least_shares: int = 5,
    window: int = 600,
    slide: int = 300,
) -> list[StreamingQuery]:
    """Append each sliding window in which an article has at least `least_shares` shares, once the watermark passes it.

    Aggregating by cookie first gives an exact distinct count without collecting an article's cookies into one row.
    """
    window_keys = ["page_url", "window_start", "closes_at"]
    window_counts = (
        explode_sliding_windows(
            inbox.shares(heartbeats=True), "share_time", window, slide
        )
        .groupBy(*window_keys, "cookie")
        .agg(count("rn").alias("presses"))
        .groupBy(*window_keys)
        .agg(F.sum("presses").alias("shares"), count("cookie").alias("cookies"))
    )
    return [
        outbox.append(
            window_counts.filter(window_counts.shares >= least_shares), CROWDED_WINDOWS
        )
    ]


def track_link_accuracy(
    inbox: Inbox, outbox: Outbox, shares_path: str, model: LinkModel = COST
) -> list[StreamingQuery]:
    """Link incoming labelled posts to stored shares and upsert cumulative accuracy metrics for each post date."""
    band = model.bounded_band
    shares = conform_labelled_shares(
        scan_parquet(inbox.spark, shares_path, RELEASED_SHARES)
    )

    def upsert_daily_accuracy(
        batch_df: DataFrame, store: Store, delivery: Delivery
    ) -> None:
        posts = (
            conform_labelled_posts(batch_df)
            .filter("post_time IS NOT NULL")
            .withColumn("post_day", utc_day("post_time"))
        )
        event_times = posts.selectExpr(
            f"explode(array(post_time, post_time - {TRUE_DELAY_EXPR})) AS moment"
        )
        candidate_shares = shares.filter(
            time_range_filter("share_time", event_times, "moment", band)
        )
        group_cols = ["post_day", model.accepts().alias("linked")]
        pair_counts = count_labelled_pairs(
            candidate_shares, posts, band, group_cols, using=["post_day"]
        )
        partial_counts = union_by_name(
            pair_counts.groupBy("post_day").agg(
                *outcome_aggregates(pair_counts.linked)
            ),
            posts.selectExpr("post_day", "1L AS posts", "true AS is_new"),
            store.read(DAILY_ACCURACY),
        )
        sum_exprs = (total(col_name).alias(col_name) for col_name in DAILY_COUNTS)
        daily_totals = partial_counts.groupBy("post_day").agg(
            bool_or("is_new").alias("has_news"), *sum_exprs
        )
        delivery.merge(
            DAILY_ACCURACY, daily_totals.filter("has_news").select("*", f1())
        )

    return [
        outbox.deliver(
            inbox.read(RELEASED_POSTS), DAILY_ACCURACY, upsert_daily_accuracy
        )
    ]
