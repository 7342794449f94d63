"""Stream-stream joins of shares and posts. Either side may arrive first, and watermarks evict old state."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from afterclick.functions.times import intent_time
from afterclick.models import COST, OBSERVED_BAND, PLAUSIBLE_BAND, Band, LinkModel
from afterclick.operators.blocking import Blocking
from afterclick.operators.delays import denoise_histogram, intent_histogram
from afterclick.operators.linking import compare_pairs
from afterclick.operators.reshaping import union_by_name
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.store import Delivery, Store, StoredTable
from afterclick.streaming.event_time import (
    explode_sliding_windows,
    is_on_time,
    with_event_time,
)
from afterclick.streaming.feeds import Inbox, Outbox

LIVE_LINKS = Layout(
    "links",
    {"rn": "bigint", "t_id": "bigint", "t_intent_time": "bigint", "page_url": "string"},
)
UNTIMELY_ROWS = Layout(
    "untimely", {"side": "string", "record_id": "bigint", "record": "string"}
)
ABANDONED_SHARES = Layout(
    "abandoned_shares", {"rn": "bigint", "page_url": "string", "unix_tstamp": "bigint"}
)
HISTOGRAM = StoredTable(Layout("intent_histogram", {"bucket": "bigint", "n": "bigint"}))


@dataclass(frozen=True)
class Lanes:
    """Join key salting that spreads an article over at least `count` salt buckets (lanes), and so as many tasks.

    Time bucketing does not split a live batch, since all its rows are recent, and hot articles cannot be predicted.
    Every article is therefore salted by default; `busy_urls` limits salting, and its row replication cost, to the
    given URLs. The join state depends on this configuration, so do not change it between restarts.
    """

    count: int = 9
    busy_urls: Sequence[str] | None = None

    def own(self, record_id: str) -> Column:
        return pmod(xxhash64(record_id), self._of_article()).cast("int")

    def every(self) -> Column:
        return explode(sequence(lit(0), self._of_article() - 1))

    def per_side(self) -> "Lanes":
        """Return the salting for one axis of a square grid, so each record is replicated ceil(sqrt(count)) times."""
        return Lanes(math.isqrt(self.count - 1) + 1, self.busy_urls)

    def _of_article(self) -> Column:
        if self.busy_urls is None:
            return lit(self.count)
        return when(col("page_url").isin(list(self.busy_urls)), self.count).otherwise(1)


def join_streams(
    shares: DataFrame, posts: DataFrame, band: Band, lanes: Lanes
) -> DataFrame:
    """Join streams watermarked on `shared_at` and `posted_at`. This is the streaming equivalent of `block_pairs`.

    Each share is replicated across one row of the salt grid and each post across one column, so every pair matches
    exactly once.
    """
    salt = lanes.per_side()
    shares = shares.withColumns(
        {
            "slot": Blocking(band).share_slot(),
            "row": salt.own("rn"),
            "col": salt.every(),
        }
    )
    posts = posts.withColumn("post_slot", Blocking(band).post_slots())
    posts = posts.withColumns(
        {"post_row": salt.every(), "post_col": salt.own("post_id")}
    )
    keys_match = expr(
        "page_url = post_url AND slot = post_slot AND row = post_row AND col = post_col"
    )
    # Spark uses this time range condition to decide when a record can be evicted from the join state.
    in_time_range = expr(
        f"posted_at >= shared_at + INTERVAL {min(band.lo, 0)} SECONDS "
        f"AND posted_at <= shared_at + INTERVAL {max(band.hi, 0)} SECONDS"
    )
    pairs = shares.join(
        posts.withColumnRenamed("page_url", "post_url"), keys_match & in_time_range
    )
    return pairs.withColumn(
        "t_intent_time", intent_time("share_time", "post_time")
    ).filter(band.holds())


def link_logs(
    inbox: Inbox, outbox: Outbox, lanes: Lanes = Lanes(), model: LinkModel = COST
) -> list[StreamingQuery]:
    """Append each link as soon as both records arrive. Rows that are not on time go to a dead-letter table as JSON."""
    shares = with_event_time(inbox.shares().drop("cookie"), "shared_at", "share_time")
    posts = with_event_time(inbox.posts().drop("account"), "posted_at", "post_time")
    links = compare_pairs(
        join_streams(shares, posts, model.bounded_band, lanes)
    ).filter(model.accepts())
    distinct_links = (
        links.withColumnRenamed("post_id", "t_id")
        .select(*LIVE_LINKS.columns, "posted_at")
        .dropDuplicates()
    )

    def read_rejected_rows(
        side: str, layout: Layout, record_id: str, time_col: str, arrival_col: str
    ) -> DataFrame:
        rejected_df = inbox.read(layout).filter(~is_on_time(time_col, arrival_col))
        record_json = to_json(
            struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        return rejected_df.select(lit(side), record_id, record_json).toDF(
            *UNTIMELY_ROWS.columns
        )

    rejected_shares = read_rejected_rows(
        "share", RAW_SHARES, "rn", "unix_tstamp", "loaded_at"
    )
    rejected_posts = read_rejected_rows(
        "post", RAW_POSTS, "t_id", "t_unix_tstamp", "fetched_at"
    )
    return [
        outbox.append(distinct_links, LIVE_LINKS),
        outbox.append(rejected_shares.union(rejected_posts), UNTIMELY_ROWS),
    ]


def abandoned_shares(
    inbox: Inbox, outbox: Outbox, lanes: Lanes = Lanes()
) -> list[StreamingQuery]:
    """Append each share with no post of the same article within the plausible band, once its window has closed.

    Each share falls in the first half of a window twice as long as the band. It has a matching post if and only if
    the last post of that half is at or after the share, or the first post of the second half is within the band.
    Posts are aggregated to those two timestamps, so a share joins at most one row regardless of the number of posts.
    That row is replicated only across the range of salt buckets containing the window's shares, which for most
    windows is one bucket or none.
    """
    max_delay = PLAUSIBLE_BAND.hi
    window_keys = ["page_url", "window_start", "closes_at"]

    def read_windowed_shares() -> DataFrame:
        """Read salted, windowed shares. Each read has its own watermark; a window closes once all have passed it."""
        shares = inbox.shares(heartbeats=True).select(
            "rn", "page_url", "share_time", lanes.own("rn").alias("lane")
        )
        return explode_sliding_windows(
            shares, "share_time", 2 * max_delay, max_delay, latest_only=True
        )

    posts = explode_sliding_windows(
        inbox.posts(heartbeats=True), "post_time", 2 * max_delay, max_delay
    )
    window_summaries = (
        union_by_name(
            posts.select(*window_keys, "post_time"),
            read_windowed_shares().select(*window_keys, "lane"),
        )
        .groupBy(window_keys)
        .agg(
            expr(
                f"max(if(post_time < window_start + {max_delay}, post_time, NULL)) AS last_early"
            ),
            expr(
                f"min(if(post_time < window_start + {max_delay}, NULL, post_time)) AS first_late"
            ),
            F.min("lane").alias("first_lane"),
            F.max("lane").alias("last_lane"),
        )
        .filter("last_early IS NOT NULL OR first_late IS NOT NULL")
        .withColumn("lane", lanes.every())
        .filter("lane BETWEEN first_lane AND last_lane")
    )
    joined_df = read_windowed_shares().join(
        window_summaries, [*window_keys, "lane"], "left"
    )
    abandoned_df = joined_df.filter(
        f"(last_early >= share_time OR first_late <= share_time + {max_delay}) IS NOT TRUE"
    )
    return [
        outbox.append(
            abandoned_df.withColumnRenamed("share_time", "unix_tstamp"),
            ABANDONED_SHARES,
        )
    ]


def track_intent_histogram(
    inbox: Inbox, outbox: Outbox, lanes: Lanes = Lanes()
) -> list[StreamingQuery]:
    """Add each batch's new pairs to a stored histogram. Fetches are deduplicated by post id, URL and time."""
    shares = with_event_time(
        inbox.shares().select("rn", "page_url", "share_time"), "shared_at", "share_time"
    )
    fetches = with_event_time(
        inbox.posts().select("post_id", "page_url", "post_time"),
        "posted_at",
        "post_time",
    )
    pairs = join_streams(shares, fetches.dropDuplicates(), OBSERVED_BAND, lanes)

    def update_histogram(batch_df: DataFrame, store: Store, delivery: Delivery) -> None:
        counts = intent_histogram(batch_df).union(store.read(HISTOGRAM))
        delivery.replace(
            HISTOGRAM, counts.groupBy("bucket").agg(F.sum("n").alias("n")).coalesce(1)
        )

    return [outbox.deliver(pairs.select("t_intent_time"), HISTOGRAM, update_histogram)]


def read_current_histogram(outbox: Outbox) -> DataFrame:
    """Return the denoised histogram as of the last committed batch."""
    return denoise_histogram(outbox.store.read(HISTOGRAM)).select(
        "bucket", "n", "noise_floor", "reduced"
    )
