"""Streaming ingestion of cleaned shares, partitioned by day, and deduplicated posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from afterclick.functions.times import utc_day
from afterclick.operators.records import (
    clean_shares,
    get_earliest_fetches,
    unusable_reason,
)
from afterclick.session import get_shuffle_partitions
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.store import Delivery, Store, StoredTable
from afterclick.streaming.feeds import Inbox, Outbox

INGESTED_SHARES = Layout(
    "shares",
    {
        "rn": "bigint",
        "status": "string",
        "share_day": "date",
        "unix_tstamp": "bigint",
        "domain_userid": "string",
        "page_url": "string",
        "category": "int",
        "geo_city": "string",
    },
)
QUARANTINED_SHARES = Layout("quarantine", INGESTED_SHARES.types)
DISTINCT_POSTS = StoredTable(Layout("distinct_posts", RAW_POSTS.types), order=["t_id"])


def ingest_shares(inbox: Inbox, outbox: Outbox) -> list[StreamingQuery]:
    """Append cleaned shares to a table partitioned by event date, and invalid shares to a quarantine table.

    The job is stateless, so late rows are never dropped. Range partitioning by day and row number spreads a busy day
    across many tasks and collects an old day's late rows into one file. Rows with an out-of-range timestamp go to
    the null partition.
    """
    derived_cols = {
        "status": coalesce(unusable_reason("page_url", "unix_tstamp"), lit("ok")),
        "share_day": utc_day("unix_tstamp"),
        "category": col("browser_category"),
    }
    shares = clean_shares(inbox.read(RAW_SHARES)).withColumns(derived_cols)
    valid_shares = shares.filter("status = 'ok'").repartitionByRange(
        get_shuffle_partitions(inbox.spark), "share_day", "rn"
    )
    return [
        outbox.append(valid_shares, INGESTED_SHARES, partition_by=["share_day"]),
        outbox.append(shares.filter("status != 'ok'"), QUARANTINED_SHARES),
    ]


def distinct_posts(inbox: Inbox, outbox: Outbox) -> list[StreamingQuery]:
    """Deduplicate posts by id, appending only the first fetch of each.

    A duplicate can arrive after any delay, so a watermark could never expire its id. Each batch is therefore
    anti-joined against the output table, which avoids unbounded streaming state.
    """

    def append_new_posts(batch_df: DataFrame, store: Store, delivery: Delivery) -> None:
        existing_posts = store.read(DISTINCT_POSTS, batch_df.select("t_id"))
        delivery.merge(
            DISTINCT_POSTS,
            get_earliest_fetches(batch_df).join(existing_posts, "t_id", "left_anti"),
        )

    return [outbox.deliver(inbox.read(RAW_POSTS), DISTINCT_POSTS, append_new_posts)]
