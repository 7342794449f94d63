"""Sources and sinks for the streaming jobs."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from afterclick.operators.records import conform_raw_posts, conform_raw_shares
from afterclick.operators.reshaping import union_by_name
from afterclick.session import changed_settings
from afterclick.sources import files
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.store import Delivery, Store, StoredTable
from afterclick.streaming.event_time import is_on_time

HEARTBEATS = "heartbeats"
# Cleaned URLs never contain a question mark, so heartbeats cannot match a real record.
HEARTBEAT_URL = "?"
# By default Spark silently skips files a week older than the newest, and moving a file keeps its modification time.
MAX_FILE_AGE = "3650000d"
# Keep state on disk rather than on the heap, so that a backlog of any size can be processed in one batch.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# These optimizer rules prune sources with no new data. That changes the nullability of state columns, so Spark
# rejects the checkpointed state after a restart.
EXCLUDED_RULES_KEY = "spark.sql.optimizer.excludedRules"
EMPTY_SOURCE_RULES = (
    "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
    "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation",
)

_QUERY_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, Store, Delivery], None]


@dataclass(frozen=True)
class Inbox:
    """A landing folder with one subfolder per table, into which Parquet files are moved as they arrive."""

    spark: SparkSession
    root: str

    def folder(self, name: str) -> str:
        files.make_folder(self.spark, f"{self.root}/{name}")
        return f"{self.root}/{name}"

    def read(self, layout: Layout) -> DataFrame:
        """Stream a table's files, reading each one once regardless of its age."""
        return self._files(layout.name, "parquet", layout.ddl)

    def _files(self, name: str, file_format: str, schema: str) -> DataFrame:
        options = {"recursiveFileLookup": True, "maxFileAge": MAX_FILE_AGE}
        return self.spark.readStream.load(
            self.folder(name), file_format, schema, **options
        )

    def send_heartbeat(self, complete_until: int) -> None:
        """Signal that all rows that arrived before `complete_until` (epoch seconds) have been delivered.

        A watermark advances only when newer rows arrive. Heartbeats advance it while the input is idle or has ended.
        """
        files.create_text(
            self.spark,
            f"{self.folder(HEARTBEATS)}/{uuid.uuid4().hex}.csv",
            f"{complete_until}\n",
        )

    def shares(self, heartbeats: bool = False) -> DataFrame:
        """Stream on-time shares with a non-null URL, conformed to the linkage schema."""
        shares = conform_raw_shares(
            self.read(RAW_SHARES).filter(is_on_time("unix_tstamp", "loaded_at"))
        )
        return (
            self._with_heartbeats(shares, "share_time") if heartbeats else shares
        ).filter("page_url IS NOT NULL")

    def posts(self, heartbeats: bool = False) -> DataFrame:
        """Stream on-time post fetches with a non-null URL, conformed to the linkage schema."""
        posts = conform_raw_posts(
            self.read(RAW_POSTS).filter(is_on_time("t_unix_tstamp", "fetched_at"))
        )
        return (
            self._with_heartbeats(posts, "post_time") if heartbeats else posts
        ).filter("page_url IS NOT NULL")

    def _with_heartbeats(self, df: DataFrame, time_col: str) -> DataFrame:
        heartbeats_df = self._files(HEARTBEATS, "csv", f"{time_col} bigint")
        return union_by_name(
            df, heartbeats_df.withColumn("page_url", lit(HEARTBEAT_URL))
        )


@dataclass(frozen=True)
class Outbox:
    """The output and checkpoint location of a streaming job. Restarting with the same folder resumes the job.

    By default a job processes all available data and stops; pass a different `trigger` to keep it running.
    `settings` are Spark SQL settings that apply only to the job's queries.
    """

    spark: SparkSession
    root: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    settings: Mapping[str, object] = field(default_factory=dict)

    @property
    def store(self) -> Store:
        return Store(self.spark, f"{self.root}/store")

    def append(
        self, df: DataFrame, layout: Layout, partition_by: Sequence[str] | None = None
    ) -> StreamingQuery:
        """Append a stream to a Parquet table. Spark's commit log guarantees exactly-once output."""
        with self._writer(layout.require(df), layout.name) as writer:
            return writer.start(
                f"{self.root}/{layout.name}", "parquet", partitionBy=partition_by
            )

    def table(self, layout: Layout) -> DataFrame:
        """Read the rows appended to a table so far."""
        return (
            self.spark.read.schema(layout.ddl)
            .parquet(f"{self.root}/{layout.name}")
            .select(layout.columns)
        )

    def deliver(
        self, df: DataFrame, table: StoredTable, handler: BatchHandler
    ) -> StreamingQuery:
        """Commit each micro-batch to the store as one delivery, skipping committed batches replayed on restart."""

        def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            store = Store(batch_df.sparkSession, self.store.root)
            delivery_id = f"{table.layout.name}-{batch_id}"
            if delivery_id in store.finished():
                # Force evaluation: stateful operators commit their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.delivery(delivery_id) as delivery:
                handler(batch_df, store, delivery)

        with self._writer(df, table.layout.name) as writer:
            return writer.foreachBatch(write_batch_idempotently).start()

    @contextmanager
    def _writer(self, df: DataFrame, name: str) -> Iterator[DataStreamWriter]:
        excluded_rules = ",".join(
            filter(
                None, [self.spark.conf.get(EXCLUDED_RULES_KEY, ""), *EMPTY_SOURCE_RULES]
            )
        )
        # A query copies the session config when it starts, so the original values can be restored right afterwards.
        with _QUERY_START_LOCK, changed_settings(
            self.spark, {EXCLUDED_RULES_KEY: excluded_rules, **self.settings}
        ):
            yield df.writeStream.option(
                "checkpointLocation", f"{self.root}/progress/{name}"
            ).trigger(**self.trigger)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
