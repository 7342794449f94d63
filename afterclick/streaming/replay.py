"""Replay stored logs through a streaming job, for backfills and testing."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterclick.functions.numbers import floor_div
from afterclick.functions.times import DAY
from afterclick.operators.reshaping import union_by_name
from afterclick.session import get_shuffle_partitions
from afterclick.sources import files
from afterclick.sources.deliveries import (
    DEFAULT_DELIVERY_COUNT,
    arrival_order,
    split_into_deliveries,
)
from afterclick.streaming.feeds import ROCKSDB_STATE_CONF, Inbox, Outbox, await_all

# The last second of the year 9999. A heartbeat at this time marks the end of the input.
END_OF_TIME = 253_402_300_799
# Every row of a batch passes through the state store, which sets the upper bound. Every state partition writes
# files on each commit, which sets the lower bound.
FEWEST_ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 100_000
# Each task reports a metric per state partition, so the metrics sent to the driver grow quadratically with tasks.
MOST_TASKS_PER_CORE = 2
# Large batches run back to back, so with default retention the data from completed batches would accumulate.
CLEARING_UP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.streaming.maxBatchesToRetainInMemory": 1,
    # A restart needs only the latest batches, but Spark can delete only state files that precede a snapshot.
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 1,
    "spark.sql.streaming.minBatchesToRetain": 2,
    # An executor takes this value from the first stateful query it runs. The default is one minute.
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",
}

StreamJob = Callable[[Inbox, Outbox], Sequence[StreamingQuery]]


def replay(
    logs: Mapping[str, DataFrame],
    job: StreamJob,
    folder: str,
    min_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Outbox:
    """Feed the named logs to `job` in batches, in arrival order, with an end-of-input heartbeat in the last batch.

    The job is restarted for each batch, as a scheduled job would be, and resumes from its checkpoint.
    """
    arrivals = union_by_name(*(log.select(arrival_order(log)) for log in logs.values()))
    spark, (total_rows, max_daily_rows) = arrivals.sparkSession, _count_arrivals(
        arrivals
    )
    num_tasks = min(
        get_shuffle_partitions(spark),
        MOST_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    num_deliveries = max(
        min_deliveries, math.ceil(total_rows / num_tasks / MOST_ROWS_PER_TASK)
    )
    num_tasks = min(num_tasks, 2 + total_rows // num_deliveries // FEWEST_ROWS_PER_TASK)
    # State holds a day of rows regardless of batch size, and twice that during a restart. Use RocksDB for large state.
    state_conf = CLEARING_UP | (
        ROCKSDB_STATE_CONF
        if 2 * max_daily_rows > num_tasks * MOST_ROWS_PER_TASK
        else {}
    )
    has_large_batches = total_rows > num_deliveries * num_tasks * FEWEST_ROWS_PER_TASK

    source = Inbox(spark, f"{folder}/inbox")
    for delivery_num, delivery in enumerate(
        split_into_deliveries(logs, f"{folder}/pending", num_deliveries), start=1
    ):
        for name, path in delivery.items():
            files.move(spark, path, f"{source.folder(name)}/{delivery_num:06d}")
        is_last = delivery_num == num_deliveries
        if is_last:
            source.send_heartbeat(END_OF_TIME)
        # A no-data micro-batch applies the new watermark and evicts state. Small batches can defer that to the next.
        run_no_data_batch = is_last or has_large_batches
        settings = {
            "spark.sql.shuffle.partitions": num_tasks,
            "spark.sql.streaming.noDataMicroBatches.enabled": run_no_data_batch,
        }
        await_all(
            job(
                source,
                Outbox(spark, f"{folder}/outbox", settings=state_conf | settings),
            )
        )
    return Outbox(spark, f"{folder}/outbox")


def _count_arrivals(arrivals: DataFrame) -> tuple[int, int]:
    """Return the total row count and the maximum number of rows that arrived on a single day."""
    daily_counts = arrivals.groupBy(floor_div("arrival", DAY)).count()
    total_rows, max_daily_rows = daily_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return total_rows or 0, max_daily_rows or 0
