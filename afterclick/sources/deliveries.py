"""Split stored logs into deliveries (batches in arrival order) to backfill or replay a job."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx

from afterclick.concurrency import run_concurrently
from afterclick.functions.times import interval_since_epoch
from afterclick.sources import files

DEFAULT_DELIVERY_COUNT = 3


def arrival_order(log: DataFrame) -> Column:
    """Return a numeric sort key for arrival order: the ingestion time, or `post_id` for labelled posts."""
    for column in ("loaded_at", "fetched_at"):
        if column in log.columns:
            return interval_since_epoch(column).cast("long").alias("arrival")
    return col("post_id").alias("arrival")


def split_into_deliveries(
    logs: Mapping[str, DataFrame],
    folder: str,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> list[dict[str, str]]:
    """Write the logs as consecutive deliveries of roughly equal size, using the same cutoffs for every log.

    Returns a mapping of log name to Parquet path for each delivery. Each row is written unchanged to exactly one.
    """
    arrivals = reduce(
        DataFrame.union, (log.select(arrival_order(log)) for log in logs.values())
    )
    quantiles = [index / num_deliveries for index in range(1, num_deliveries + 1)]
    cutoffs = arrivals.agg(
        percentile_approx("arrival", quantiles, 30 * num_deliveries)
    ).first()[0] or [0]
    when_clauses = " ".join(
        f"WHEN arrival <= {cutoff}L THEN {index}"
        for index, cutoff in enumerate(cutoffs)
    )
    delivery_expr = f"CASE {when_clauses} ELSE {num_deliveries - 1} END AS delivery"
    deliveries = [
        {name: f"{folder}/{name}/delivery={index}" for name in logs}
        for index in range(num_deliveries)
    ]

    def write_log(name: str, log: DataFrame) -> None:
        log_with_delivery = log.select("*", arrival_order(log)).selectExpr(
            *log.columns, delivery_expr
        )
        log_with_delivery.write.partitionBy("delivery").parquet(f"{folder}/{name}")
        for delivery in deliveries:
            if not files.exists(log.sparkSession, delivery[name]):
                log.limit(0).write.parquet(delivery[name])

    run_concurrently(
        arrivals.sparkSession,
        *(partial(write_log, name, log) for name, log in logs.items()),
    )
    return deliveries
