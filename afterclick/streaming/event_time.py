"""Event-time, watermark and windowing helpers shared by the streaming jobs.

A row is on time if it arrives no earlier than its event time and at most `ALLOWED_LAG` after it. As long as files
are delivered in arrival order, a watermark delayed by that lag never drops an on-time row, so results do not depend
on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, timestamp_seconds

from afterclick.functions.times import ALLOWED_LAG, arrival_lag


def is_on_time(time_col: str, arrival_col: str) -> Column:
    return (
        arrival_lag(time_col, arrival_col)
        .between(timedelta(0), ALLOWED_LAG)
        .eqNullSafe(True)
    )


def with_event_time(
    df: DataFrame, output_col: str, epoch_seconds: Column | str, lead: int = 0
) -> DataFrame:
    """Add a watermarked timestamp from `epoch_seconds`, which may be up to `lead` seconds after the row's event time.

    The timestamp is used only for state eviction. Spark treats a row exactly at the watermark as late and starts the
    watermark at the epoch, so the delay has one extra second and timestamps are clamped to at least second 1.
    """
    delay = f"{ALLOWED_LAG.total_seconds() + lead + 1:.0f} seconds"
    return df.withColumn(
        output_col, timestamp_seconds(greatest(epoch_seconds, lit(1)))
    ).withWatermark(output_col, delay)


def explode_sliding_windows(
    df: DataFrame, time_col: str, length: int, slide: int, latest_only: bool = False
) -> DataFrame:
    """Explode each row into its sliding windows, adding `window_start` (epoch seconds) and watermarked `closes_at`."""
    if length % slide:
        raise ValueError(f"a window of {length} seconds cannot slide by {slide}")
    latest_start = f"{time_col} - pmod({time_col}, {slide})"
    start_expr = (
        latest_start
        if latest_only
        else f"explode(sequence({latest_start} - {length - slide}, {latest_start}, {slide}))"
    )
    windowed_df = df.withColumn("window_start", expr(start_expr))
    return with_event_time(
        windowed_df, "closes_at", col("window_start") + length, lead=length
    )
