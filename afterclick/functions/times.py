"""Delay and date expressions over epoch seconds. All are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc, try_subtract, when

from afterclick.functions.numbers import ColumnOrNumber, as_column, floor_div

HOUR = 3_600
DAY = 86_400
BUCKET_WIDTH = 5
# Maximum offset from the epoch that safely fits in a Spark timestamp (64-bit microseconds).
MAX_EPOCH_SECONDS = 2**63 // 10**6 - DAY
# A row is late if it arrives more than this long after its event time.
ALLOWED_LAG = timedelta(days=1)


def intent_time(share_time: ColumnOrNumber, post_time: ColumnOrNumber) -> Column:
    """Return the delay in seconds from a share to a post; negative if the post came first."""
    return as_column(post_time) - as_column(share_time)


def shift_timestamp(epoch_seconds: ColumnOrNumber, delay: ColumnOrNumber) -> Column:
    """Add `delay` seconds to an epoch timestamp."""
    return as_column(epoch_seconds) + as_column(delay)


def bucket_seconds(delay: ColumnOrNumber, width: int = BUCKET_WIDTH) -> Column:
    """Truncate a delay toward zero to a multiple of `width`: 7 gives 5 and -7 gives -5."""
    delay = as_column(delay)
    return delay - delay % width


def utc_day(epoch_seconds: ColumnOrNumber) -> Column:
    """Return the UTC date, or null if the timestamp is out of range (e.g. logged in microseconds)."""
    epoch_seconds = as_column(epoch_seconds)
    return date_from_unix_date(
        when(
            epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
            floor_div(epoch_seconds, DAY).cast("int"),
        )
    )


def utc_month(epoch_seconds: ColumnOrNumber) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(epoch_seconds), "month")


def interval_since_epoch(timestamp_col: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to an interval since the epoch. Cast the result to long to get epoch seconds."""
    return expr(f"{timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def arrival_lag(event_time_col: str, arrival_time_col: str) -> Column:
    """Return the interval from event time to arrival time, or null if the event time overflows an interval."""
    return try_subtract(
        interval_since_epoch(arrival_time_col),
        expr(f"try_multiply(INTERVAL 1 SECOND, {event_time_col})"),
    )
