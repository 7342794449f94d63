"""Unsupervised estimation of the delay distribution of true matches.

A post cannot precede its share, so pairs in the control band of negative delays are coincidental. Their average
count per bucket is the noise floor, and a plausible bucket's count above that floor estimates its true matches.

A histogram has at most 242 rows per group, so window partition sizes do not grow with the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nullif, when

from afterclick.functions.numbers import ColumnOrNumber, as_column, trunc_div
from afterclick.functions.times import BUCKET_WIDTH, bucket_seconds
from afterclick.models import CONTROL_BAND, OBSERVED_BAND, PLAUSIBLE_BAND, Band

NUM_CONTROL_BUCKETS = math.ceil(CONTROL_BAND.width / BUCKET_WIDTH)
# The entire control band is aggregated into this single bucket.
CONTROL_BUCKET = CONTROL_BAND.lo


def filter_intent_window(pairs: DataFrame, band: Band = PLAUSIBLE_BAND) -> DataFrame:
    return pairs.filter(band.holds())


def intent_histogram(
    pairs: DataFrame, by: Sequence[str] = (), weight: ColumnOrNumber = 1
) -> DataFrame:
    """Return the count `n` of each non-empty plausible `bucket`, and of the control band under `CONTROL_BUCKET`."""
    bucket = when(PLAUSIBLE_BAND.holds(), bucket_seconds("t_intent_time")).when(
        CONTROL_BAND.holds(), CONTROL_BUCKET
    )
    bucketed = (
        filter_intent_window(pairs, OBSERVED_BAND)
        .withColumn("bucket", bucket)
        .filter("bucket IS NOT NULL")
    )
    return bucketed.groupBy(*by, "bucket").agg(F.sum(as_column(weight)).alias("n"))


def noise_floor(control_pairs: ColumnOrNumber) -> Column:
    """Return the average number of coincidental pairs per bucket, rounded down."""
    return trunc_div(control_pairs, NUM_CONTROL_BUCKETS)


def denoise_histogram(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the plausible buckets with their group's `noise_floor` and the count above it as `reduced`.

    Each bucket covers the interval (`lo`, `hi`] of the cumulative sum of `reduced`, whose total is `matches`.
    """
    group_window = Window.partitionBy(*by)
    is_control = col("bucket") == CONTROL_BUCKET
    control_pairs = F.sum(when(is_control, col("n")).otherwise(0)).over(group_window)
    running_total = F.sum("reduced").over(group_window.orderBy("bucket"))
    return (
        histogram.withColumn("noise_floor", noise_floor(control_pairs))
        .filter(~is_control)
        .withColumn("reduced", greatest(col("n") - col("noise_floor"), lit(0)))
        .withColumns(
            {
                "lo": running_total - col("reduced"),
                "hi": running_total,
                "matches": F.sum("reduced").over(group_window),
            }
        )
    )


def false_delay_range(false_posts: ColumnOrNumber, floor: ColumnOrNumber) -> Column:
    """Return the span in seconds over which false posts must be spread to match the measured noise density.

    The span is undefined when the noise floor is zero, so it falls back to the plausible band's upper bound.
    """
    span = trunc_div(
        as_column(false_posts).cast("long") * BUCKET_WIDTH,
        nullif(as_column(floor), lit(0)),
    )
    return coalesce(span, lit(PLAUSIBLE_BAND.hi))


class NoSignalError(ValueError):
    """Raised when no delay bucket exceeds the noise floor, so delays for true posts cannot be sampled."""


@dataclass(frozen=True)
class DelayProfile:
    """A measured noise floor and the estimated number of matches in each bucket that exceeds it."""

    noise_floor: int
    matches: Mapping[int, int]

    @classmethod
    def measure(cls, pairs: DataFrame, weight: ColumnOrNumber = 1) -> "DelayProfile":
        counts = dict(intent_histogram(pairs, weight=weight).collect())
        floor = counts.pop(CONTROL_BUCKET, 0) // NUM_CONTROL_BUCKETS
        return cls(
            floor,
            {bucket: n - floor for bucket, n in sorted(counts.items()) if n > floor},
        )

    def require_signal(self) -> "DelayProfile":
        if not self.matches:
            raise NoSignalError(
                f"no delay bucket from {PLAUSIBLE_BAND.lo} to {PLAUSIBLE_BAND.hi} seconds exceeds the noise floor of "
                f"{self.noise_floor} pairs, so delays for true posts cannot be drawn; supply more pairs"
            )
        return self
