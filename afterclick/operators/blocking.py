"""Blocking: generate the candidate share-post pairs to compare.

An article with s shares and p posts has s * p pairs, nearly all of them days apart. Three techniques limit the
data skew from popular articles without dropping any candidate pair:

* Records are joined on cells (an article and a time bucket), so pairs far apart in time are never generated.
* Skewed cells, where shares times posts is too large for one task, are salted (see `salting`).
* When only counts are needed, the records of articles with a skewed cell are deduplicated before the join, and
  each pair is weighted by the product of the duplicate counts.

Each function that pairs records first runs a small Spark job to detect skewed cells.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from afterclick.concurrency import run_concurrently
from afterclick.functions.numbers import floor_div
from afterclick.functions.times import DAY, intent_time
from afterclick.models import Band
from afterclick.operators.records import LinkageDataset
from afterclick.operators.reshaping import count_by_all_columns
from afterclick.operators.salting import LANES, find_skewed_cells, add_salt_keys
from afterclick.session import get_shuffle_partitions
from afterclick.sources.workspace import checkpoint

ARTICLE_KEYS = ("page_url",)

PRUNING_PERIOD = 30 * DAY
MAX_PRUNING_PERIODS = 64


@dataclass(frozen=True)
class Blocking:
    """A blocking rule that selects pairs with equal, non-null `keys` and a delay within `band`.

    `also_delay` is a SQL expression over the posts that allows one additional delay per post, of any size. If `band`
    is None, every pair in a block is generated, including those with unknown delays.
    """

    band: Band | None
    keys: Sequence[str] = ARTICLE_KEYS
    also_delay: str | None = None
    # With cells four bands wide, only one post in four overlaps a second cell and is shuffled twice.
    bands_per_cell: int = 4

    def share_slot(self) -> Column:
        """Return the time bucket of a share."""
        return self._slot("share_time") if self.band else lit(0)

    def post_slots(self) -> Column:
        """Explode a post into one row per time bucket that could contain a matching share."""
        if self.band is None:
            return lit(0)
        delays = [
            self.band.hi,
            self.band.lo,
            f"nvl({self.also_delay or 'NULL'}, {self.band.lo})",
        ]
        return explode(
            array_distinct(
                array(*(self._slot(f"post_time - ({delay})") for delay in delays))
            )
        )

    def in_cells(self, shares: DataFrame, posts: DataFrame) -> LinkageDataset:
        """Drop records with null join keys, and add the time bucket `_slot` and the hashes `_block` and `_cell`."""

        def assign_cells(df: DataFrame, time_col: str, slot: Column) -> DataFrame:
            not_null_filter = " AND ".join(
                f"{column} IS NOT NULL"
                for column in [*self.keys, *([time_col] if self.band else [])]
            )
            bucketed = df.filter(not_null_filter).select(
                "*", xxhash64(*self.keys).alias("_block"), slot.alias("_slot")
            )
            return bucketed.selectExpr("*", "xxhash64(_block, _slot) AS _cell")

        return LinkageDataset(
            assign_cells(shares, "share_time", self.share_slot()),
            assign_cells(posts, "post_time", self.post_slots()),
        )

    def join(
        self, shares: DataFrame, posts: DataFrame, lanes: Sequence[str] = ()
    ) -> DataFrame:
        pairs = shares.join(posts, self._join_keys(shares, lanes)).drop(
            "_cell", "_slot", *lanes, "_block"
        )
        pairs = pairs.withColumn(
            "t_intent_time", intent_time("share_time", "post_time")
        )
        if self.band is None:
            return pairs
        return pairs.filter(
            self.band.holds() | expr(f"t_intent_time = {self.also_delay or 'NULL'}")
        )

    def join_in_lanes(
        self, shares: DataFrame, posts: DataFrame, skewed_cells: DataFrame | None
    ) -> DataFrame:
        salt_cols = ()
        if skewed_cells is not None:
            (shares, posts), salt_cols = (
                add_salt_keys(shares, posts, skewed_cells),
                LANES,
            )
        # Salted partitions are small but compute-heavy, so Spark must not coalesce them or join without a shuffle.
        num_partitions = get_shuffle_partitions(shares.sparkSession)
        repartitioned = (
            side.repartition(num_partitions, *self._join_keys(shares, salt_cols))
            for side in (shares, posts)
        )
        return self.join(*repartitioned, salt_cols)

    def _join_keys(self, shares: DataFrame, lanes: Sequence[str]) -> list[str]:
        # Put the hash first because it sorts much faster than URLs with a common prefix. Bigint keys do not need it.
        if all(dict(shares.dtypes)[key] == "bigint" for key in self.keys):
            return [*self.keys, "_slot", *lanes]
        return ["_cell", "_slot", *lanes, *self.keys]

    def _slot(self, time_expr: str) -> Column:
        return expr(f"({time_expr}) div {self.bands_per_cell * self.band.width}")


def block_pairs(
    shares: DataFrame,
    posts: DataFrame,
    band: Band | None,
    keys: Sequence[str] = ARTICLE_KEYS,
    also_delay: str | None = None,
) -> DataFrame:
    """Return one row per candidate pair (see `Blocking`), with both records' columns and the delay `t_intent_time`."""
    blocking = Blocking(band, keys, also_delay)
    bucketed = blocking.in_cells(shares, posts)
    skewed_cells = find_skewed_cells(*bucketed)
    return (
        blocking.join(*bucketed)
        if skewed_cells is None
        else blocking.join_in_lanes(*bucketed, skewed_cells)
    )


def pair_unskewed_articles(
    shares: DataFrame, posts: DataFrame, blocking: Blocking
) -> tuple[DataFrame, LinkageDataset | None]:
    """Return the pairs of unskewed articles, each with `pairs` set to 1, and the records of skewed articles, if any.

    Unskewed articles rarely have duplicate records, so deduplicating them would add a shuffle for no benefit.
    """
    bucketed, skewed_records = blocking.in_cells(shares, posts), None
    skewed_cells = find_skewed_cells(*bucketed)
    if skewed_cells is not None:
        join_condition = xxhash64(*blocking.keys) == col("_block")
        skewed_records = LinkageDataset(
            *(
                checkpoint(side.join(skewed_cells, join_condition, "left_semi"))
                for side in (shares, posts)
            )
        )
        bucketed = LinkageDataset(
            *(side.join(skewed_cells, "_block", "left_anti") for side in bucketed)
        )
    return blocking.join(*bucketed).withColumn("pairs", expr("1L")), skewed_records


def pair_deduplicated_records(
    shares: DataFrame, posts: DataFrame, blocking: Blocking
) -> DataFrame:
    """Deduplicate both sides and pair them. The `pairs` column is the product of the two rows' occurrence counts."""
    deduplicated = run_concurrently(
        shares.sparkSession,
        lambda: checkpoint(count_by_all_columns(shares, "_shares")),
        lambda: checkpoint(count_by_all_columns(posts, "_posts")),
    )
    # Comparisons cost more than the shuffle here, so use narrow cells to reduce them.
    blocking = replace(blocking, bands_per_cell=1)
    bucketed = blocking.in_cells(*deduplicated)
    pairs = blocking.join_in_lanes(*bucketed, find_skewed_cells(*bucketed))
    return pairs.withColumn("pairs", expr("_shares * _posts")).drop("_shares", "_posts")


def time_range_filter(
    time_col: str, other_df: DataFrame, other_time_col: str, band: Band | None
) -> Column:
    """Build a filter on `time_col` that keeps at least every record that could pair with `other_df` within `band`.

    It uses one range per period present in `other_df`, so a few very late rows do not force a full history scan.
    """
    if band is None:
        return lit(True)
    periods = other_df.filter(isnotnull(other_time_col)).groupBy(
        floor_div(other_time_col, PRUNING_PERIOD)
    )
    time_ranges = periods.agg(F.min(other_time_col), F.max(other_time_col)).take(
        MAX_PRUNING_PERIODS + 1
    )
    if len(time_ranges) > MAX_PRUNING_PERIODS:
        return lit(True)
    margin = max(abs(band.lo), abs(band.hi))
    return reduce(
        operator.or_,
        (col(time_col).between(lo - margin, hi + margin) for _, lo, hi in time_ranges),
        lit(False),
    )
