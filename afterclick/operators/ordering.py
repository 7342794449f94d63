"""Distributed row numbers and running totals that avoid moving a whole table or skewed group to a single task.

Rows are range-partitioned and each partition is scanned independently. One summary row per partition then gives the
offset for the next. Range boundaries come from sampling, so the partitions are checkpointed before use: a
recomputed partition could otherwise contain different rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from afterclick.functions.numbers import as_column
from afterclick.session import get_shuffle_partitions
from afterclick.sources.tables import create_local_table
from afterclick.sources.workspace import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the row position within a partition.
POSITION_BITS = 33


class IndexedTable(NamedTuple):
    """A DataFrame with a unique, consecutive row index from 1 to `size` in the column named by `index`."""

    rows: DataFrame
    index: str
    size: int


def sort_records(df: DataFrame, *order: str) -> DataFrame:
    """Sort globally in ascending order, nulls first. For final output only: no operator needs sorted input."""
    return df.orderBy(*order)


def add_row_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str = "row_index"
) -> IndexedTable:
    """Add a consecutive 1-based row index in ascending order, nulls first. `order` must be unique per row."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = checkpoint(
        partitioned.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", POSITION_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})")[partition_id]
    indexed = with_ids.withColumn(
        index_col, offset + col("_place") % 2**POSITION_BITS
    ).drop("_place")
    return IndexedTable(indexed, index_col, sum(sizes.values()))


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column | str],
    fills: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates per group, including the current row. `order` must be unique within each group.

    `sums` defines cumulative sums, whose inputs must not be null. `fills` defines columns forward-filled with the
    last non-null value. Equivalent to a window partitioned by `group_cols`, but spreads a large group over many tasks.
    """
    fills = fills or {}
    # Groups only need to be contiguous, so range-partition on a hash, which sorts faster than the string keys.
    sort_key = ["_group", *group_cols, *order]
    partitioned = (
        df.withColumn("_group", xxhash64(lit(0), *group_cols))
        .repartitionByRange(*sort_key)
        .withColumn("_range", spark_partition_id())
        # Otherwise the window would hash-partition the ranges and put several from a large group in one task.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
    )
    window = Window.partitionBy("_group", "_range", *group_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_totals = checkpoint(
        partitioned.withColumns(
            {
                name: F.sum(as_column(value)).over(running_window)
                for name, value in sums.items()
            }
            | {
                name: last(as_column(value), ignorenulls=True).over(running_window)
                for name, value in fills.items()
            }
            | {"_ends_group": lead(lit(False), default=True).over(window)}
        )
    )

    fields = ["_range", *group_cols, *sums, *fills]
    last_row = max_by(struct(*fields), struct(*sort_key)).alias("last_row")
    last_rows = (
        local_totals.filter("_ends_group")
        .groupBy("_range")
        .agg(last_row)
        .select("last_row.*")
    )
    rows = _compute_partition_offsets(
        sorted(last_rows.collect(), key=lambda r: r["_range"]), group_cols, sums, fills
    )
    offsets = create_local_table(df.sparkSession, rows, last_rows.schema).select(
        struct(*fields).alias("_carried")
    )

    offset = col("_carried")
    join_condition = [
        local_totals[key].eqNullSafe(offset[key]) for key in ("_range", *group_cols)
    ]
    return (
        local_totals.join(broadcast(offsets), join_condition, "left")
        .withColumns(
            {name: col(name) + coalesce(offset[name], lit(0)) for name in sums}
        )
        .withColumns({name: coalesce(name, offset[name]) for name in fills})
        .drop("_group", "_range", "_ends_group", "_carried")
    )


def _compute_partition_offsets(
    last_rows: Sequence[Row], group_cols: Sequence[str], sums: Mapping, fills: Mapping
) -> list[tuple]:
    """Return the running aggregates that the last group of each partition carries into the next partition."""
    offsets, prev_group, totals = [], None, {}
    for row, next_row in pairwise(last_rows):
        group = [row[key] for key in group_cols]
        prev_totals = totals if group == prev_group else {}
        totals = {name: row[name] + prev_totals.get(name, 0) for name in sums}
        totals |= {
            name: prev_totals.get(name) if row[name] is None else row[name]
            for name in fills
        }
        prev_group = group
        offsets.append((next_row["_range"], *prev_group, *totals.values()))
    return offsets
