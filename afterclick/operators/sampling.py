"""Distributed random sampling of rows and values.

Values are sampled by frequency using inverse transform sampling: each value maps to an interval (lo, hi] whose
length is its count, and a uniform draw selects the interval containing it. Rows are sampled by row index.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    octet_length,
    sequence,
    when,
)

from afterclick.functions.draws import random_index, random_key
from afterclick.functions.numbers import ColumnOrNumber, as_column, floor_div
from afterclick.operators.ordering import (
    IndexedTable,
    add_row_index,
    add_running_totals,
)
from afterclick.operators.reshaping import aggregate_grouping_sets

# Spread even a small number of intervals over this many join keys to avoid skew.
MIN_BINS = 4_096
# Broadcast a column's intervals up to this size, estimated as the value bytes plus a fixed overhead per interval.
MOST_BROADCAST_BYTES = 16 * 2**20
BYTES_PER_INTERVAL = 64


def frequency_table(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for several columns in one pass, including nulls.

    Each row has a column name in `identifier`, a value in that column and the value's count in `n`.
    """
    return aggregate_grouping_sets(
        table,
        "identifier",
        {column: [column] for column in columns},
        count("*").alias("n"),
    )


def cumulative_count(
    counts: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add `hi`, the running total of `n` in ascending order with nulls first."""
    return add_running_totals(counts, groups, order, sums={"hi": "n"})


def cdf_intervals(
    counts: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Assign each row an interval (`lo`, `hi`] of length `n`. A group's intervals are disjoint and cover (0, total]."""
    cumulative = cumulative_count(counts, order, groups)
    return cumulative.select(*counts.columns, (col("hi") - col("n")).alias("lo"), "hi")


def choose_bin_width(total_length: int, num_intervals: int) -> int:
    """Choose a `range_join` bin width at which intervals are replicated, and points compared, about twice on average."""
    return max(1, total_length // max(num_intervals, MIN_BINS))


def range_join(
    table: DataFrame, intervals: DataFrame, point: ColumnOrNumber, width: int
) -> DataFrame:
    """Join each row to the interval with `lo < point <= hi`. The intervals must not overlap.

    A plain inequality join would compare every row with every interval. Instead, each interval is replicated to
    every bin of size `width` that it overlaps, and rows are equi-joined on the bin.
    """
    bins = sequence(floor_div("lo", width), floor_div(col("hi") - 1, width))
    binned_intervals = intervals.filter("lo < hi").withColumn("_bin", explode(bins))
    # The explode stops Spark from inlining the point expression into null checks. With several chained range joins,
    # those checks make the generated code exceed the JVM's method size limit.
    points = table.withColumn("_point", explode(array(as_column(point))))
    points = points.withColumn("_bin", floor_div(col("_point") - 1, width))
    return (
        points.join(binned_intervals, "_bin")
        .filter("lo < _point AND _point <= hi")
        .drop("_bin", "_point")
    )


@dataclass(frozen=True)
class Marginals:
    """Empirical marginal distributions of a set of columns, stored as CDF intervals for sampling."""

    intervals: DataFrame
    rows: int
    distinct_values: Mapping[str, int]
    small_columns: frozenset[str]

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> "Marginals":
        intervals = cdf_intervals(
            frequency_table(table, columns), columns, groups=["identifier"]
        )
        interval_bytes = BYTES_PER_INTERVAL + octet_length(
            concat_ws("", *(col(name).cast("string") for name in columns))
        )
        aggregates = (
            count("*").alias("values"),
            F.sum("n").alias("rows"),
            F.sum(interval_bytes).alias("bytes"),
        )
        column_stats = intervals.groupBy("identifier").agg(*aggregates).collect()
        distinct_values = dict.fromkeys(columns, 0) | {
            row.identifier: row.values for row in column_stats
        }
        small_columns = frozenset(
            row.identifier for row in column_stats if row.bytes <= MOST_BROADCAST_BYTES
        )
        return cls(
            intervals,
            max((row.rows for row in column_stats), default=0),
            distinct_values,
            small_columns,
        )

    def with_codes(self, column: str) -> "Marginals":
        """Return a copy with each value of `column` encoded as a unique integer. Draws and nulls are preserved."""
        return replace(
            self,
            intervals=self.intervals.withColumn(
                column, when(isnotnull(column), col("hi"))
            ),
        )

    def look_up(
        self, table: DataFrame, column: str, point: ColumnOrNumber, name: str
    ) -> DataFrame:
        """Add the value of `column` whose interval contains `point` as `name`, along with its `lo` and `hi`."""
        lookup = self.intervals.filter(col("identifier") == column).select(
            col(column).alias(name), "lo", "hi"
        )
        lookup = broadcast(lookup) if column in self.small_columns else lookup
        return range_join(
            table,
            lookup,
            point,
            choose_bin_width(self.rows, self.distinct_values[column]),
        )

    def draw(
        self,
        table: DataFrame,
        columns: Mapping[str, str],
        row_id: str,
        seed: ColumnOrNumber,
    ) -> DataFrame:
        """Sample each of `columns` independently by frequency. `columns` maps output names to source columns."""
        # High-cardinality columns may need a shuffle, so join them first, while the rows are still narrow.
        for name, column in sorted(
            columns.items(), key=lambda item: -self.distinct_values[item[1]]
        ):
            table = self.look_up(
                table, column, random_index(row_id, self.rows, seed, name), name
            ).drop("lo", "hi")
        return table


def resample_column(table: DataFrame, column: str, row_id: str, seed: int) -> DataFrame:
    """Resample a column from its own values, with replacement."""
    resampled = Marginals.of(table, [column]).draw(
        table.drop(column), {column: column}, row_id, seed
    )
    return resampled.select(table.columns)


def resample_by_draws(
    table: DataFrame, column: str, draw_col: str, name: str
) -> DataFrame:
    """Like `resample_column`, but using precomputed draws in `draw_col`, ranging from 1 to the row count.

    The column is replaced by the sampled value as `name`, along with the `lo` and `hi` of its interval.
    """
    return Marginals.of(table, [column]).look_up(
        table.drop(column), column, draw_col, name
    )


def lookup_by_row_index(
    table: DataFrame,
    donors: IndexedTable,
    index: Column,
    columns: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Join `columns` from the donor row at `index`. With `within`, donors are indexed per group."""
    lookup = donors.rows.select(col(donors.index).alias("_index"), *within, *columns)
    return (
        table.withColumn("_index", index)
        .join(lookup, ["_index", *within])
        .drop("_index")
    )


def sample_donors(
    table: DataFrame,
    donors: IndexedTable,
    groups: Mapping[str, Sequence[Column | str]],
    row_id: str,
    seed: int,
) -> DataFrame:
    """Fill each named group of columns from one donor row, sampled uniformly with replacement.

    Columns within a group keep their joint distribution; different groups are independent.
    """
    for group, columns in groups.items():
        table = lookup_by_row_index(
            table, donors, random_index(row_id, donors.size, seed, group), columns
        )
    return table


def shuffle_rows(
    table: DataFrame, row_id: str, seed: int, name: str = "slot"
) -> IndexedTable:
    """Index the rows in a uniformly random order. `row_id` must be unique."""
    return add_row_index(table, [random_key(row_id, seed, "shuffle"), row_id], name)


def random_split(shuffled: IndexedTable, num_true: int, num_false: int) -> DataFrame:
    """Take disjoint subsets of exact sizes from the head and tail of a shuffled table, labelled by `true_match`."""
    if min(num_true, num_false) < 0 or num_true + num_false > shuffled.size:
        raise ValueError(
            f"cannot take {num_true} and {num_false} different rows from {shuffled.size}"
        )
    row_index = col(shuffled.index)
    selected = shuffled.rows.filter(
        (row_index <= num_true) | (row_index > shuffled.size - num_false)
    )
    return selected.withColumn("true_match", row_index <= num_true)
