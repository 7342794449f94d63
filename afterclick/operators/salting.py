"""Key salting for skewed many-to-many joins.

The cost of a cell (the rows with the same join key) is the product of its row counts on both sides. Spark's
adaptive skew handling cannot detect this because it measures bytes. Each side of a skewed cell is therefore split
into salt buckets (lanes), and the other side is replicated to every bucket. Each combination of buckets holds a
bounded number of pairs, and each pair of records is joined exactly once.

Both sides must have `_cell`, a hash of their join keys, and `_block`, a hash of the block containing the cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from afterclick.operators.reshaping import union_by_name
from afterclick.sources.workspace import broadcast_if_small

ROWS_PER_LANE = 2_048
SAMPLED_ROWS_PER_LANE = 16
MOST_LANES = 16_384
# Broadcast up to this many skewed cells (24 bytes each); above that, fall back to a shuffle join.
MOST_BROADCAST_CELLS = 200_000

LANES = ("_share_lane", "_post_lane")


def find_skewed_cells(shares: DataFrame, posts: DataFrame) -> DataFrame | None:
    """Return each `_cell` with too many pairs for one task, with its `_block` and salt bucket count per side.

    Returns None if no cell is skewed. Triggers a small job on a sample of both sides. Sampling is safe because the
    estimate only affects how the work is partitioned, never the join result.
    """

    def sample_cells(df: DataFrame, salt_col: str) -> DataFrame:
        cells = df.select("_cell", "_block", lit(True).alias(salt_col))
        return cells.sample(SAMPLED_ROWS_PER_LANE / ROWS_PER_LANE, seed=0)

    def estimate_bucket_count(salt_col: str) -> Column:
        required_buckets = f"ceil(count({salt_col}) / {SAMPLED_ROWS_PER_LANE})"
        return expr(
            f"int(least(greatest({required_buckets}, 1), {MOST_LANES})) AS {salt_col}s"
        )

    cells = (
        union_by_name(*map(sample_cells, (shares, posts), LANES))
        .groupBy("_cell", "_block")
        .agg(*map(estimate_bucket_count, LANES))
    )
    return broadcast_if_small(
        cells.filter("_share_lanes * _post_lanes > 2"), MOST_BROADCAST_CELLS
    )


def add_salt_keys(
    shares: DataFrame, posts: DataFrame, skewed_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the salt keys `LANES`, hashing each record to one bucket of its side and replicating it to all of the other's."""

    def add_salt(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        salt_exprs = {
            own_salt: pmod(F.hash(*df.columns), expr(f"nvl({own_salt}s, 1)")),
            other_salt: expr(f"explode(sequence(0, nvl({other_salt}s, 1) - 1))"),
        }
        return (
            df.join(skewed_cells.drop("_block"), "_cell", "left")
            .withColumns(salt_exprs)
            .drop(f"{own_salt}s", f"{other_salt}s")
        )

    return add_salt(shares, *LANES), add_salt(posts, *reversed(LANES))
