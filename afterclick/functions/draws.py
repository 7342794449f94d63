"""Deterministic pseudorandom values.

Each value is a hash of a seed, a tag identifying its purpose and the row id. Unlike `rand()`, it does not
depend on partitioning, so task retries and reruns on another cluster produce the same values.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pmod, shiftrightunsigned, xxhash64

from afterclick.functions.numbers import ColumnOrNumber, as_column

DEFAULT_SEED = 42
MAX_RANDOM_RANGE = 2**53


def random_key(row_id: ColumnOrNumber, seed: ColumnOrNumber, tag: str) -> Column:
    """Return a pseudorandom 64-bit key. Sorting by it puts the rows in random order."""
    return xxhash64(as_column(seed).cast("long"), lit(tag), as_column(row_id))


def random_index(
    row_id: ColumnOrNumber, n: ColumnOrNumber, seed: ColumnOrNumber, tag: str
) -> Column:
    """Return a uniform random integer in [1, `n`], or null if `n` is 0. Supports `n` up to `MAX_RANDOM_RANGE`."""
    return pmod(random_key(row_id, seed, tag), nullif(as_column(n), lit(0))) + 1


def random_decimal_index(
    row_id: ColumnOrNumber, n: int, seed: ColumnOrNumber, tag: str
) -> Column:
    """Like `random_index`, but return a decimal built from 120 bits of two hashes. Supports `n` up to 10^30."""
    high, low = (
        shiftrightunsigned(random_key(row_id, seed, f"{tag} {half}"), 4).cast(
            "decimal(19,0)"
        )
        for half in ("high", "low")
    )
    return (high * lit(Decimal(2**60)) + low) % lit(Decimal(n) if n else None) + 1


def random_bernoulli(
    row_id: ColumnOrNumber, probability: ColumnOrNumber, seed: ColumnOrNumber, tag: str
) -> Column:
    """Return true with the given probability."""
    return random_index(
        row_id, MAX_RANDOM_RANGE, seed, tag
    ) / MAX_RANDOM_RANGE <= as_column(probability)
