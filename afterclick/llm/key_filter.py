"""A Bloom filter over join keys, stored as a DataFrame of bounded size and built with built-in Spark expressions.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a key are in one row, so a membership
test is an equi-join on the block index.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Each block is one 4 KB Spark bitmap, so a filter takes at most 32 MB.
BITS_PER_BLOCK = 32_768
MOST_BLOCKS = 8_192
PROBES = 3
# Keeps the false-positive rate under 2%, up to the largest filter's capacity of 26 million keys.
BITS_PER_KEY = 10
# At this many keys the largest filter has a 30% false-positive rate, and it quickly becomes ineffective beyond that.
MOST_KEYS = 100_000_000


def build_bloom_filter(
    keys: DataFrame, n_keys: int, on: Sequence[str] = ("key",)
) -> tuple[DataFrame, list[Column]]:
    """Return the filter's blocks and join conditions that match every key in `keys`, with few false positives."""
    n_blocks = min(
        math.ceil(max(n_keys, 1) * BITS_PER_KEY / BITS_PER_BLOCK), MOST_BLOCKS
    )
    block_index = pmod(xxhash64(*on), lit(n_blocks))
    bit_positions = [
        pmod(xxhash64(lit(probe), *on), lit(BITS_PER_BLOCK)) for probe in range(PROBES)
    ]
    set_bits = keys.select(
        block_index.alias("filter_block"), explode(array(*bit_positions)).alias("bit")
    )
    blocks = set_bits.groupBy("filter_block").agg(
        bitmap_construct_agg("bit").alias("filter_bits")
    )
    return blocks, [
        block_index == col("filter_block"),
        *map(_is_bit_set, bit_positions),
    ]


def _is_bit_set(bit: Column) -> Column:
    byte = substring("filter_bits", shiftright(bit, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
