"""Corpus-wide aggregation of per-word hashes, without shuffling one row per word.

The corpus is materialized once as blocks of about a million encoded words. To get the total for each of its hashes,
a block pre-aggregates them locally and sends one packed row to each shard of the hash range. Each shard reduces its
requests and returns only the totals, in request order. A block sends each hash once, so frequent hashes cause no skew.

Every step reads and writes tables in shared storage, so a retried task sees the same blocks in the same order.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit

from afterclick.llm.arrays import (
    HashGroups,
    run_start_mask,
    decode_varints,
    encode_varints,
    pack_binary,
    split_batches_by_bytes,
    unpack_binary,
)
from afterclick.llm.corpus import stored
from afterclick.llm.word_codes import EncodedWords, decompress_words, split_words
from afterclick.operators.reshaping import union_by_name
from afterclick.session import get_shuffle_partitions

BYTES_PER_BLOCK = 6 * 2**20
WORDS_PER_SHARD = 1_000_000
# Maximum tasks per configured shuffle partition. Above this, each task processes several blocks or shards in sequence.
MOST_TASKS_PER_PARTITION = 4

BLOCK_SCHEMA = "slice int, doc_ids array<long>, flags array<boolean>, words array<binary>, n_words long, flagged_words long"
REQUEST_SCHEMA = "shard int, block int, lanes int, hashes binary, numbers binary"
TOTALS_SCHEMA = "shard int, block int, numbers binary, nonzero_hashes long"


class Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    flags: np.ndarray
    words: EncodedWords


class BlockedCorpus:
    """A corpus stored as blocks of each document's `doc_id`, words and a caller-defined flag (null means false)."""

    def __init__(self, docs: DataFrame, flag: Column | bool = False):
        flag = coalesce(lit(flag), lit(False)).alias("flag")
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"), col("text").alias("text"), flag
        )
        blocks = texts.mapInArrow(
            partial(_encode_blocks, most_bytes=BYTES_PER_BLOCK), BLOCK_SCHEMA
        )
        blocks = stored(blocks.selectExpr("*", "spark_partition_id() AS task"))
        agg_exprs = (
            "sum(n_words)",
            "sum(flagged_words)",
            "sum(size(array_remove(flags, false)))",
            "count(*)",
            "max(task)",
        )
        stats = (value or 0 for value in blocks.selectExpr(*agg_exprs).first())
        (
            n_words,
            self.flagged_words,
            self.flagged_documents,
            self.n_blocks,
            max_partition_id,
        ) = stats
        self.blocks = blocks.withColumn(
            "block", col("slice") * (max_partition_id + 1) + col("task")
        )
        self.shards = max(
            n_words // WORDS_PER_SHARD, get_shuffle_partitions(docs.sparkSession)
        )

    def map(
        self, map_fn: Callable[..., pa.Table], schema: str, *totals: DataFrame
    ) -> DataFrame:
        """Apply `map_fn` to each block, also passing the totals of its sorted distinct hashes from each of `totals`."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from map_fn(_decode_block(batch, row)).to_batches()

        def map_block_with_totals(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            encoded_totals = (
                responses["numbers"].filter(pc.equal(responses["table"], table_id))
                for table_id in table_ids
            )
            return map_fn(
                _decode_block(blocks, 0),
                *(
                    decode_varints(unpack_binary(encoded)[0])
                    for encoded in encoded_totals
                ),
            )

        if not totals:
            return self.blocks.mapInArrow(map_blocks, schema)
        table_ids = range(len(totals))
        responses = union_by_name(
            *(
                totals[i].select("block", "shard", "numbers", lit(i).alias("table"))
                for i in table_ids
            )
        )
        blocks, responses = (
            _distribute_round_robin("block", df, self.n_blocks)
            for df in (self.blocks, responses)
        )
        return blocks.cogroup(responses).applyInArrow(map_block_with_totals, schema)

    def reduce(
        self,
        combine_fn: Callable[..., tuple[HashGroups, np.ndarray]],
        reducer: np.ufunc,
        *totals: DataFrame,
    ) -> DataFrame:
        """Aggregate one value per hash across all blocks.

        `combine_fn` is called like `map_fn` in `map` and returns a block's hash groups and one value per group.
        The result is a totals table to pass to `map`. Its `nonzero_hashes` column sums to the number of distinct
        hashes with a nonzero total.
        """
        num_shards = self.shards

        def build_requests(block: Block, *block_totals: np.ndarray) -> pa.Table:
            groups, numbers = combine_fn(block, *block_totals)
            return _build_shard_requests(
                block.number, groups.distinct, numbers, num_shards
            )

        requests = _distribute_round_robin(
            "shard", self.map(build_requests, REQUEST_SCHEMA, *totals), num_shards
        )
        return stored(
            requests.applyInArrow(
                lambda shard_requests: _reduce_shard_requests(shard_requests, reducer),
                TOTALS_SCHEMA,
            )
        )


def _distribute_round_robin(
    id_col: str, rows: DataFrame, num_groups: int
) -> GroupedData:
    """Assign similarly sized groups to tasks round-robin by `id_col`. Hash partitioning would skew the tasks."""
    shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
    num_tasks = min(
        max(num_groups, shuffle_partitions),
        MOST_TASKS_PER_PARTITION * shuffle_partitions,
    )
    return rows.repartitionById(num_tasks, id_col).groupBy(id_col)


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    for slice_index, batch in enumerate(split_batches_by_bytes(batches, most_bytes)):
        words = split_words(batch["text"])
        columns = {
            "slice": pa.array([slice_index], pa.int32()),
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "flags": pa.ListArray.from_arrays([0, len(batch)], batch["flag"]),
            "words": [words.compress()],
            "n_words": [words.lengths.sum()],
            "flagged_words": [
                words.lengths[batch["flag"].to_numpy(zero_copy_only=False)].sum()
            ],
        }
        yield pa.record_batch(columns)


def _decode_block(blocks: pa.Table | pa.RecordBatch, row: int) -> Block:
    flags = blocks["flags"][row].values.to_numpy(zero_copy_only=False)
    words = decompress_words(blocks["words"][row].as_py())
    return Block(
        blocks["block"][row].as_py(), blocks["doc_ids"][row].values, flags, words
    )


def _build_shard_requests(
    block: int, hashes: np.ndarray, numbers: np.ndarray, num_shards: int
) -> pa.Table:
    shard_ids = ((hashes[:, 0] >> 32) * num_shards >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    shard_offsets = np.append(starts, len(shard_ids))
    num_lanes = hashes.shape[1]
    data, varint_offsets = encode_varints(numbers)
    columns = {
        "shard": shard_ids[starts],
        "block": np.full(len(starts), block, np.int32),
        "lanes": np.full(len(starts), num_lanes, np.int32),
        "hashes": pack_binary(hashes.ravel(), shard_offsets * num_lanes * 8),
        "numbers": pack_binary(data, varint_offsets[shard_offsets]),
    }
    return pa.table(columns)


def _reduce_shard_requests(requests: pa.Table, reducer: np.ufunc) -> pa.Table:
    num_lanes = requests["lanes"][0].as_py()
    hashes, hash_offsets = unpack_binary(requests["hashes"])
    groups = HashGroups(hashes.view(np.uint64).reshape(-1, num_lanes))
    totals = groups.reduce(
        reducer, decode_varints(unpack_binary(requests["numbers"])[0])
    )
    data, varint_offsets = encode_varints(groups.spread(totals))
    nonzero_counts = np.zeros(len(requests), np.int64)
    nonzero_counts[0] = np.count_nonzero(totals)
    columns = {
        "numbers": pack_binary(data, varint_offsets[hash_offsets // (num_lanes * 8)]),
        "nonzero_hashes": nonzero_counts,
    }
    return pa.table({"shard": requests["shard"], "block": requests["block"], **columns})
