"""Connected components from candidate buckets, equivalent to an all-pairs comparison within every bucket.

1. Compare each node with the pivot (first node) of each of its buckets. This links most of a near-duplicate group
   in linear time, and union-find turns the edges into components.
2. If a bucket still spans multiple components, compare the nodes outside its largest component with all the others.
3. If there are many such nodes, e.g. when thousands of different pages share a template, first re-bucket them by
   their rarest shingles. This prefix filter (Xiao, Wang, Lin and Yu, 2008) has no false negatives.

Comparisons use the full shingle sets and run in tiles of bounded size. Tasks emit only edges that merge two
components. Bucket sizes are not capped and candidate pairs are never materialized.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    struct,
    xxhash64,
)

from afterclick.llm.arrays import (
    HashGroups,
    segment_offsets,
    segment_ids,
    segment_positions,
    split_batches_by_bytes,
)
from afterclick.llm.blocks import Block, BlockedCorpus
from afterclick.llm.corpus import join_skewed_groups, materialize_lookup_table, stored
from afterclick.llm.superminhash import BYTES_PER_BATCH, shingle_sets
from afterclick.llm.word_codes import split_words
from afterclick.operators.graphs import connected_components

# A tile is two chunks of about this weight. Node weight is shingle count plus a fixed overhead, capped at one chunk.
WEIGHT_PER_CHUNK = 25_000
NODE_WEIGHT = 100
# Buckets that would replicate their nodes to more tiles than this go through the prefix filter.
MOST_DIRECT_COPIES = 8
LINKS_PER_BATCH = 10_000


def find_components(
    members: DataFrame, texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge.

    `members` has one row per `bucket` and `node`, with the bucket's `pivot` and the node's `n_shingles`.
    `texts` holds each node's `text`.
    """
    find_edges = partial(_link_tiles, width=width, similarity=similarity)

    def merge_components(
        families: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        tiles = _deal_into_tiles(families).join(texts, "node").repartition("tile")
        sorted_tiles = tiles.sortWithinPartitions("tile", "settled", "node")
        edges = stored(sorted_tiles.mapInArrow(find_edges, "node long, neighbour long"))
        if existing is None:
            return stored(connected_components(edges))
        return (
            existing
            if edges.isEmpty()
            else stored(connected_components(edges.union(existing)))
        )

    components = merge_components(_build_pivot_groups(members))
    unresolved = _find_multi_component_buckets(members, components)
    is_oversized = col("open_chunks") > MOST_DIRECT_COPIES
    components = merge_components(unresolved.filter(~is_oversized), components)
    if unresolved.filter(is_oversized).isEmpty():
        return components

    remaining_texts = texts.join(
        materialize_lookup_table(
            unresolved.filter(is_oversized).select("node").distinct()
        ),
        "node",
    )
    members = stored(_build_prefix_filter_buckets(remaining_texts, width, similarity))
    components = merge_components(_build_pivot_groups(members), components)
    return merge_components(
        _find_multi_component_buckets(members, components), components
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group (`family`) per pivot, containing the nodes of all its buckets."""
    select_exprs = (
        "pivot AS family",
        "node",
        "n_shingles",
        "node AS component",
        "node != pivot AS settled",
    )
    return _with_chunk_counts(members.selectExpr(*select_exprs))


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build one `family` per bucket whose non-pivot nodes span multiple components, deduplicating identical buckets."""
    labelled = members.filter("node != pivot").join(
        materialize_lookup_table(components), "node", "left"
    )
    labelled = stored(
        labelled.selectExpr(
            "bucket", "node", "n_shingles", "nvl(component, node) AS component"
        )
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("nodes")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("parts"),
        F.sum("size").alias("n"),
        bit_xor("nodes").alias("family"),
        F.max(struct("size", "component"))["component"].alias("largest"),
    )
    unresolved = join_skewed_groups(
        labelled, bucket_stats.filter("parts > 1"), "bucket"
    )
    return _with_chunk_counts(
        unresolved.selectExpr(
            "family", "node", "n_shingles", "component", "component = largest settled"
        )
    )


def _with_chunk_counts(families: DataFrame) -> DataFrame:
    """Add the number of chunks that each family's open (not `settled`) and settled nodes are split into.

    A `family` is a group of nodes in which every pair must be compared unless both nodes are `settled`.
    Both counts are almost always 1.
    """
    families = stored(families.distinct())
    weight = f"least(n_shingles + {NODE_WEIGHT}, {WEIGHT_PER_CHUNK})"
    chunk_counts = (
        expr(
            f"ceil(sum({weight}) FILTER (WHERE {condition}) / {WEIGHT_PER_CHUNK}) AS {name}"
        )
        for name, condition in (
            ("open_chunks", "NOT settled"),
            ("settled_chunks", "settled"),
        )
    )
    return join_skewed_groups(
        families,
        families.groupBy("family").agg(*chunk_counts, count("*").alias("n")),
        "family",
    )


def _deal_into_tiles(families: DataFrame) -> DataFrame:
    """Assign nodes to tiles, where each `tile` pairs an open chunk with another chunk of the same family."""
    own_chunk = "if(settled, open_chunks + pmod(xxhash64(node), settled_chunks), pmod(xxhash64(node), open_chunks)) AS own"
    other_chunk = "explode(sequence(0L, open_chunks + if(settled, 0, settled_chunks) - 1)) AS other"
    chunk_pairs = families.selectExpr("*", own_chunk, other_chunk).filter(
        "own != other"
    )
    tile = xxhash64("family", least("own", "other"), greatest("own", "other")).alias(
        "tile"
    )
    return chunk_pairs.select(tile, "node", "component", "settled")


def _build_prefix_filter_buckets(
    texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Bucket each node by its prefix shingles, with every set sorted by ascending shingle frequency.

    Shingles that precede the first shared shingle of two sets are not in their intersection, so for a similar pair
    that shingle must fall within the prefix of both sets.
    """
    corpus = BlockedCorpus(texts.withColumnRenamed("node", "doc_id"))
    frequencies = corpus.reduce(partial(_count_shingles, width), np.add)
    schema = "bucket long, node long, n_shingles long, place long"
    entries = stored(
        corpus.map(
            partial(_select_prefix_shingles, width, similarity), schema, frequencies
        )
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("place", "node")).alias("first"), count("*").alias("n")
    )
    positional_filter = f"(n_shingles - place) * {similarity.denominator} >= (n_shingles + first.place) * {similarity.numerator}"
    members = join_skewed_groups(entries, buckets.filter("n > 1"), "bucket").filter(
        positional_filter
    )
    return members.selectExpr("bucket", "node", "n_shingles", "first.node AS pivot")


def _count_shingles(width: int, block: Block) -> tuple[HashGroups, np.ndarray]:
    groups = HashGroups(np.concatenate(shingle_sets(block.words, width))[:, None])
    return groups, groups.sizes


def _select_prefix_shingles(
    width: int, similarity: Fraction, block: Block, frequencies: np.ndarray
) -> pa.Table:
    sets = shingle_sets(block.words, width)
    sizes = np.array([len(hashes) for hashes in sets])
    shingles = np.concatenate(sets)
    set_ids = segment_ids(sizes)
    positions = segment_positions(sizes)
    frequency = HashGroups(shingles[:, None]).spread(frequencies)
    # Each set is already sorted by hash and lexsort is stable, so frequency ties break the same way in every set.
    order = np.lexsort((frequency, set_ids))
    in_prefix = (sizes[set_ids] - positions) * similarity.denominator >= sizes[
        set_ids
    ] * similarity.numerator
    is_candidate = in_prefix & (frequency[order] > 1)
    columns = {
        "bucket": shingles[order[is_candidate]].view(np.int64),
        "node": block.doc_ids.take(set_ids[is_candidate]),
        "n_shingles": sizes[set_ids[is_candidate]],
        "place": positions[is_candidate],
    }
    return pa.table(columns)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], width: int, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in split_batches_by_bytes(batches, BYTES_PER_BATCH):
            sets = shingle_sets(split_words(batch["text"]), width)
            yield from zip(
                batch["tile"].to_pylist(), batch["component"].to_pylist(), sets
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_members in groupby(iter_members(), itemgetter(0)):
            _, components, sets = zip(*tile_members)
            yield from _union_similar_sets(sets, np.array(components), similarity)

    edges = iter_edges()
    while edge_batch := list(islice(edges, LINKS_PER_BATCH)):
        yield pa.record_batch(list(np.array(edge_batch).T), ["node", "neighbour"])


def _union_similar_sets(
    sets: Sequence[np.ndarray], roots: np.ndarray, similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Union the `roots` of similar sets in place and yield each merged pair. Pairs that share a root are skipped."""
    sizes = np.array([len(shingles) for shingles in sets])
    groups = HashGroups(np.concatenate(sets)[:, None])
    set_ids = segment_ids(sizes)
    shingle_ids = groups.spread(np.arange(len(groups.sizes)))
    offsets = segment_offsets(sizes)
    is_shared = groups.sizes[shingle_ids] > 1
    shared_set_ids = set_ids[is_shared]
    shared_shingle_ids = shingle_ids[is_shared]
    # Prune sets that have too many unshared shingles to reach the threshold with any other set.
    pending = (
        np.bincount(shared_set_ids, minlength=len(sets)) * similarity.denominator
        >= sizes * similarity.numerator
    )

    for i in np.flatnonzero(pending):
        pending[i] = False
        if not (candidates := pending & (roots != roots[i])).any():
            continue
        in_current_set = np.zeros(len(groups.sizes), bool)
        in_current_set[shingle_ids[offsets[i] : offsets[i + 1]]] = True
        overlap = np.bincount(
            shared_set_ids[in_current_set[shared_shingle_ids]], minlength=len(sets)
        )
        is_similar = (
            overlap * similarity.denominator
            >= (sizes[i] + sizes - overlap) * similarity.numerator
        )
        matched_roots = np.unique(roots[candidates & is_similar])
        yield from ((roots[i], root) for root in matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[i]
