"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a SuperMinHash signature per text. Documents with identical shingle sets collapse into a single node.
2. Apply LSH banding: nodes whose signatures match on a band share a bucket.
3. Verify candidate pairs on the full shingle sets and compute connected components (see `similar_sets`).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    when,
)

from afterclick.llm.arrays import split_batches_by_bytes
from afterclick.llm.corpus import (
    LAST_RANK,
    join_annotations,
    join_skewed_groups,
    wrap_with_key,
    materialize_lookup_table,
    row_key,
    stored,
    unwrap_row,
    without,
)
from afterclick.llm.similar_sets import find_components
from afterclick.llm.superminhash import (
    BYTES_PER_BATCH,
    band_hashes,
    shingle_sets,
    compute_signatures,
    slots_per_band,
)
from afterclick.llm.word_codes import split_words

SIMILARITY = 0.8
SHINGLE_WORDS = 5

SKETCH_SCHEMA = "key struct<rank: long, content_hash: long>, doc_id long, n_shingles long, digest binary, buckets array<long>"


def group_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `similarity`.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased. A shorter text forms a single shingle; a null or
    blank text has no shingles and matches nothing. The false negative rate per pair is at most 1 in 100,000.

    Returns `key`, `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `is_first` for each row.
    `is_first` marks the document with that id; if several texts share the id, the smallest content hash breaks the tie.
    `component_id` is null only if every id in the group is null. Other columns are dropped.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    docs = docs.select(
        row_key(), col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    sketch_fn = partial(
        _sketch_texts, width=shingle_words, band_slots=slots_per_band(similarity)
    )
    sketches = stored(
        docs.mapInArrow(sketch_fn, SKETCH_SCHEMA).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    non_blank = sketches.filter("n_shingles > 0")
    blank = sketches.filter("n_shingles = 0")
    set_aggs = (
        F.min("node").alias("node"),
        F.min("key").alias("key"),
        count("*").alias("copies"),
    )
    distinct_sets = stored(non_blank.groupBy("digest").agg(*set_aggs))
    nodes = sketches.join(
        materialize_lookup_table(distinct_sets.select("node")), "node", "left_semi"
    )
    components = find_components(
        *_find_lsh_candidates(docs, nodes),
        shingle_words,
        Fraction(similarity).limit_denominator()
    )

    grouped = join_skewed_groups(
        non_blank,
        _select_group_representatives(distinct_sets, components),
        "digest",
        "left",
    )
    grouped = grouped.unionByName(blank, allowMissingColumns=True)
    first_key = coalesce("first", "key")
    component_id = (
        when(first_key["rank"] < LAST_RANK, first_key["rank"])
        .otherwise(col("doc_id"))
        .alias("component_id")
    )
    return grouped.select(
        "key",
        "doc_id",
        "n_shingles",
        component_id,
        (first_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per group, even if its first document is duplicated. Rows without words are all kept."""
    grouped = group_near_duplicates(docs, similarity, shingle_words).filter(
        "n_shingles > 0"
    )
    duplicate_keys = stored(
        grouped.groupBy("key", "is_first").count().filter("NOT is_first OR count > 1")
    )
    repeated_first_keys = duplicate_keys.filter("is_first").select("key")
    if repeated_first_keys.isEmpty():
        return without(docs, duplicate_keys)
    repeated_rows = join_annotations(wrap_with_key(docs), repeated_first_keys, "inner")
    deduplicated = repeated_rows.groupBy("key").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return without(docs, duplicate_keys).union(unwrap_row(deduplicated))


def _select_group_representatives(
    distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """For each `digest` in a multi-row group, return the group's `first` key and the digest's row count `n`."""
    linked = distinct_sets.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    linked = stored(
        linked.selectExpr(
            "digest", "key", "copies", "nvl(component, node) AS component"
        )
    )
    first_keys = linked.groupBy("component").agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    return join_skewed_groups(linked, first_keys, "component").selectExpr(
        "digest", "first", "copies AS n"
    )


def _find_lsh_candidates(
    docs: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all LSH buckets with more than one node, and the texts of those nodes."""
    members = nodes.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("n"))
        .filter("n > 1")
    )
    members = stored(join_skewed_groups(members, shared_buckets, "bucket"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "key", "node"
    )
    return members, stored(
        join_annotations(docs, candidates, "inner").select("node", "text").distinct()
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], width: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BYTES_PER_BATCH):
        sets = shingle_sets(split_words(batch["text"]), width)
        buckets = band_hashes(compute_signatures(sets), band_slots)
        columns = {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, sets)),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ],
                pa.binary(),
            ),
            "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
        }
        yield pa.record_batch(columns)
