"""Deduplicate boilerplate lines shared by many documents, such as menus and footers, without sorting any text.

Lines are hashed to 128 bits, then range-partitioned and sorted by hash, document and position. Each task streams
over its partition, seeing a line's first occurrence before the other documents that contain it. A very common line
can span several tasks, so the first and last hash of each batch are resolved in a second pass from a few
representative occurrences (flagged `witness`). Only a compressed bitmap of the lines to keep is joined back to each
document.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from afterclick.llm.arrays import run_start_mask
from afterclick.llm.corpus import (
    join_annotations,
    join_skewed_groups,
    wrap_with_key,
    row_key,
    stored,
    unwrap_row,
)
from afterclick.llm.text import WHITE_SPACE, WORD_PATTERN, ascii_lower, null_to_empty

MIN_DOCUMENT_FREQUENCY = 10
LINE_KEY_COLUMNS = ["line_hash", "line_check"]
FLAGGED_LINE_SCHEMA = (
    "line_hash long, line_check long, key struct<rank: long, content_hash: long>, position int, "
    "at_edge boolean, witness boolean"
)


def build_keep_bitmaps(
    docs: DataFrame,
    least_documents: int = MIN_DOCUMENT_FREQUENCY,
    keep_first: bool = True,
    min_chars: int = 1,
) -> DataFrame:
    """Return `n_dropped` and a `bitmap` of the lines to keep for each document `key` that has lines to drop.

    Texts are split on line feeds. Lines are compared after trimming whitespace and lowercasing ASCII letters; those
    then shorter than `min_chars` are always kept. A line found in at least `least_documents` documents is dropped
    everywhere, except that `keep_first` retains its first occurrence by id and position. Duplicate rows count as
    one document, and different texts with the same id are ordered by their hash.

    Bitmaps are DEFLATE-compressed, with one bit per line, most significant bit first. Lines past the end are kept.
    """
    lines = docs.select(row_key(), "text").select(
        "key", posexplode(split(ascii_lower("text"), "\n"))
    )
    trimmed_line = btrim("col", lit(WHITE_SPACE))
    occurrences = lines.filter(length(trimmed_line) >= min_chars).select(
        xxhash64(trimmed_line).alias("line_hash"),
        xxhash64(lit(1), trimmed_line).alias("line_check"),
        "key",
        col("pos").alias("position"),
        # The final sort key acts as a salt, so even duplicates of one row can spread across range partitions.
        spark_partition_id().alias("origin"),
    )
    sorted_lines = (
        stored(occurrences)
        .repartitionByRange(*occurrences.columns)
        .sortWithinPartitions(*occurrences.columns)
    )
    flag_lines = partial(
        _flag_common_lines, least_documents=least_documents, keep_first=keep_first
    )
    flagged_lines = stored(
        sorted_lines.drop("origin").mapInArrow(flag_lines, FLAGGED_LINE_SCHEMA)
    )

    dropped = flagged_lines.filter("NOT at_edge").unionByName(
        _resolve_batch_boundaries(flagged_lines, least_documents, keep_first)
    )
    by_document = dropped.groupBy("key").agg(collect_set("position").alias("positions"))
    bitmap = arrow_udf(_compress_bitmaps, "binary")("positions")
    return by_document.select(
        "key", size("positions").cast("long").alias("n_dropped"), bitmap.alias("bitmap")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's `text` to its kept lines, and add `n_lines` (the original line count) and `n_dropped`.

    A null or empty text counts as one empty line and is unchanged. A text with all its lines dropped becomes empty.
    """
    n_lines = size(split(null_to_empty("row.text"), "\n")).cast("long")
    n_dropped = coalesce("n_dropped", lit(0))
    return unwrap_row(
        _with_filtered_text(docs, bitmaps),
        text=col("kept"),
        n_lines=n_lines,
        n_dropped=n_dropped,
    )


def drop_common_lines(
    docs: DataFrame,
    least_documents: int = MIN_DOCUMENT_FREQUENCY,
    keep_first: bool = True,
) -> DataFrame:
    """Remove common lines from `text`, and drop documents left with no words as a result."""
    rows = _with_filtered_text(
        docs, build_keep_bitmaps(docs, least_documents, keep_first)
    )
    return unwrap_row(
        rows.filter(col("bitmap").isNull() | col("kept").rlike(WORD_PATTERN)),
        text=col("kept"),
    )


def _with_filtered_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    rows = join_annotations(
        wrap_with_key(docs), bitmaps, "left", octet_length("bitmap")
    )
    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
    filter_lines_udf = arrow_udf(_filter_lines, "binary").asNondeterministic()
    filtered_text = filter_lines_udf(
        when(col("bitmap").isNotNull(), col("row.text").cast("binary")), "bitmap"
    )
    return rows.withColumn("kept", coalesce(filtered_text.cast("string"), "row.text"))


def _flag_common_lines(
    batches: Iterator[pa.RecordBatch], least_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop, plus those at a batch boundary (`at_edge`), whose line may span batches."""
    for batch in filter(len, batches):
        is_new_line = run_start_mask(
            *(batch[name].to_numpy() for name in LINE_KEY_COLUMNS)
        )
        is_new_doc = is_new_line | run_start_mask(
            *(field.to_numpy() for field in batch["key"].flatten())
        )
        line_index = np.cumsum(is_new_line) - 1
        doc_index = np.cumsum(is_new_doc)
        position = batch["position"].to_numpy()
        first_index = np.flatnonzero(is_new_line)[line_index]
        doc_rank = doc_index - doc_index[first_index]

        is_common = np.bincount(line_index[is_new_doc])[line_index] >= least_documents
        is_kept_first = (
            keep_first & (doc_rank == 0) & (position == position[first_index])
        )
        is_boundary = (line_index == 0) | (line_index == line_index[-1])
        is_representative = is_boundary & is_new_doc & (doc_rank < least_documents)
        flagged_batch = batch.append_column(
            "at_edge", pa.array(is_boundary)
        ).append_column("witness", pa.array(is_representative))
        yield flagged_batch.filter(is_boundary | (is_common & ~is_kept_first))


def _resolve_batch_boundaries(
    flagged_lines: DataFrame, least_documents: int, keep_first: bool
) -> DataFrame:
    """Return the batch-boundary occurrences to drop. The `witness` rows suffice to decide whether a line is common."""
    boundary_lines = flagged_lines.filter("at_edge")
    occurrence = struct("key", "position")
    # Rows not flagged `witness` only contribute to the row count, so group them under a null key.
    per_representative = boundary_lines.groupBy(
        *LINE_KEY_COLUMNS, when(col("witness"), col("key")).alias("key")
    ).agg(F.min("position").alias("position"), count("*").alias("n"))
    line_stats = per_representative.groupBy(*LINE_KEY_COLUMNS).agg(
        count("key").alias("documents"),
        F.min(when(isnotnull("key"), occurrence)).alias("first"),
        F.sum("n").alias("n"),
    )
    dropped = join_skewed_groups(
        boundary_lines,
        line_stats.filter(col("documents") >= least_documents),
        LINE_KEY_COLUMNS,
    )
    return (
        dropped.filter(occurrence != col("first")) if keep_first else dropped
    ).select(*flagged_lines.columns)


def _compress_bitmaps(dropped_positions: pa.Array) -> pa.Array:
    def encode_bitmap(positions: np.ndarray) -> bytes:
        keep_mask = np.ones((positions.max() // 8 + 1) * 8, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS)

    return pa.array(
        [encode_bitmap(positions.values.to_numpy()) for positions in dropped_positions],
        pa.binary(),
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes, bitmap: bytes) -> bytes:
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8)
        )
        return b"\n".join(
            compress(text.split(b"\n"), chain(keep_mask.tolist(), repeat(1)))
        )

    pairs = zip(texts, bitmaps.to_pylist())
    return pa.array(
        [bitmap and apply_bitmap(text.as_py(), bitmap) for text, bitmap in pairs],
        pa.binary(),
    )
