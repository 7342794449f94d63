"""Corpus table I/O and helpers for joining narrow annotation tables back to wide rows."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, xxhash64

from afterclick.llm import key_filter
from afterclick.session import changed_settings
from afterclick.sources.schemas import Layout
from afterclick.sources.tables import table_path, write_table
from afterclick.sources.workspace import make_scratch_folder, scratch_scope

DOCUMENTS = Layout(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = Layout("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Layout("pages", {"page_id": "bigint", "url": "string"})

LAST_RANK = 2**63 - 1
MOST_BROADCAST_BYTES = 32 * 2**20
# A shuffle sends all rows of a group to one task, so larger groups use a broadcast join to avoid skew.
MOST_SHUFFLED_ROWS_PER_GROUP = 100_000
# Arrow batches sent to Python are held off-heap on both sides and can reach 64 MB by default.
BYTES_PER_ARROW_BATCH = 6_000_000
ROW_GROUP_BYTES = 128 * 2**20
LEAST_BYTES_PER_TASK = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a corpus table with all its columns. Each operator selects only the ones it needs.

    String columns are cast explicitly because an all-null column may have been written without a type.
    """
    df = spark.read.parquet(table_path(data_dir, layout))
    string_columns = [name for name in df.columns if layout.types.get(name) == "string"]
    return df.withColumns({name: col(name).cast("string") for name in string_columns})


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so that it is not processed by just one task."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS)
    files = spark.read.load(
        table_path(data_dir, DOCUMENTS), "binaryFile", recursiveFileLookup=True
    )
    file_sizes = [file.length for file in files.select("length").take(2)]
    if len(file_sizes) != 1 or file_sizes[0] > ROW_GROUP_BYTES:
        return docs
    n_partitions = min(
        spark.sparkContext.defaultParallelism, file_sizes[0] // LEAST_BYTES_PER_TASK
    )
    return docs.repartition(n_partitions) if n_partitions > 1 else docs


def row_key(id_column: str = "doc_id", content: str = "text") -> Column:
    """Build a compact `key` that distinguishes rows even with null or duplicate ids. Keys sort by id, nulls last."""
    rank = coalesce(col(id_column).cast("long"), lit(LAST_RANK))
    return struct(rank.alias("rank"), xxhash64(content).alias("content_hash")).alias(
        "key"
    )


def wrap_with_key(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Nest all columns in a `row` struct next to `key`, so their names cannot collide with intermediate columns."""
    return df.select(struct("*").alias("row"), row_key() if key is None else key)


def unwrap_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct back into top-level columns, adding or replacing the given ones."""
    remaining = dict(extra_columns)
    row_columns = [
        remaining.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_columns, *(value.alias(name) for name, value in remaining.items())
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in `excluded_keys`, using an anti join."""
    return unwrap_row(
        join_annotations(
            wrap_with_key(docs), excluded_keys.select("key").distinct(), "left_anti"
        )
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when an action ends instead of on garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, so it is computed once and survives executor loss."""
    return _write(df, make_scratch_folder(df.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables written while computing it."""
    output_dir = make_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _write(build(), output_dir)


def _write(df: DataFrame, output_dir: str) -> DataFrame:
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": BYTES_PER_ARROW_BATCH}
    with eager_shuffle_cleanup(df.sparkSession), changed_settings(
        df.sparkSession, arrow_conf
    ):
        return write_table(df, f"{output_dir}/table")


def materialize_lookup_table(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize the smaller side of a join. It is broadcast if its measured size allows, and shuffled otherwise.

    `variable_bytes` must give the per-row size of any string and array columns.
    """
    df = stored(df)
    _, size_bytes = _estimate_broadcast_size(df, variable_bytes)
    return broadcast(df) if size_bytes <= MOST_BROADCAST_BYTES else df


def join_annotations(
    rows: DataFrame,
    annotations: DataFrame,
    how: Literal["inner", "left", "left_anti"],
    variable_bytes: Column | None = None,
) -> DataFrame:
    """Join wide rows to a narrow, sparse annotation table on `key`, shuffling as few rows as possible.

    Annotations are broadcast if they fit, as in `materialize_lookup_table`. Otherwise a Bloom filter of their keys is
    broadcast and only the rows that pass it are shuffled; left and anti joins recover the rest with a second scan.
    If there are too many keys for a Bloom filter, all rows are shuffled. Every strategy gives the same result.
    """
    annotations = stored(annotations)
    n_keys, size_bytes = _estimate_broadcast_size(annotations, variable_bytes)
    if size_bytes <= MOST_BROADCAST_BYTES:
        return rows.join(broadcast(annotations), "key", how)
    if n_keys > key_filter.MOST_KEYS:
        return rows.join(annotations, "key", how)
    bloom_filter, might_contain = key_filter.build_bloom_filter(annotations, n_keys)
    bloom_filter = broadcast(stored(bloom_filter))
    joined = rows.join(bloom_filter, might_contain, "left_semi").join(
        annotations, "key", how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    on: str | list[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join each row to its group's columns without shuffling a skewed group into a single task.

    `groups` has one row per group, with a few fixed-size columns and the group's row count in `n`. If it is too large
    to broadcast, the skewed groups, which are necessarily few, are joined separately from the rest.
    """
    groups = stored(groups)
    _, size_bytes = _estimate_broadcast_size(groups, None)
    if size_bytes <= MOST_BROADCAST_BYTES:
        return rows.join(broadcast(groups.drop("n")), on, how)
    skewed = groups.filter(col("n") > MOST_SHUFFLED_ROWS_PER_GROUP).drop("n")
    if skewed.isEmpty():
        return rows.join(groups.drop("n"), on, how)
    skewed = materialize_lookup_table(skewed)
    return rows.join(skewed, on).unionByName(
        rows.join(skewed, on, "left_anti").join(groups.drop("n"), on, how)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
    variable_bytes: Column | None = None,
) -> DataFrame:
    """Join rows to a lookup table of any size, handling skew in the join key.

    The lookup table is broadcast if it fits, as in `materialize_lookup_table`. Otherwise a Bloom filter first removes
    rows that the join would drop anyway, and the rest are counted by join key. Rows with a hot key are broadcast-joined
    to just their lookup entries; only the others are shuffled. `on` must have the same types on both sides.
    """
    lookup = stored(lookup)
    n_entries, size_bytes = _estimate_broadcast_size(lookup, variable_bytes)
    if size_bytes <= MOST_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), on, how)
    if how != "left" and n_entries <= key_filter.MOST_KEYS:
        bloom_filter, might_contain = key_filter.build_bloom_filter(
            lookup, n_entries, on
        )
        rows = stored(
            rows.join(broadcast(stored(bloom_filter)), might_contain, "left_semi")
        )

    key_hash = xxhash64(*on)
    key_counts = rows.groupBy(key_hash.alias("frequent_value")).count()
    hot_keys = materialize_lookup_table(
        key_counts.filter(col("count") > MOST_SHUFFLED_ROWS_PER_GROUP).drop("count")
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, on, how)
    is_hot_key = key_hash == col("frequent_value")
    hot_lookup = materialize_lookup_table(
        lookup.join(hot_keys, is_hot_key, "left_semi"), variable_bytes
    )
    hot_joined = rows.join(hot_keys, is_hot_key, "left_semi").join(hot_lookup, on, how)
    return hot_joined.unionByName(
        rows.join(hot_keys, is_hot_key, "left_anti").join(lookup, on, how)
    )


def _estimate_broadcast_size(
    df: DataFrame, variable_bytes: Column | None
) -> tuple[int, int]:
    """Return the row count and the estimated broadcast size in bytes."""
    row_bytes = (
        lit(64) if variable_bytes is None else 64 + coalesce(variable_bytes, lit(0))
    )
    n_rows, size_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows, size_bytes or 0
