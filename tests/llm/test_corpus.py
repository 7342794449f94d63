"""Tests that annotation joins return the same rows under every join strategy and shuffle few rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, spark_partition_id

from afterclick.llm import corpus, key_filter
from afterclick.llm.corpus import (
    join_annotations,
    join_skewed_groups,
    wrap_with_key,
    read_documents,
    row_key,
)
from afterclick.llm.decontamination import measure_contamination
from afterclick.llm.line_dedup import build_keep_bitmaps
from afterclick.llm.near_dedup import group_near_duplicates
from afterclick.sources.tables import create_local_table
from tests.llm.samples import BENCHMARK_ITEMS, make_numbered_words, make_texts_df


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def any_size(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("no_broadcast")
    if request.param == "shuffled":
        monkeypatch.setattr(key_filter, "MOST_KEYS", -1)


def make_documents_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )


def count_shuffled_text_rows(df):
    """Execute the DataFrame and count the rows written by shuffles that include the text column."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    num_rows = 0
    while stack:
        node = stack.pop()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange" and "text" in node.schema().catalogString():
            num_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return num_rows


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_annotations_matches_plain_join(odd_docs, how):
    keyed_df = wrap_with_key(odd_docs)
    for condition in ("doc_id IS NULL OR text IS NULL OR doc_id % 3 = 0", "false"):
        annotations_df = odd_docs.filter(condition).select(
            row_key(), length("text").alias("found")
        )
        joined_df = join_annotations(keyed_df, annotations_df, how)
        expected_df = keyed_df.join(annotations_df, "key", how)
        assert joined_df.dtypes == expected_df.dtypes
        assert sorted(map(repr, joined_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_annotations_shuffles_few_unmatched_rows(spark, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    docs_df = make_documents_df(spark, 60_000)
    annotations_df = docs_df.filter("doc_id % 6 = 0").select(row_key())
    assert (
        10_000
        <= count_shuffled_text_rows(
            join_annotations(wrap_with_key(docs_df), annotations_df, how)
        )
        < 11_000
    )


def test_bloom_filter_at_size_cap_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", 2)
    keys_df = make_documents_df(spark, 30_000).select(row_key())
    blocks_df, might_contain = key_filter.build_bloom_filter(keys_df, 30_000)
    assert [len(block.filter_bits) for block in blocks_df.collect()] == [
        key_filter.BITS_PER_BLOCK // 8
    ] * 2
    assert keys_df.join(blocks_df, might_contain, "left_anti").isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_contamination_join_shuffles_text_only_when_selected(
    spark, configure, monkeypatch, odd_docs
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(key_filter, "MOST_KEYS", -1)
    contamination_df = measure_contamination(
        odd_docs,
        create_local_table(spark, BENCHMARK_ITEMS, "item_id long, text string"),
    )
    assert count_shuffled_text_rows(contamination_df) == odd_docs.count()
    assert (
        count_shuffled_text_rows(
            contamination_df.select("doc_id", "n_words", "contaminated")
        )
        == 0
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_skewed_groups_spreads_hot_key_across_partitions(
    spark, configure, monkeypatch, how
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(corpus, "MOST_BROADCAST_BYTES", 1_000)
    df = spark.range(0, 360_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) AS bucket"
    )
    groups_df = (
        df.groupBy("bucket")
        .agg(F.min("id").alias("first"), count("*").alias("n"))
        .filter("bucket % 5 != 0")
    )
    joined_df = join_skewed_groups(df, groups_df, "bucket", how)
    expected_df = df.join(groups_df.drop("n"), "bucket", how)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 360_000 / 8
    assert (
        sum(partition_sizes) == expected_df.count()
        and joined_df.exceptAll(expected_df).isEmpty()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_detects_duplicates_and_common_lines_in_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MOST_SHUFFLED_ROWS_PER_GROUP", 5)
    exact_duplicates = [
        (doc_id, make_numbered_words("copy", 100)) for doc_id in range(20)
    ]
    near_duplicates = [
        (doc_id, f"{make_numbered_words('near', 100)} {doc_id}")
        for doc_id in range(20, 40)
    ]
    docs_df = make_texts_df(
        spark,
        [
            *exact_duplicates,
            *near_duplicates,
            (40, "twin"),
            (41, "twin"),
            (42, "alone"),
            (43, None),
            (44, ""),
        ],
    )
    components = {
        row.doc_id: row.component_id for row in group_near_duplicates(docs_df).collect()
    }
    assert components == dict(enumerate([0] * 20 + [20] * 20 + [40, 40, 42, 43, 44]))
    assert sorted(
        row.key.rank for row in build_keep_bitmaps(docs_df).collect()
    ) == list(range(1, 20))


@pytest.mark.parametrize(("n_files", "is_dealt"), [(1, True), (3, False)])
def test_read_documents_repartitions_only_single_file_input(
    spark, tmp_path, monkeypatch, n_files, is_dealt
):
    monkeypatch.setattr(corpus, "LEAST_BYTES_PER_TASK", 10)
    data_dir = f"{tmp_path}/with space"
    make_documents_df(spark, 1_000).repartition(n_files).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    docs_df = read_documents(spark, data_dir)
    assert docs_df.count() == 1_000
    assert docs_df.rdd.getNumPartitions() == (
        spark.sparkContext.defaultParallelism if is_dealt else n_files
    )
