"""Tests for joins with lookup tables too large to broadcast: benchmarks, rules, thresholds and mixture plans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from afterclick.llm import corpus, queries

N_ROWS, N_ENTRIES = 30_000, 10_000


@pytest.fixture
def short_broadcasts(monkeypatch, as_if_large, configure):
    # Force one task per file, as with full-size files. Spark would otherwise pack these tiny files into one partition.
    configure({"spark.sql.files.openCostInBytes": "128m"})
    monkeypatch.setattr(corpus, "MOST_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(corpus, "MOST_SHUFFLED_ROWS_PER_GROUP", 3)


@pytest.mark.parametrize(
    "how, frequent", [("inner", 0), ("left_semi", 0), ("left", -1), ("left", None)]
)
def test_join_lookup_spreads_hot_key_across_partitions(
    spark, short_broadcasts, how, frequent
):
    join_key = when(col("id") % 3 == 0, lit(frequent)).otherwise(col("id"))
    df = spark.range(N_ROWS, numPartitions=8).withColumn("value", join_key)
    lookup_df = spark.range(N_ENTRIES).selectExpr("id AS value", "2 * id AS doubled")

    joined_rows = (
        corpus.join_lookup(df, lookup_df, ["value"], how)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected_ids = [
        row.id for row in df.collect() if how == "left" or row.value in range(N_ENTRIES)
    ]
    assert sorted(row.id for row in joined_rows) == expected_ids
    if how != "left_semi":
        doubled_by_value = dict(lookup_df.collect())
        assert all(
            row.doubled == doubled_by_value.get(row.value) for row in joined_rows
        )
    assert (
        max(Counter(row.task for row in joined_rows if row.value == frequent).values())
        < N_ROWS / 3 / 4
    )


def test_unmatched_rows_are_filtered_before_shuffle(spark, short_broadcasts):
    df = spark.range(N_ROWS).selectExpr("id", "id AS value")
    joined_df = corpus.join_lookup(
        df, spark.range(100).selectExpr("id AS value"), ["value"]
    )

    assert joined_df.count() == 100
    assert (
        spark.read.schema("value long").parquet(*joined_df.inputFiles()).count()
        < N_ROWS / 20
    )


@pytest.mark.parametrize(
    "report",
    [
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.training_mixture,
    ],
)
def test_report_is_independent_of_broadcast_threshold(
    spark, odd_corpus_dir, monkeypatch, report
):
    def collect_report():
        df = report(spark, odd_corpus_dir)
        rounded_cols = {
            name: F.round(name, 9) for name, dtype in df.dtypes if dtype == "double"
        }
        return Counter(df.withColumns(rounded_cols).collect())

    broadcast_rows = collect_report()
    monkeypatch.setattr(corpus, "MOST_BROADCAST_BYTES", -1)
    monkeypatch.setattr(corpus, "MOST_SHUFFLED_ROWS_PER_GROUP", 1)
    assert broadcast_rows and collect_report() == broadcast_rows
