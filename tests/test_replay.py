"""Test that a replay's disk and memory usage scales with one input batch, not the full log or the session config."""

import time
from pathlib import Path

import pytest

from afterclick.plans import live
from afterclick.streaming import monitoring, pairing, replay
from tests.comparing import assert_matches_sql
from tests.datasets import write_data_folder
from tests.test_streaming import SECONDS_PER_DAY, post, share


def write_synthetic_logs(folder, num_shares=120, gap=SECONDS_PER_DAY):
    """Write logs with a share every `gap` seconds, each for a distinct article, and a post after every other share."""
    tables = {
        "raw_shares": [share(n, n * gap, f"u{n}") for n in range(num_shares)],
        "raw_posts": [post(n, n * gap + 5, f"u{n}") for n in range(0, num_shares, 2)],
    }
    return write_data_folder(folder, tables)


def shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.fixture
def watch(spark, monkeypatch):
    """Spy on a streaming job, recording each run's options, sink, pre-existing shuffle files and first query."""

    def spy_on_job(module, name):
        job, runs = getattr(module, name), []

        def start_and_record(inbox, outbox, **options):
            existing_files = shuffle_files(spark)
            queries = job(inbox, outbox, **options)
            runs.append(
                {
                    **options,
                    "outbox": outbox,
                    "shuffle_files": existing_files,
                    "query": queries[0],
                }
            )
            return queries

        monkeypatch.setattr(module, name, start_and_record)
        return runs

    return spy_on_job


def test_abandoned_shares_uses_few_salt_buckets_and_cleans_up_shuffle_files(
    spark, tmp_path, configure, watch
):
    configure({"spark.sql.shuffle.partitions": "200"})
    data_dir = write_synthetic_logs(tmp_path)
    runs = watch(pairing, "abandoned_shares")
    assert_matches_sql(
        live.stream_abandoned_shares(spark, data_dir),
        data_dir,
        live.STREAM_ABANDONED_SHARES_SQL,
    )
    assert [run["lanes"].count for run in runs] == [9, 9, 9]
    assert shuffle_files(spark) <= runs[0]["shuffle_files"]


def test_histogram_evicts_state_between_large_input_batches(
    spark, tmp_path, configure, monkeypatch, watch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(replay, "FEWEST_ROWS_PER_TASK", 5)
    data_dir = write_synthetic_logs(tmp_path)
    runs = watch(pairing, "track_intent_histogram")
    assert_matches_sql(
        live.stream_intent_histogram(spark, data_dir),
        data_dir,
        live.STREAM_INTENT_HISTOGRAM_SQL,
    )
    state_row_counts = [
        sum(state.numRowsTotal for state in run["query"].lastProgress.stateOperators)
        for run in runs
    ]
    # State starts one day before the last post: three shares and two posts, each in three salt buckets,
    # plus two deduplication keys for fetched posts.
    assert max(state_row_counts) <= (3 + 2) * 3 + 2


def test_uses_rocksdb_when_one_day_of_state_is_too_large_for_heap(
    spark, tmp_path, configure, monkeypatch, watch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(replay, "MOST_ROWS_PER_TASK", 30)
    data_dir = write_synthetic_logs(tmp_path, gap=60)
    runs = watch(pairing, "track_intent_histogram")
    assert_matches_sql(
        live.stream_intent_histogram(spark, data_dir),
        data_dir,
        live.STREAM_INTENT_HISTOGRAM_SQL,
    )
    state_operators = runs[-1]["query"].lastProgress.stateOperators
    assert [
        "rocksdbSstFileSize" in state.customMetrics for state in state_operators
    ] == [True, True]


def test_linking_retains_state_files_for_recent_batches_only(
    spark, tmp_path, configure, monkeypatch, watch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(replay, "FEWEST_ROWS_PER_TASK", 5)
    monkeypatch.setattr(replay, "MOST_ROWS_PER_TASK", 18)
    data_dir = write_synthetic_logs(tmp_path)
    runs = watch(pairing, "link_logs")
    assert_matches_sql(
        live.stream_link_logs(spark, data_dir), data_dir, live.STREAM_LINK_LOGS_SQL
    )
    state_dir = Path(
        runs[-1]["outbox"].root.removeprefix("file:"), "progress/links/state"
    )
    # Poll because Spark deletes old state files asynchronously.
    deadline = time.monotonic() + 90
    while any(state_dir.rglob("[1-4].delta")) and time.monotonic() < deadline:
        time.sleep(0.5)
    versions = {int(file.stem) for file in state_dir.rglob("[0-9]*.delta")}
    assert max(versions) == 10 and min(versions) > 4


def test_longer_log_adds_input_batches_instead_of_partitions(
    spark, tmp_path, configure, monkeypatch, watch
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    monkeypatch.setattr(replay, "FEWEST_ROWS_PER_TASK", 5)
    monkeypatch.setattr(replay, "MOST_ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    shares = [
        share(n, n // 5 * SECONDS_PER_DAY, cookie=f"c{n % 3}")
        for n in range(80 * cores)
    ]
    data_dir = write_data_folder(tmp_path, {"raw_shares": shares})
    runs = watch(monitoring, "crowded_articles")
    assert_matches_sql(
        live.stream_crowded_articles(spark, data_dir),
        data_dir,
        live.STREAM_CROWDED_ARTICLES_SQL,
    )
    partition_counts = [
        run["query"].lastProgress.stateOperators[0].numShufflePartitions for run in runs
    ]
    assert partition_counts == [2 * cores] * 4
