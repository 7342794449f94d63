"""Test streaming jobs for output timing, state eviction and idempotent recovery from a mid-batch failure."""

import json
import os
import time
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest

from afterclick.models import CostModel
from afterclick.sources.schemas import (
    RAW_POSTS,
    RAW_SHARES,
    RELEASED_POSTS,
    RELEASED_SHARES,
)
from afterclick.streaming import ingest, monitoring, pairing
from afterclick.streaming.feeds import Inbox, Outbox, await_all
from tests.comparing import assert_same_rows
from tests.datasets import write_rows

START_EPOCH_SECONDS = 1_704_067_200
SECONDS_PER_DAY = 86_400


def datetime_at_offset(seconds):
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def share(rn, offset, url="u", lag=1, cookie="c"):
    return (
        rn,
        cookie,
        url,
        START_EPOCH_SECONDS + offset,
        "Mobile",
        "Android",
        "Ede",
        datetime_at_offset(offset + lag),
    )


def post(t_id, offset, url="u", lag=1):
    return (
        t_id,
        START_EPOCH_SECONDS + offset,
        "a",
        "Twitter for Android",
        url,
        "Ede",
        datetime_at_offset(offset + lag),
    )


class StreamingJobHarness:
    """Writes input files for a streaming job and restarts the job from its checkpoint on each run."""

    def __init__(self, spark, folder, job):
        self.folder = folder
        self.job = job
        self.numbers = count()
        self.inbox = Inbox(spark, f"{folder}/in")
        self.outbox = Outbox(
            spark, f"{folder}/out", settings={"spark.sql.shuffle.partitions": 2}
        )

    def deliver(self, schema, *rows, age=0):
        path = write_rows(
            self.folder / "in" / schema.name / f"{next(self.numbers)}.parquet",
            schema,
            rows,
        )
        os.utime(path, (time.time() - age,) * 2)
        return self

    def run(self):
        queries = self.job(self.inbox, self.outbox)
        await_all(queries)
        return queries[0]

    def run_last_batch_again(self):
        """Rerun the last micro-batch, simulating a failure between writing its output and committing it."""
        for commits_dir in self.folder.glob("out/progress/*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.run()


@pytest.fixture
def harness(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def test_link_join_buffers_either_side_then_evicts_state(harness):
    stream = harness(pairing.link_logs)
    stream.deliver(RAW_POSTS, post(1, 30)).deliver(RAW_SHARES, share(2, 0, "v")).run()
    assert stream.outbox.table(pairing.LIVE_LINKS).collect() == []

    stream.deliver(
        RAW_SHARES,
        share(1, 0, lag=SECONDS_PER_DAY),
        share(3, 0, lag=SECONDS_PER_DAY + 1),
    )
    stream.deliver(RAW_POSTS, post(2, 9, "v", SECONDS_PER_DAY)).run()
    stream.deliver(
        RAW_POSTS, post(1, 30, lag=SECONDS_PER_DAY), post(4, 9 * SECONDS_PER_DAY, "w")
    ).deliver(RAW_SHARES, share(4, 9 * SECONDS_PER_DAY))
    query = stream.run()

    assert_same_rows(
        stream.outbox.table(pairing.LIVE_LINKS), [(1, 1, 30, "u"), (2, 2, 9, "v")]
    )
    ((side, record_id, record),) = stream.outbox.table(pairing.UNTIMELY_ROWS).collect()
    assert (side, record_id, json.loads(record)["geo_city"]) == ("share", 3, "Ede")
    state_row_count = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert state_row_count <= 1 + 2 * pairing.Lanes.count


def test_share_is_abandoned_only_after_watermark_passes_join_window(harness):
    stream = harness(pairing.abandoned_shares)
    stream.inbox.send_heartbeat(START_EPOCH_SECONDS + 1200 + SECONDS_PER_DAY)
    stream.deliver(RAW_SHARES, share(1, 0), share(2, 0, "v")).run()
    assert stream.outbox.table(pairing.ABANDONED_SHARES).collect() == []

    stream.deliver(
        RAW_POSTS,
        post(1, 1200, lag=SECONDS_PER_DAY),
        post(2, 1201, "v", lag=SECONDS_PER_DAY),
    )
    stream.inbox.send_heartbeat(START_EPOCH_SECONDS + 5 * SECONDS_PER_DAY)
    stream.run()
    stream.run_last_batch_again()
    assert_same_rows(
        stream.outbox.table(pairing.ABANDONED_SHARES), [(2, "v", START_EPOCH_SECONDS)]
    )


def rows_shuffled_in_last_batch(query):
    def count_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_shuffle_records(
        query._jsq.streamingQuery().lastExecution().executedPlan()
    )


def test_posts_are_replicated_only_to_salt_buckets_with_candidate_shares(harness):
    stream = harness(pairing.abandoned_shares)
    burst = [share(rn, rn % 2 * 60, "busy") for rn in range(100, 220)]
    stream.deliver(RAW_SHARES, *(share(n, 0, f"u{n}") for n in range(10)), *burst)
    stream.deliver(
        RAW_POSTS, *(post(n, 30, f"u{n}") for n in range(4, 20)), post(100, 30, "busy")
    )
    stream.inbox.send_heartbeat(START_EPOCH_SECONDS + 5 * SECONDS_PER_DAY)
    # Six low-traffic articles have both a share and a post, and the burst covers every salt bucket.
    assert rows_shuffled_in_last_batch(stream.run()) == 6 + pairing.Lanes.count
    assert_same_rows(
        stream.outbox.table(pairing.ABANDONED_SHARES).select("rn"),
        zip([*range(4), *range(101, 220, 2)]),
    )


def test_late_duplicate_and_incomplete_shares_are_handled_across_restarts(harness):
    stream = harness(pairing.abandoned_shares)
    stream.deliver(
        RAW_POSTS, post(1, 30), post(1, 30), post(2, 30, None), post(3, 1230, "")
    ).run()
    null_time_share = (5, "c", "v", None, None, None, None, datetime_at_offset(40))
    stream.deliver(
        RAW_SHARES,
        share(1, 0, lag=40),
        *[share(2, 40, "v")] * 2,
        share(3, 40, None),
        null_time_share,
    ).run()
    late_shares = [share(rn, 10, lag=SECONDS_PER_DAY) for rn in range(10, 40)]
    stream.deliver(
        RAW_SHARES,
        *late_shares,
        share(6, 29, "", SECONDS_PER_DAY),
        share(7, 30, "", SECONDS_PER_DAY),
        share(8, 31, lag=SECONDS_PER_DAY),
    )
    stream.inbox.send_heartbeat(START_EPOCH_SECONDS + 5 * SECONDS_PER_DAY)
    stream.run()
    expected = [
        *[(2, "v", START_EPOCH_SECONDS + 40)] * 2,
        (6, "", START_EPOCH_SECONDS + 29),
        (8, "u", START_EPOCH_SECONDS + 31),
    ]
    assert_same_rows(stream.outbox.table(pairing.ABANDONED_SHARES), expected)


@pytest.mark.parametrize(
    "job",
    [pairing.link_logs, pairing.track_intent_histogram, monitoring.crowded_articles],
)
def test_job_resumes_when_only_some_sources_have_new_data(harness, job):
    stream = harness(job)
    stream.inbox.send_heartbeat(START_EPOCH_SECONDS)
    stream.deliver(RAW_POSTS, post(1, 5)).run()
    assert stream.deliver(RAW_SHARES, share(1, 0, lag=10)).run().exception() is None


def test_window_is_emitted_once_and_includes_late_shares(harness):
    stream = harness(monitoring.crowded_articles)
    stream.inbox.send_heartbeat(START_EPOCH_SECONDS + SECONDS_PER_DAY)
    stream.deliver(
        RAW_SHARES, *(share(rn, 299 + rn % 2, cookie=None) for rn in range(5))
    ).run()
    assert stream.outbox.table(monitoring.CROWDED_WINDOWS).collect() == []

    stream.inbox.send_heartbeat(START_EPOCH_SECONDS + 5 * SECONDS_PER_DAY)
    stream.deliver(RAW_SHARES, share(5, 0, lag=SECONDS_PER_DAY), share(6, 600)).run()
    assert_same_rows(
        stream.outbox.table(monitoring.CROWDED_WINDOWS),
        [("u", START_EPOCH_SECONDS, 6, 1)],
    )


def test_shares_are_ingested_exactly_once_and_partitioned_by_event_date(
    harness, tmp_path
):
    stream = harness(ingest.ingest_shares)
    stream.deliver(
        RAW_SHARES,
        share(1, 40 * SECONDS_PER_DAY),
        share(2, 0, lag=40 * SECONDS_PER_DAY),
        share(3, 0, url=None),
    ).run()
    stream.run_last_batch_again()
    assert sorted(
        partition_dir.name[-10:]
        for partition_dir in tmp_path.glob("out/shares/share_day=*")
    ) == ["2024-01-01", "2024-02-10"]
    assert_same_rows(
        stream.outbox.table(ingest.INGESTED_SHARES).select("rn"), [(1,), (2,)]
    )
    assert_same_rows(
        stream.outbox.table(ingest.QUARANTINED_SHARES).select("rn", "status"),
        [(3, "no_url")],
    )


def test_file_with_out_of_order_mtime_is_processed_exactly_once(harness, tmp_path):
    shares_path = write_rows(
        tmp_path / "shares.parquet",
        RELEASED_SHARES,
        [(1, START_EPOCH_SECONDS, 1, "u", "Ede")],
    )
    jobs = (
        ingest.ingest_shares,
        ingest.distinct_posts,
        partial(monitoring.track_link_accuracy, shares_path=shares_path),
    )
    for i, age in enumerate([0, 40 * SECONDS_PER_DAY, 0]):
        stream = harness(None)
        stream.numbers = count(i)
        stream.deliver(RAW_SHARES, share(i, 0), age=age).deliver(
            RAW_POSTS, post(i, 5), age=age
        )
        stream.deliver(
            RELEASED_POSTS, (i, START_EPOCH_SECONDS + 5, 1, "u", True, None, 5), age=age
        )
        for job in jobs:
            harness(job).run()

    assert_same_rows(
        stream.outbox.table(ingest.INGESTED_SHARES).select("rn"), [(0,), (1,), (2,)]
    )
    assert_same_rows(
        stream.outbox.store.read(ingest.DISTINCT_POSTS).select("t_id"),
        [(0,), (1,), (2,)],
    )
    assert_same_rows(
        stream.outbox.store.read(monitoring.DAILY_ACCURACY).select("posts", "tp"),
        [(3, 3)],
    )


def test_timestamp_in_wrong_unit_does_not_fail_ingestion(harness):
    timestamps = [
        START_EPOCH_SECONDS,
        START_EPOCH_SECONDS * 10**3,
        START_EPOCH_SECONDS * 10**6,
        -(2**63),
    ]
    stream = harness(ingest.ingest_shares)
    stream.deliver(
        RAW_SHARES,
        *(
            (rn, "c", "u", ts, None, None, None, datetime_at_offset(0))
            for rn, ts in enumerate(timestamps)
        ),
    ).run()
    ingested_df = stream.outbox.table(ingest.INGESTED_SHARES).selectExpr(
        "unix_tstamp", "year(share_day)"
    )
    assert_same_rows(ingested_df, zip(timestamps, [2024, 55969, None, None]))


def test_burst_on_unseen_article_is_spread_across_partitions(spark, harness, tmp_path):
    stream = harness(pairing.link_logs)
    stream.outbox = Outbox(spark, f"{tmp_path}/out")
    stream.deliver(RAW_SHARES, *(share(rn, 0, "rare") for rn in range(120)))
    stream.deliver(RAW_POSTS, *(post(t_id, 5, "rare") for t_id in range(120))).run()
    rows_per_file = (
        spark.read.parquet(f"{tmp_path}/out/links")
        .groupBy("_metadata.file_name")
        .count()
    )
    sizes = [row["count"] for row in rows_per_file.collect()]
    assert sum(sizes) == 120 * 120
    assert len(sizes) >= 4 and max(sizes) < 0.4 * sum(sizes)


def test_histogram_is_idempotent_on_batch_retry(spark, harness, configure):
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    stream = harness(pairing.track_intent_histogram)
    stream.deliver(RAW_SHARES, share(1, 0)).deliver(RAW_POSTS, post(1, 7)).run()
    stream.run_last_batch_again()
    stream.deliver(RAW_POSTS, post(1, 7, lag=50), post(2, 60)).run()
    assert_same_rows(
        pairing.read_current_histogram(stream.outbox), [(5, 1, 0, 1), (60, 1, 0, 1)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_daily_accuracy_is_idempotent_on_batch_retry(harness, tmp_path):
    shares_path = write_rows(
        tmp_path / "shares.parquet",
        RELEASED_SHARES,
        [(1, START_EPOCH_SECONDS, 1, "u", "Ede")],
    )
    stream = harness(partial(monitoring.track_link_accuracy, shares_path=shares_path))
    stream.deliver(
        RELEASED_POSTS, (1, START_EPOCH_SECONDS + 5, 1, "u", True, None, 5)
    ).run()
    stream.run_last_batch_again()
    stream.deliver(
        RELEASED_POSTS, (2, START_EPOCH_SECONDS + 6, 1, "u", False, None, 6)
    ).run()
    assert_same_rows(
        stream.outbox.store.read(monitoring.DAILY_ACCURACY),
        [(datetime_at_offset(0).date(), 2, 1, 1, 0, 2 / 3)],
    )


def test_rejects_model_with_unbounded_delay(harness):
    with pytest.raises(ValueError, match="any delay"):
        harness(partial(pairing.link_logs, model=CostModel(threshold=2))).run()
