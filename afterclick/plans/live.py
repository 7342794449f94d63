"""Streaming jobs replayed over the stored logs, restarting between batches. Each query returns the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import (
    RAW_POSTS,
    RAW_SHARES,
    RELEASED_POSTS,
    RELEASED_SHARES,
    Layout,
)
from afterclick.sources.tables import read_table, table_path
from afterclick.sources.workspace import make_scratch_folder
from afterclick.streaming import ingest, monitoring, pairing
from afterclick.streaming.feeds import Outbox
from afterclick.streaming.replay import StreamJob, replay


def _replay_logs(
    spark: SparkSession, data_dir: str, job: StreamJob, *layouts: Layout
) -> Outbox:
    logs = {layout.name: read_table(spark, data_dir, layout) for layout in layouts}
    return replay(logs, job, make_scratch_folder(spark, "replay"))


def _replay_join(spark: SparkSession, data_dir: str, job: StreamJob) -> Outbox:
    # Lanes replicate records for every article, so use the live job's lane count rather than the partition count.
    return _replay_logs(
        spark, data_dir, partial(job, lanes=pairing.Lanes()), RAW_SHARES, RAW_POSTS
    )


TIMELY_SQL = f"""
{sql.SHARES_CTE}, {sql.POSTS_CTE},
timely_shares AS (
    SELECT * FROM shares WHERE epoch_us(loaded_at) - unix_tstamp::HUGEINT * 1000000 BETWEEN 0 AND 86400000000
),
timely_fetches AS (
    SELECT * FROM fetches WHERE epoch_us(fetched_at) - t_unix_tstamp::HUGEINT * 1000000 BETWEEN 0 AND 86400000000
),
timely_pairs AS (SELECT *, {sql.LOG_COMPARISON_SQL} FROM timely_shares JOIN timely_fetches USING (block))"""


def stream_ingest_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the share stream, returning the union of the date-partitioned and quarantine tables."""
    sink = _replay_logs(spark, data_dir, ingest.ingest_shares, RAW_SHARES)
    return sink.table(ingest.INGESTED_SHARES).union(
        sink.table(ingest.QUARANTINED_SHARES)
    )


STREAM_INGEST_SHARES_SQL = f"""
WITH {sql.SHARES_CTE}
SELECT rn, CASE WHEN block IS NULL THEN 'no_url' WHEN unix_tstamp IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       make_timestamp(unix_tstamp * 1000000)::DATE AS share_day, unix_tstamp, domain_userid, block AS page_url,
       category, filled_city AS geo_city
FROM shares
"""


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream, keeping the first fetched version of each post."""
    return _replay_logs(spark, data_dir, ingest.distinct_posts, RAW_POSTS).store.read(
        ingest.DISTINCT_POSTS
    )


STREAM_DISTINCT_POSTS_SQL = """
SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY fetched_at) = 1
"""


def stream_link_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link on-time shares and posts with a stream-stream join."""
    return _replay_join(spark, data_dir, pairing.link_logs).table(pairing.LIVE_LINKS)


STREAM_LINK_LOGS_SQL = f"""
WITH {TIMELY_SQL}
SELECT DISTINCT rn, t_id, d AS t_intent_time, block AS page_url FROM timely_pairs WHERE {sql.cost_rule_sql()}
"""


def stream_abandoned_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time shares with no post of the same article in the following twenty minutes."""
    return _replay_join(spark, data_dir, pairing.abandoned_shares).table(
        pairing.ABANDONED_SHARES
    )


STREAM_ABANDONED_SHARES_SQL = f"""
WITH {TIMELY_SQL}
SELECT rn, block AS page_url, unix_tstamp FROM timely_shares
WHERE block IS NOT NULL AND rn NOT IN (SELECT rn FROM timely_pairs WHERE d BETWEEN 0 AND 1200)
"""


def stream_intent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denoised delay histogram, updated incrementally from the share and post streams."""
    return pairing.read_current_histogram(
        _replay_join(spark, data_dir, pairing.track_intent_histogram)
    )


STREAM_INTENT_HISTOGRAM_SQL = f"""
WITH {TIMELY_SQL}, {sql.denoised_histogram_sql("(SELECT DISTINCT rn, t_id, d FROM timely_pairs)")}
SELECT bucket, n, noise_floor, reduced FROM histogram
"""


def stream_crowded_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute sliding windows in which an article has too many shares to distinguish by timestamp."""
    return _replay_logs(spark, data_dir, monitoring.crowded_articles, RAW_SHARES).table(
        monitoring.CROWDED_WINDOWS
    )


STREAM_CROWDED_ARTICLES_SQL = f"""
WITH {TIMELY_SQL}
SELECT block AS page_url, (floor(unix_tstamp / 300)::BIGINT - back) * 300 AS window_start, count(*) AS shares,
       count(DISTINCT domain_userid) AS cookies
FROM timely_shares, range(2) steps(back) WHERE block IS NOT NULL GROUP BY block, window_start HAVING count(*) >= 5
"""


def stream_link_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cost model's daily accuracy by joining the labelled post stream to the stored shares."""
    job = partial(
        monitoring.track_link_accuracy,
        shares_path=table_path(data_dir, RELEASED_SHARES),
    )
    return _replay_logs(spark, data_dir, job, RELEASED_POSTS).store.read(
        monitoring.DAILY_ACCURACY
    )


STREAM_LINK_ACCURACY_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT *, {sql.F1_SQL} AS f1
FROM (
    SELECT make_timestamp(t_unix_tstamp * 1000000)::DATE AS post_day, count(DISTINCT post_id) AS posts, {sql.OUTCOME_COUNTS_SQL}
    FROM synth_posts
    LEFT JOIN (SELECT post_id, is_true, cost_links AS linked FROM pairs WHERE is_true OR cost_links) USING (post_id)
    WHERE t_unix_tstamp IS NOT NULL GROUP BY post_day
)
"""
