"""Candidate pair statistics for URL blocking and alternative blocking schemes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from afterclick.functions.draws import DEFAULT_SEED
from afterclick.functions.numbers import floor_div, total
from afterclick.functions.times import DAY
from afterclick.jobs.generation import build_pair_table
from afterclick.jobs.inputs import log_paths, read_labelled, read_logs
from afterclick.models import COST, PLAUSIBLE_BAND
from afterclick.operators.census import count_labelled_pairs
from afterclick.operators.linking import compare_pairs
from afterclick.operators.pair_sampling import estimate_delay_percentiles, sample_pairs
from afterclick.operators.records import conform_raw_posts, conform_raw_shares
from afterclick.operators.reshaping import (
    explode_cases,
    row_counts,
    union_by_name,
    with_empty_groups,
)
from afterclick.operators.sketches import find_heavy_hitters
from afterclick.operators.timelines import summarize_blocks
from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES
from afterclick.sources.tables import read_table
from afterclick.sources.workspace import checkpoint, make_scratch_folder

PAIR_SAMPLE_SIZE = 10_000
PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def build_blocked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log pairs spanning the control and plausible bands to a pair table for the data generator."""
    return build_pair_table(
        spark, *log_paths(data_dir), f"{make_scratch_folder(spark, 'pairs')}/pairs"
    )


BUILD_BLOCKED_PAIRS_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}
SELECT rn, t_id, block AS page_url, unix_tstamp, d AS t_intent_time, sign(d) * (abs(d) // 5 * 5) AS bucket,
       CASE WHEN d >= 0 THEN 'plausible' WHEN d <= -10 THEN 'control' ELSE 'neither' END AS delay_class
FROM pairs WHERE d BETWEEN -605 AND 1200
"""


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and delay range of each block, without applying a time limit."""
    blocks = checkpoint(summarize_blocks(*read_labelled(spark, data_dir)))
    return blocks.withColumn(
        "pair_fraction", col("pairs") / blocks.agg(F.sum("pairs")).scalar()
    )


BLOCK_SUMMARY_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT synth_page_url AS page_url, count(DISTINCT rn) AS shares, count(DISTINCT post_id) AS posts, count(*) AS pairs,
       count(*) FILTER (d > 0) AS forward_pairs, min(d) AS min_intent_time, max(d) AS max_intent_time,
       count(*) / sum(count(*)) OVER () AS pair_fraction
FROM pairs GROUP BY synth_page_url
"""


def compare_blocking_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five blocking schemes by the candidate pairs they generate and the true pairs they retain."""
    shares, posts = read_labelled(spark, data_dir)

    # Three schemes are equi-joins on URL and an extra key, so their candidate counts are products of row counts.
    def build_extra_keys(side: str) -> dict:
        return {
            "url": lit(0),
            "url_device": col(f"{side}_category"),
            "url_day": floor_div(f"{side}_time", DAY),
        }

    share_keys = build_extra_keys("share")
    post_keys = build_extra_keys("post")
    keyed_records = union_by_name(
        shares.select(
            "page_url",
            explode_cases("scheme", share_keys, "key"),
            lit(1).alias("share"),
        ),
        posts.select(
            "page_url", explode_cases("scheme", post_keys, "key"), lit(1).alias("post")
        ),
    ).dropna(subset=["page_url", "key"])
    key_counts = keyed_records.groupBy("scheme", "page_url", "key").agg(
        expr("count(share) * count(post) AS candidates")
    )

    # The other two use time bands. A single join yields their candidate counts and the true pairs for all five.
    band_filters = {
        "url_1200": PLAUSIBLE_BAND.holds(),
        "url_300": COST.time_band.holds(),
    }
    scheme_filters = {
        scheme: key == post_keys[scheme] for scheme, key in share_keys.items()
    } | band_filters
    band_counts = count_labelled_pairs(
        shares,
        posts,
        PLAUSIBLE_BAND,
        [condition.alias(scheme) for scheme, condition in scheme_filters.items()],
    )
    band_counts = band_counts.unpivot(
        ["pairs", "is_true"], list(scheme_filters), "scheme", "kept"
    ).filter("kept")
    band_counts = band_counts.withColumn(
        "candidates", when(band_counts.scheme.isin(*band_filters), band_counts.pairs)
    )

    counts = with_empty_groups(
        union_by_name(key_counts, band_counts),
        [(scheme,) for scheme in scheme_filters],
        "scheme string",
    )
    counts = counts.groupBy("scheme").agg(
        total("candidates").alias("candidates"),
        total("pairs", col("is_true")).alias("true_kept"),
    )
    cross_join_size = (
        row_counts(shares).scalar().cast("double") * row_counts(posts).scalar()
    )
    return counts.select(
        "*",
        try_divide("true_kept", F.max("true_kept").over(Window.partitionBy())).alias(
            "completeness"
        ),
        try_divide("true_kept", "candidates").alias("quality"),
        try_divide("candidates", cross_join_size).alias("kept_fraction"),
    )


COMPARE_BLOCKING_SCHEMES_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
kept AS (
    SELECT 'url' AS scheme, is_true FROM pairs
    UNION ALL SELECT 'url_device', is_true FROM pairs WHERE dev = 1
    UNION ALL SELECT 'url_day', is_true FROM pairs WHERE floor(unix_tstamp / 86400) = floor(t_unix_tstamp / 86400)
    UNION ALL SELECT 'url_1200', is_true FROM pairs WHERE d BETWEEN 0 AND 1200
    UNION ALL SELECT 'url_300', is_true FROM pairs WHERE d > 0 AND d < 300
)
SELECT scheme, count(is_true) AS candidates, count(*) FILTER (is_true) AS true_kept,
       count(*) FILTER (is_true) / nullif((SELECT count(*) FROM pairs WHERE is_true), 0) AS completeness,
       count(*) FILTER (is_true) / nullif(count(is_true), 0) AS quality,
       count(is_true) / nullif((SELECT count(*) FROM synth_shares) * (SELECT count(*) FROM synth_posts), 0)
           AS kept_fraction
FROM unnest(['url', 'url_device', 'url_day', 'url_1200', 'url_300']) schemes(scheme) LEFT JOIN kept USING (scheme)
GROUP BY scheme
"""


def sample_blocked_pairs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample uniformly from all blocked pairs, for estimating chance agreement or for manual review."""
    pairs = compare_pairs(
        sample_pairs(*read_labelled(spark, data_dir), PAIR_SAMPLE_SIZE, seed)
    )
    return pairs.select(
        "draw_id", "rn", "post_id", "t_intent_time", "score_location", "score_device"
    )


def approx_intent_quantiles(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate signed delay percentiles over all blocked pairs, showing how few fall within any time band."""
    return estimate_delay_percentiles(*read_logs(spark, data_dir), PERCENTS, seed)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs, cookies and accounts in at least 0.5% of their log's rows, indicating block skew or likely bots."""
    shares = conform_raw_shares(read_table(spark, data_dir, RAW_SHARES)).selectExpr(
        "page_url AS share_url", "cookie"
    )
    posts = conform_raw_posts(read_table(spark, data_dir, RAW_POSTS)).selectExpr(
        "page_url AS post_url", "account"
    )
    return union_by_name(find_heavy_hitters(shares), find_heavy_hitters(posts))
