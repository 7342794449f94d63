"""Generate a labelled synthetic dataset from the private logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from afterclick.concurrency import run_concurrently
from afterclick.functions.times import bucket_seconds
from afterclick.jobs.inputs import read_logs, read_logs_from_paths
from afterclick.models import CONTROL_BAND, OBSERVED_BAND, PLAUSIBLE_BAND
from afterclick.operators.blocking import Blocking, block_pairs
from afterclick.operators.census import count_pairs
from afterclick.operators.delays import DelayProfile, NoSignalError
from afterclick.operators.records import LinkageDataset
from afterclick.operators.synthesis import (
    GeneratorConfig,
    compute_poster_marginals,
    require_posters,
    synthesize_posts,
    synthesize_shares,
)
from afterclick.sources import files
from afterclick.sources.schemas import (
    GENERATED_POSTS,
    PAST_PAIRS,
    RAW_POSTS,
    RAW_SHARES,
    SYNTH_SHARES,
    Layout,
)
from afterclick.sources.tables import read_table, scan_parquet, table_path, write_table


def generate_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: GeneratorConfig = GeneratorConfig(),
    pairs_path: str | None = None,
    single_file: bool = False,
) -> LinkageDataset:
    """Overwrite `synth_shares` and `synth_posts` in `output_dir` and return the written tables.

    Delays are learned from the table at `pairs_path`, falling back to `past_pairs` in `input_dir` and then to the
    raw logs. All inputs are validated before the first write, and posts are sampled from the stored shares.
    Sampling is deterministic for a given seed, so rerunning an interrupted job repairs the output.
    """
    return _generate_dataset(
        spark,
        input_dir,
        output_dir,
        config,
        measure_delays(spark, input_dir, pairs_path),
        single_file,
    )


def generate_from_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: GeneratorConfig = GeneratorConfig(),
    single_file: bool = False,
) -> LinkageDataset:
    """Like `generate_dataset`, but estimate delays and noise from the raw logs even if `past_pairs` exists."""
    return _generate_dataset(
        spark,
        input_dir,
        output_dir,
        config,
        _measure_delays_from_logs(spark, input_dir),
        single_file,
    )


def measure_delays(
    spark: SparkSession, input_dir: str, pairs_path: str | None = None
) -> DelayProfile:
    """Compute the delay profile from `pairs_path`, falling back to `past_pairs` in `input_dir`, then the raw logs."""
    if pairs_path is None and not files.exists(
        spark, table_path(input_dir, PAST_PAIRS)
    ):
        return _measure_delays_from_logs(spark, input_dir)
    return DelayProfile.measure(
        scan_parquet(spark, pairs_path or table_path(input_dir, PAST_PAIRS), PAST_PAIRS)
    )


def _measure_delays_from_logs(spark: SparkSession, input_dir: str) -> DelayProfile:
    """Compute the delay profile from pair counts without storing the pairs. Hot URLs are pre-aggregated per second."""
    shares, posts = read_logs(spark, input_dir)
    shares = shares.select("page_url", "share_time")
    posts = posts.select("page_url", "post_time")
    profile = DelayProfile.measure(
        count_pairs(shares, posts, Blocking(OBSERVED_BAND), ["t_intent_time"]), "pairs"
    )
    for log_name, log_df in (("share", shares), ("post", posts)):
        if not profile.matches and log_df.isEmpty():
            raise NoSignalError(
                f"delays cannot be measured, because the {log_name} log is empty"
            )
    return profile


def _generate_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: GeneratorConfig,
    profile: DelayProfile,
    single_file: bool,
) -> LinkageDataset:
    raw_shares = read_table(spark, input_dir, RAW_SHARES)
    raw_posts = read_table(spark, input_dir, RAW_POSTS)
    profile.require_signal()
    shares, poster_marginals = run_concurrently(
        spark,
        lambda: synthesize_shares(raw_shares, config.seed),
        lambda: compute_poster_marginals(raw_posts),
    )
    _, false_post_count = config.post_counts(shares.size)
    require_posters(poster_marginals, false_post_count)

    def write_output(df: DataFrame, layout: Layout, *sort_cols: str) -> DataFrame:
        return write_table(
            layout.require(df),
            table_path(output_dir, layout),
            sort_cols if single_file else None,
        )

    stored_shares = shares._replace(rows=write_output(shares.rows, SYNTH_SHARES, "rn"))
    posts = synthesize_posts(stored_shares, poster_marginals, profile, config)
    return LinkageDataset(
        stored_shares.rows,
        write_output(posts, GENERATED_POSTS, "t_unix_tstamp", "post_id"),
    )


def build_pair_table(
    spark: SparkSession, shares_path: str, posts_path: str, output_path: str
) -> DataFrame:
    """Overwrite `output_path` with the logs' control and plausible pairs, for use as the generator's `pairs_path`."""
    delay_class = (
        when(PLAUSIBLE_BAND.holds(), "plausible")
        .when(CONTROL_BAND.holds(), "control")
        .otherwise("neither")
    )
    pairs = block_pairs(
        *read_logs_from_paths(spark, shares_path, posts_path), OBSERVED_BAND
    ).select(
        "rn",
        col("post_id").alias("t_id"),
        "page_url",
        col("share_time").alias("unix_tstamp"),
        "t_intent_time",
        bucket_seconds("t_intent_time").alias("bucket"),
        delay_class.alias("delay_class"),
    )
    return write_table(pairs, output_path)
