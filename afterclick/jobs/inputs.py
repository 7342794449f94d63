"""Readers that validate raw logs and datasets and conform them to the linkage schema."""

from pyspark.sql import SparkSession

from afterclick.concurrency import run_concurrently
from afterclick.operators.records import (
    LinkageDataset,
    conform_latest_posts,
    conform_labelled_posts,
    conform_labelled_shares,
    conform_raw_shares,
    conform_unlabelled_posts,
)
from afterclick.sources.schemas import (
    RAW_POSTS,
    RAW_SHARES,
    RELEASED_POSTS,
    RELEASED_SHARES,
    UNLABELLED_POSTS,
)
from afterclick.sources.tables import scan_parquet, table_path


def read_logs_from_paths(
    spark: SparkSession, shares_path: str, posts_path: str, aligned: bool = True
) -> LinkageDataset:
    """Read all logged shares and the latest fetch of each post."""
    shares, posts = run_concurrently(
        spark,
        lambda: conform_raw_shares(scan_parquet(spark, shares_path, RAW_SHARES)),
        lambda: conform_latest_posts(
            scan_parquet(spark, posts_path, RAW_POSTS), aligned
        ),
    )
    return LinkageDataset(shares, posts)


def read_labelled_from_paths(
    spark: SparkSession, shares_path: str, posts_path: str
) -> LinkageDataset:
    """Read a labelled dataset. User ids are never read, so they are optional."""
    shares, posts = run_concurrently(
        spark,
        lambda: conform_labelled_shares(
            scan_parquet(spark, shares_path, RELEASED_SHARES)
        ),
        lambda: conform_labelled_posts(scan_parquet(spark, posts_path, RELEASED_POSTS)),
    )
    return LinkageDataset(shares, posts)


def read_linkage_inputs(
    spark: SparkSession, shares_path: str, posts_path: str
) -> LinkageDataset:
    """Read raw logs or a labelled or unlabelled dataset, detecting the format from the post id column."""
    source_posts = spark.read.parquet(posts_path)
    if "t_id" in source_posts.columns:
        return read_logs_from_paths(spark, shares_path, posts_path)
    shares = conform_labelled_shares(scan_parquet(spark, shares_path, RELEASED_SHARES))
    return LinkageDataset(
        shares, conform_unlabelled_posts(UNLABELLED_POSTS.require(source_posts))
    )


def log_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, RAW_SHARES), table_path(data_dir, RAW_POSTS)


def labelled_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, RELEASED_SHARES), table_path(data_dir, RELEASED_POSTS)


def read_logs(
    spark: SparkSession, data_dir: str, aligned: bool = True
) -> LinkageDataset:
    return read_logs_from_paths(spark, *log_paths(data_dir), aligned)


def read_labelled(spark: SparkSession, data_dir: str) -> LinkageDataset:
    return read_labelled_from_paths(spark, *labelled_paths(data_dir))
