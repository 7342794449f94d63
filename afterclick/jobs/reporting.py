"""Pre-aggregated summaries that can be queried without rescanning the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from afterclick.operators.records import conform_raw_posts, conform_raw_shares
from afterclick.operators.sketches import build_audience_sketches, estimate_audience
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES
from afterclick.sources.tables import scan_parquet, write_table


def summarize_audience(
    spark: SparkSession, shares_path: str, posts_path: str, output_dir: str
) -> DataFrame:
    """Overwrite `monthly_sketches` and return each article's estimated audience per month and overall ('all')."""
    shares = conform_raw_shares(scan_parquet(spark, shares_path, RAW_SHARES))
    fetched_posts = conform_raw_posts(scan_parquet(spark, posts_path, RAW_POSTS))
    sketches = write_table(
        build_audience_sketches(shares, fetched_posts), f"{output_dir}/monthly_sketches"
    )
    return estimate_audience(
        sketches, substring_index(sketches.month.cast("string"), "-", 2), lit("all")
    )
