"""Individual steps of synthetic data generation, exposed to inspect intermediate results on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from afterclick.functions import draws, times
from afterclick.functions.draws import DEFAULT_SEED
from afterclick.models import CONTROL_BAND, OBSERVED_BAND, PLAUSIBLE_BAND
from afterclick.operators import delays, ordering, records, sampling, synthesis
from afterclick.operators.reshaping import row_counts
from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import (
    PAST_PAIRS,
    RAW_POSTS,
    RAW_SHARES,
    SYNTH_POSTS,
    SYNTH_SHARES,
)
from afterclick.sources.tables import read_table, write_table
from afterclick.sources.workspace import make_scratch_folder


def _read_cleaned_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_shares(read_table(spark, data_dir, RAW_SHARES))


def _count_share_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return sampling.frequency_table(
        _read_cleaned_shares(spark, data_dir), [column]
    ).drop("identifier")


def write_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned shares to a Parquet table and read them back."""
    return write_table(
        _read_cleaned_shares(spark, data_dir),
        f"{make_scratch_folder(spark, 'cleaned')}/shares",
    )


WRITE_DATASET_SQL = f"""
WITH {sql.SHARES_CTE}
SELECT rn, domain_userid, block AS page_url, unix_tstamp, category AS browser_category, filled_city AS geo_city
FROM shares
"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each share's city, replacing nulls with a placeholder that can be counted and sampled."""
    return records.fill_missing(
        read_table(spark, data_dir, RAW_SHARES), "geo_city"
    ).select("rn", "geo_city")


FILL_MISSING_SQL = (
    "SELECT rn, coalesce(geo_city, 'No City') AS geo_city FROM raw_shares"
)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shares per cookie."""
    return _count_share_values(spark, data_dir, "domain_userid")


FREQUENCY_TABLE_SQL = "SELECT domain_userid, count(*) AS n FROM raw_shares GROUP BY ALL"


def cumulative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of shares by city, in alphabetical order."""
    return sampling.cumulative_count(
        _count_share_values(spark, data_dir, "geo_city"), ["geo_city"]
    )


CUMULATIVE_COUNT_SQL = f"""
WITH {sql.SHARES_CTE}
SELECT filled_city AS geo_city, count(*) AS n, (sum(count(*)) OVER (ORDER BY filled_city))::BIGINT AS hi
FROM shares GROUP BY filled_city
"""


def cdf_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's cumulative count interval for inverse CDF sampling."""
    return sampling.cdf_intervals(
        _count_share_values(spark, data_dir, "page_url"), ["page_url"]
    )


CDF_INTERVALS_SQL = f"""
WITH {sql.SHARES_CTE}, counts AS (SELECT block AS page_url, count(*) AS n FROM shares GROUP BY block)
SELECT *, (sum(n) OVER by_url)::BIGINT - n AS lo, (sum(n) OVER by_url)::BIGINT AS hi
FROM counts WINDOW by_url AS (ORDER BY page_url NULLS FIRST)
"""


def random_index(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a reproducible random index for each share, uniform from 1 to the number of shares."""
    shares = read_table(spark, data_dir, RAW_SHARES)
    return shares.select(
        "rn", draws.random_index("rn", shares.count(), seed, "article").alias("draw")
    )


def range_join(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Join each random index to the article whose CDF interval contains it."""
    article_marginals = sampling.Marginals.of(
        _read_cleaned_shares(spark, data_dir), ["page_url"]
    )
    return article_marginals.look_up(
        random_index(spark, data_dir, seed), "page_url", "draw", "synth_page_url"
    )


def resample_column(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample the city of each cleaned share to make it independent of the user, keeping the other columns."""
    return sampling.resample_column(
        _read_cleaned_shares(spark, data_dir), "geo_city", "rn", seed
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real share timestamps with the consecutive row numbers assigned to synthetic shares."""
    return synthesis.index_share_times(read_table(spark, data_dir, RAW_SHARES)).rows


ROW_INDEX_SQL = "SELECT unix_tstamp, row_number() OVER (ORDER BY unix_tstamp NULLS FIRST) AS rn FROM raw_shares"


def lookup_by_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each synthetic share to the previous one by row index, which tolerates gaps in `rn`."""
    shares = ordering.add_row_index(
        read_table(spark, data_dir, SYNTH_SHARES).select("rn", "unix_tstamp"), ["rn"]
    )
    previous_cols = [
        col("rn").alias("previous_rn"),
        col("unix_tstamp").alias("previous_tstamp"),
    ]
    return sampling.lookup_by_row_index(
        shares.rows, shares, col(shares.index) - 1, previous_cols
    ).drop(shares.index)


LOOKUP_BY_ROW_INDEX_SQL = """
SELECT rn, unix_tstamp, lag(rn) OVER by_rn AS previous_rn, lag(unix_tstamp) OVER by_rn AS previous_tstamp
FROM synth_shares WINDOW by_rn AS (ORDER BY rn) QUALIFY previous_rn IS NOT NULL
"""


def sample_donors(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Attach the URL and timestamp of a random synthetic share to each labelled post as a negative control."""
    shares = ordering.add_row_index(read_table(spark, data_dir, SYNTH_SHARES), ["rn"])
    posts = read_table(spark, data_dir, SYNTH_POSTS).select("post_id")
    return sampling.sample_donors(
        posts,
        shares,
        {"decoy": ["rn", "synth_page_url", "unix_tstamp"]},
        "post_id",
        seed,
    )


def random_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly permute the post labels, preserving class counts, to create a no-signal control."""
    posts = read_table(spark, data_dir, SYNTH_POSTS)
    true_post_count = posts.filter("true_match").count()
    shuffled = sampling.shuffle_rows(posts.select("post_id"), "post_id", seed)
    return sampling.random_split(
        shuffled, true_post_count, shuffled.size - true_post_count
    )


def filter_intent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter historical pairs to those with a plausible delay."""
    return delays.filter_intent_window(
        read_table(spark, data_dir, PAST_PAIRS), PLAUSIBLE_BAND
    )


FILTER_INTENT_WINDOW_SQL = (
    "SELECT * FROM past_pairs WHERE t_intent_time BETWEEN 0 AND 1200"
)


def shift_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the post timestamp (share timestamp plus delay) to each historical pair."""
    pairs = read_table(spark, data_dir, PAST_PAIRS)
    return pairs.withColumn(
        "t_unix_tstamp", times.shift_timestamp("unix_tstamp", "t_intent_time")
    )


SHIFT_TIMESTAMP_SQL = (
    "SELECT *, unix_tstamp + t_intent_time AS t_unix_tstamp FROM past_pairs"
)


def bucket_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical pairs per five-second bucket, including negative delays, to check for uniform noise."""
    pairs = delays.filter_intent_window(
        read_table(spark, data_dir, PAST_PAIRS), OBSERVED_BAND
    )
    return pairs.groupBy(times.bucket_seconds("t_intent_time").alias("bucket")).agg(
        count("*").alias("n")
    )


BUCKET_SECONDS_SQL = """
SELECT trunc(t_intent_time / 5)::BIGINT * 5 AS bucket, count(*) AS n
FROM past_pairs WHERE t_intent_time BETWEEN -605 AND 1200 GROUP BY bucket
"""


def intent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible historical pairs per delay bucket, including coincidental pairs."""
    return delays.intent_histogram(filter_intent_window(spark, data_dir))


INTENT_HISTOGRAM_SQL = f"WITH {sql.PAST_HISTOGRAM_SQL} SELECT bucket, n FROM histogram"


def noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical pairs in the negative-delay control band and estimate coincidental pairs per bucket."""
    control_counts = row_counts(
        delays.filter_intent_window(
            read_table(spark, data_dir, PAST_PAIRS), CONTROL_BAND
        ),
        "control_pairs",
    )
    return control_counts.withColumn("noise_floor", delays.noise_floor("control_pairs"))


NOISE_FLOOR_SQL = """
SELECT count(*) AS control_pairs, count(*) // 120 AS noise_floor
FROM past_pairs WHERE t_intent_time BETWEEN -605 AND -10
"""


def denoise_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets above the noise floor, with the probability of sampling each as a true post's delay."""
    histogram = delays.denoise_histogram(
        delays.intent_histogram(read_table(spark, data_dir, PAST_PAIRS))
    )
    return histogram.filter("reduced > 0").selectExpr(
        "bucket", "reduced", "reduced / matches AS chance"
    )


DENOISE_HISTOGRAM_SQL = f"""
WITH {sql.PAST_HISTOGRAM_SQL} SELECT bucket, reduced, reduced / matches AS chance FROM histogram WHERE reduced > 0
"""


def false_delay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored false posts' maximum delay and their expected delay range at the current noise floor."""
    false_posts = read_table(spark, data_dir, SYNTH_POSTS).filter("NOT true_match")
    false_post_stats = false_posts.agg(
        count("*").alias("false_posts"), F.max("r_intent_time").alias("longest_delay")
    )
    noise_per_bucket = noise_floor(spark, data_dir).select("noise_floor").scalar()
    return false_post_stats.withColumn(
        "false_delay_range", delays.false_delay_range("false_posts", noise_per_bucket)
    )


FALSE_DELAY_RANGE_SQL = f"""
SELECT count(*) AS false_posts, max(r_intent_time) AS longest_delay,
       coalesce(5 * count(*) // (SELECT nullif(noise_floor, 0) FROM ({NOISE_FLOOR_SQL})), 1200) AS false_delay_range
FROM synth_posts WHERE NOT true_match
"""


def sample_intent_time(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a delay from the denoised histogram for each synthetic share."""
    profile = delays.DelayProfile.measure(read_table(spark, data_dir, PAST_PAIRS))
    return synthesis.sample_intent_time(
        read_table(spark, data_dir, SYNTH_SHARES).select("rn"), profile, "rn", seed
    )


def corrupt_location(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each synthetic share's city with a noisy post location generated from it."""
    location = synthesis.corrupt_location("synth_geo_city", "rn", seed).alias(
        "t_synth_location"
    )
    return read_table(spark, data_dir, SYNTH_SHARES).select(
        "rn", "synth_geo_city", location
    )


def union_posts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a new set of true and false posts for the stored synthetic shares."""
    profile = delays.DelayProfile.measure(read_table(spark, data_dir, PAST_PAIRS))
    shares = ordering.add_row_index(read_table(spark, data_dir, SYNTH_SHARES), ["rn"])
    poster_marginals = synthesis.compute_poster_marginals(
        read_table(spark, data_dir, RAW_POSTS)
    )
    return synthesis.synthesize_posts(
        shares, poster_marginals, profile, synthesis.GeneratorConfig(seed)
    )
