"""Queries for labelled synthetic data generation and related experiments. Output is deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from afterclick.concurrency import run_concurrently
from afterclick.functions.draws import DEFAULT_SEED
from afterclick.jobs import experiments, generation
from afterclick.operators import synthesis
from afterclick.operators.delays import DelayProfile, false_delay_range
from afterclick.operators.ordering import add_row_index
from afterclick.operators.records import (
    union_shares_and_posts,
    select_share_identifiers,
)
from afterclick.operators.sampling import (
    cdf_intervals,
    frequency_table,
    random_split,
    sample_donors,
    shuffle_rows,
)
from afterclick.operators.synthesis import GeneratorConfig
from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import PAST_PAIRS, RAW_POSTS, RAW_SHARES, SYNTH_SHARES
from afterclick.sources.tables import read_table
from afterclick.sources.workspace import make_scratch_folder

# Correlated columns that are sampled from the same donor row, keyed by the donor ID column.
DONOR_GROUPS = {
    "article_rn": ["page_url", "unix_tstamp"],
    "reader_rn": ["domain_userid", "dvce_type", "os_family"],
    "city_rn": ["geo_city"],
}


def generate_dataset(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a labelled dataset from the raw logs and past pairs, and return the written shares and posts."""
    dataset = generation.generate_dataset(
        spark, data_dir, make_scratch_folder(spark, "dataset"), GeneratorConfig(seed)
    )
    return union_shares_and_posts(*dataset)


def generate_from_logs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a labelled dataset from the two raw logs only, using the delays and noise measured in them."""
    dataset = generation.generate_from_logs(
        spark, data_dir, make_scratch_folder(spark, "dataset"), GeneratorConfig(seed)
    )
    return union_shares_and_posts(*dataset)


def identifier_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative frequency tables used to resample device, URL, cookie and city."""
    identifiers = select_share_identifiers(
        read_table(spark, data_dir, RAW_SHARES)
    ).drop("time")
    value = coalesce(*(col(name).cast("string") for name in identifiers.columns)).alias(
        "val"
    )
    counts = frequency_table(identifiers, identifiers.columns).select(
        "identifier", value, "n"
    )
    return cdf_intervals(counts, ["val"], groups=["identifier"])


IDENTIFIER_FREQUENCY_TABLES_SQL = f"""
WITH {sql.SHARES_CTE},
counts AS (
    SELECT identifier, val, count(*) AS n
    FROM (
        SELECT unnest(['category', 'url', 'cookie', 'city']) AS identifier,
               unnest([category::VARCHAR, block, domain_userid, filled_city]) AS val
        FROM shares
    )
    GROUP BY ALL
)
SELECT *, (sum(n) OVER by_value)::BIGINT - n AS lo, (sum(n) OVER by_value)::BIGINT AS hi
FROM counts WINDOW by_value AS (PARTITION BY identifier ORDER BY val NULLS FIRST)
"""


def synthesize_shares(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate shares that preserve real timestamps and marginal distributions, but not attribute correlations."""
    return synthesis.synthesize_shares(
        read_table(spark, data_dir, RAW_SHARES), seed
    ).rows


def synthesize_true_posts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate posts that match stored synthetic shares, with realistic delays and mostly uninformative locations."""
    profile = DelayProfile.measure(
        read_table(spark, data_dir, PAST_PAIRS)
    ).require_signal()
    shares = add_row_index(read_table(spark, data_dir, SYNTH_SHARES), ["rn"])
    slots = synthesis.post_slots(spark, synthesis.true_post_count(shares.size))
    return synthesis.synthesize_true_posts(slots, shares, profile, seed)


def synthesize_false_posts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate non-matching posts with real posters' attributes and delays that reproduce the measured noise floor."""
    profile, shares, poster_marginals = run_concurrently(
        spark,
        lambda: DelayProfile.measure(read_table(spark, data_dir, PAST_PAIRS)),
        lambda: add_row_index(read_table(spark, data_dir, SYNTH_SHARES), ["rn"]),
        lambda: synthesis.compute_poster_marginals(
            read_table(spark, data_dir, RAW_POSTS)
        ),
    )
    count = shares.size - synthesis.true_post_count(shares.size)
    delay_range = false_delay_range(count, profile.noise_floor)
    return synthesis.synthesize_false_posts(
        synthesis.post_slots(spark, count), shares, poster_marginals, delay_range, seed
    )


def split_post_slots(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the distinct post IDs into true and false slots with exact split sizes."""
    shuffled = shuffle_rows(
        read_table(spark, data_dir, RAW_POSTS).select("t_id").distinct(), "t_id", seed
    )
    true_count = synthesis.true_post_count(shuffled.size)
    return random_split(shuffled, true_count, shuffled.size - true_count)


def sample_donor_groups(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate shares by sampling correlated columns (URL and time, cookie and device) from the same donor row."""
    sampled_columns = [
        column for columns in DONOR_GROUPS.values() for column in columns
    ]
    donors = add_row_index(
        read_table(spark, data_dir, RAW_SHARES).select("rn", *sampled_columns), ["rn"]
    )
    # Join the widest columns last so that the other lookups do not reshuffle them.
    groups = {
        donor: [col("rn").alias(donor), *DONOR_GROUPS[donor]]
        for donor in reversed(DONOR_GROUPS)
    }
    slots = spark.range(1, donors.size + 1).toDF("sample_id")
    return sample_donors(slots, donors, groups, "sample_id", seed).select(
        "sample_id", *DONOR_GROUPS, *sampled_columns
    )


def run_experiment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate, write and reload a dataset, then evaluate both classifiers on it."""
    return experiments.run_experiment(
        spark, data_dir, make_scratch_folder(spark, "experiment"), GeneratorConfig(seed)
    )


def repeat_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the experiment across seeds, match fractions and corruption rates to check the model ranking is stable."""
    return experiments.repeat_experiment(spark, data_dir)
