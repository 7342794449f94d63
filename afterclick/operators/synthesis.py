"""Generate labelled synthetic shares and posts that preserve the distributions of the real logs.

The output is not anonymised: share times, cookies and accounts are real values. Release a dataset only
without its user IDs, and after a disclosure check.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from afterclick.concurrency import run_concurrently
from afterclick.functions.cleaning import post_device_category
from afterclick.functions.draws import DEFAULT_SEED, random_bernoulli, random_index
from afterclick.functions.numbers import ColumnOrNumber, as_column
from afterclick.functions.times import shift_timestamp
from afterclick.operators.delays import DelayProfile, false_delay_range
from afterclick.operators.ordering import IndexedTable, add_row_index
from afterclick.operators.records import clean_shares
from afterclick.operators.sampling import Marginals, lookup_by_row_index, range_join
from afterclick.sources.schemas import SYNTH_POSTS, SYNTH_SHARES
from afterclick.sources.tables import create_local_table

# The fraction of posts that originate from a share, and the rate at which their location is only the country.
MATCH_FRACTION = 0.3
CORRUPTION_RATE = 0.805
GENERIC_LOCATION = "Nederland"

# Map each synthetic column to the cleaned source column it is sampled from.
SHARE_ATTRIBUTES = {
    "synth_domain_userid": "domain_userid",
    "synth_browser_category": "browser_category",
    "synth_page_url": "page_url",
    "synth_geo_city": "geo_city",
}
POSTER_ATTRIBUTES = {
    "t_synth_domain_userid": "t_user_anonymized",
    "t_synth_browser_category": "t_browser_category",
    "t_synth_location": "user_location",
}
POST_VALUES = ["source_rn", *SYNTH_POSTS.without("post_id").columns]


def true_post_count(posts: int, match_fraction: float = MATCH_FRACTION) -> int:
    """Return the number of true posts, rounded down using exact arithmetic to avoid floating-point error."""
    return math.floor(posts * Fraction(str(match_fraction)))


@dataclass(frozen=True)
class GeneratorConfig:
    """Generator settings. By default there are as many posts as shares, and `match_fraction` of them are true."""

    seed: int = DEFAULT_SEED
    true_posts: int | None = None
    false_posts: int | None = None
    match_fraction: float = MATCH_FRACTION
    corruption_rate: float = CORRUPTION_RATE

    def __post_init__(self) -> None:
        if not (0 <= self.match_fraction <= 1 and 0 <= self.corruption_rate <= 1):
            raise ValueError(
                "the match fraction and the corruption rate must lie between 0 and 1"
            )
        if min(self.true_posts or 0, self.false_posts or 0) < 0:
            raise ValueError("post counts cannot be negative")

    def post_counts(self, shares: int) -> tuple[int, int]:
        """Return the numbers of true and false posts to generate for the given share count."""
        true_count = (
            true_post_count(shares, self.match_fraction)
            if self.true_posts is None
            else self.true_posts
        )
        false_count = (
            max(shares - true_count, 0)
            if self.false_posts is None
            else self.false_posts
        )
        if shares == 0 and true_count + false_count > 0:
            raise ValueError(
                "every post is derived from a share, but the share log is empty"
            )
        return true_count, false_count


def index_share_times(raw_shares: DataFrame) -> IndexedTable:
    """Return the real share timestamps, reindexed in chronological order as `rn`."""
    times = add_row_index(
        raw_shares.selectExpr("unix_tstamp", "rn AS raw_rn"),
        ["unix_tstamp", "raw_rn"],
        "rn",
    )
    return times._replace(rows=times.rows.drop("raw_rn"))


def compute_share_marginals(raw_shares: DataFrame, user_ids: bool = True) -> Marginals:
    """Compute the share attribute marginals. If `user_ids` is False, cookies are null, avoiding the largest lookup."""
    shares = clean_shares(
        raw_shares if user_ids else _with_null_column(raw_shares, "domain_userid")
    )
    return Marginals.of(shares, list(SHARE_ATTRIBUTES.values()))


def compute_poster_marginals(raw_posts: DataFrame, user_ids: bool = True) -> Marginals:
    """Compute the poster attribute marginals. Sampling one is equivalent to taking the value of a random fetch."""
    posts = raw_posts if user_ids else _with_null_column(raw_posts, "t_user_anonymized")
    categorised = posts.withColumn(
        "t_browser_category", post_device_category("t_device")
    )
    return Marginals.of(categorised, list(POSTER_ATTRIBUTES.values()))


def synthesize_shares(raw_shares: DataFrame, seed: int) -> IndexedTable:
    """Generate one share per real share, keeping its timestamp. Cookie, device, URL and city are sampled independently."""
    times, marginals = run_concurrently(
        raw_shares.sparkSession,
        lambda: index_share_times(raw_shares),
        lambda: compute_share_marginals(raw_shares),
    )
    shares = marginals.draw(times.rows, SHARE_ATTRIBUTES, "rn", seed)
    return times._replace(rows=shares.select(SYNTH_SHARES.columns))


def post_slots(spark: SparkSession, posts: int, first_id: int = 1) -> DataFrame:
    """Return consecutive post IDs, to be populated with sampled values."""
    return spark.range(first_id, first_id + posts).toDF("post_id")


def corrupt_location(
    city: ColumnOrNumber,
    row_id: ColumnOrNumber,
    seed: ColumnOrNumber,
    rate: ColumnOrNumber = CORRUPTION_RATE,
    replacement: str = GENERIC_LOCATION,
) -> Column:
    """Replace the city with a generic, uninformative location with probability `rate`."""
    return when(
        random_bernoulli(row_id, rate, seed, "corruption"), replacement
    ).otherwise(as_column(city))


def sample_false_delay(
    row_id: ColumnOrNumber, delay_range: ColumnOrNumber, seed: ColumnOrNumber
) -> Column:
    """Sample a delay uniformly from 0 to `delay_range` seconds, inclusive."""
    return random_index(row_id, as_column(delay_range) + 1, seed, "false delay") - 1


def sample_intent_time(
    df: DataFrame, profile: DelayProfile, row_id: str, seed: ColumnOrNumber
) -> DataFrame:
    """Add `r_intent_time`, the lower bound of a delay bucket sampled in proportion to its estimated matches."""
    matches = profile.require_signal().matches
    cumulative = list(accumulate(matches.values()))
    buckets = create_local_table(
        df.sparkSession,
        zip(matches, [0, *cumulative], cumulative),
        "r_intent_time long, lo long, hi long",
    )
    point = random_index(row_id, cumulative[-1], seed, "delay")
    return range_join(
        df, broadcast(buckets), point, width=cumulative[-1] // len(cumulative)
    ).drop("lo", "hi")


def synthesize_true_posts(
    post_ids: DataFrame,
    shares: IndexedTable,
    profile: DelayProfile,
    seed: ColumnOrNumber,
    corruption_rate: ColumnOrNumber = CORRUPTION_RATE,
) -> DataFrame:
    """For each ID, generate a post by the user of a uniformly sampled share, with a delay sampled from `profile`."""
    with_delay = sample_intent_time(post_ids, profile, "post_id", seed)
    posts = _attach_source_share(with_delay, shares, seed, "source").withColumns(
        {
            "t_synth_domain_userid": col("synth_domain_userid"),
            "t_synth_browser_category": col("synth_browser_category"),
            "t_synth_location": corrupt_location(
                "synth_geo_city", "post_id", seed, corruption_rate
            ),
            "true_match": lit(True),
        }
    )
    return posts.select(*post_ids.columns, *POST_VALUES)


def synthesize_false_posts(
    post_ids: DataFrame,
    shares: IndexedTable,
    poster_marginals: Marginals,
    delay_range: ColumnOrNumber,
    seed: ColumnOrNumber,
) -> DataFrame:
    """For each ID, generate a post by an unrelated user, up to `delay_range` seconds after a uniformly sampled share.

    Account, client and location are sampled independently from the real posts, and the delay is uniform.
    """
    if poster_marginals.rows == 0:
        require_posters(poster_marginals, post_ids.count())
    delay = sample_false_delay("post_id", delay_range, seed)
    # Sample the broadcastable columns last, so that they are not carried through the join with the shares.
    broadcast_cols = {
        name: column
        for name, column in POSTER_ATTRIBUTES.items()
        if column in poster_marginals.small_columns
    }
    shuffle_cols = {
        name: column
        for name, column in POSTER_ATTRIBUTES.items()
        if name not in broadcast_cols
    }
    sampled = poster_marginals.draw(post_ids, shuffle_cols, "post_id", seed)
    with_delay = sampled.withColumns({"r_intent_time": delay, "true_match": lit(False)})
    with_source = _attach_source_share(with_delay, shares, seed, "false source")
    return poster_marginals.draw(with_source, broadcast_cols, "post_id", seed).select(
        *post_ids.columns, *POST_VALUES
    )


def require_posters(poster_marginals: Marginals, false_posts: int) -> None:
    if poster_marginals.rows == 0 and false_posts > 0:
        raise ValueError(
            "false posts take their attributes from real posts, but the post log is empty"
        )


def union_posts(true_posts: DataFrame, false_posts: DataFrame) -> DataFrame:
    """Union true and false posts by column name, without deduplicating."""
    return true_posts.unionByName(false_posts)


def synthesize_posts(
    shares: IndexedTable,
    poster_marginals: Marginals,
    profile: DelayProfile,
    config: GeneratorConfig,
) -> DataFrame:
    """Generate all posts for the given shares. `post_id` starts at 1, with true posts first."""
    spark = shares.rows.sparkSession
    true_count, false_count = config.post_counts(shares.size)
    true_ids = post_slots(spark, true_count)
    false_ids = post_slots(spark, false_count, first_id=true_count + 1)
    delay_range = false_delay_range(false_count, profile.noise_floor)
    return union_posts(
        synthesize_true_posts(
            true_ids, shares, profile, config.seed, config.corruption_rate
        ),
        synthesize_false_posts(
            false_ids, shares, poster_marginals, delay_range, config.seed
        ),
    )


def _attach_source_share(
    posts: DataFrame, shares: IndexedTable, seed: ColumnOrNumber, tag: str
) -> DataFrame:
    """Sample a source share (`source_rn`) for each post, copying its URL and its timestamp plus `r_intent_time` seconds.

    If `seed` is a column name, the shares must have that column too, and each post samples from shares with its seed.
    """
    columns = [col("rn").alias("source_rn"), *SYNTH_SHARES.without("rn").columns]
    index = random_index("post_id", shares.size, seed, tag)
    joined = lookup_by_row_index(
        posts, shares, index, columns, within=[seed] if isinstance(seed, str) else []
    )
    return joined.withColumns(
        {
            "t_unix_tstamp": shift_timestamp("unix_tstamp", "r_intent_time"),
            "t_synth_page_url": col("synth_page_url"),
        }
    )


def _with_null_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, lit(None).cast("string"))
