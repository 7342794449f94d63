"""Share-to-post delay distributions and estimates of coincidental pairs. These queries do not require labels."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, try_divide

from afterclick.functions.cleaning import POST_CATEGORIES, SHARE_CATEGORIES
from afterclick.functions.numbers import total
from afterclick.functions.times import utc_month
from afterclick.jobs.inputs import read_logs
from afterclick.models import (
    CONTROL_BAND,
    COST,
    OBSERVED_BAND,
    PLAUSIBLE_BAND,
    PROBABILISTIC,
    Band,
    ComparisonColumns,
)
from afterclick.operators.blocking import Blocking
from afterclick.operators.census import (
    COMPARISON_COLUMNS,
    count_compared_pairs,
    count_pairs,
)
from afterclick.operators.delays import (
    DelayProfile,
    denoise_histogram,
    false_delay_range,
    intent_histogram,
    noise_floor,
)
from afterclick.operators.estimation import fit_decay
from afterclick.operators.linking import agreements
from afterclick.operators.reshaping import row_counts, with_empty_groups
from afterclick.operators.synthesis import true_post_count
from afterclick.plans import common_sql as sql
from afterclick.sources.schemas import PAST_PAIRS, RAW_SHARES
from afterclick.sources.tables import read_table, create_local_table


def intent_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denoised delay histogram of past pairs, with the cumulative intervals used to sample delays."""
    return denoise_histogram(
        intent_histogram(read_table(spark, data_dir, PAST_PAIRS))
    ).drop("matches")


INTENT_TIME_PROFILE_SQL = f"""
WITH {sql.PAST_HISTOGRAM_SQL}
SELECT bucket, n, noise_floor, reduced, running - reduced AS lo, running AS hi FROM histogram
"""


def noise_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the noise floor and compute the delay range over which synthetic false posts reproduce it."""
    num_posts = read_table(spark, data_dir, RAW_SHARES).count()
    num_true_posts = true_post_count(num_posts)
    pairs = read_table(spark, data_dir, PAST_PAIRS)
    counts = row_counts(
        pairs,
        "pairs",
        plausible_pairs=PLAUSIBLE_BAND.holds(),
        control_pairs=CONTROL_BAND.holds(),
    )
    return counts.withColumns(
        {
            "noise_floor": noise_floor("control_pairs"),
            "true_posts": lit(num_true_posts).cast("long"),
            "false_posts": lit(num_posts - num_true_posts).cast("long"),
            "false_delay_range": false_delay_range(
                num_posts - num_true_posts, noise_floor("control_pairs")
            ),
        }
    )


NOISE_CALIBRATION_SQL = """
SELECT * EXCLUDE (n), control_pairs // 120 AS noise_floor, 3 * n // 10 AS true_posts, n - true_posts AS false_posts,
       if(noise_floor = 0, 1200, 5 * false_posts // noise_floor) AS false_delay_range
FROM (
    SELECT count(*) AS pairs, count(*) FILTER (t_intent_time BETWEEN 0 AND 1200) AS plausible_pairs,
           count(*) FILTER (t_intent_time BETWEEN -605 AND -10) AS control_pairs, (SELECT count(*) FROM raw_shares) AS n
    FROM past_pairs
)
"""


def fit_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the half-life of the time similarity function to the observed delays."""
    fit = fit_decay(DelayProfile.measure(read_table(spark, data_dir, PAST_PAIRS)))
    return create_local_table(
        spark, [fit], "half_life int, amplitude double, squared_error double"
    )


FIT_DECAY_CURVE_SQL = f"""
WITH {sql.PAST_HISTOGRAM_SQL},
points AS (
    SELECT half_life::INT AS half_life, coalesce(reduced, 0) AS y, pow(2, -greatest(bucket - 10, 0) / half_life) AS x
    FROM range(0, 300, 5) every_bucket(bucket) LEFT JOIN histogram USING (bucket), range(1, 1201) lives(half_life)
),
amplitudes AS (SELECT half_life, sum(x * y) / sum(x * x) AS amplitude FROM points GROUP BY half_life)
SELECT half_life, amplitude, sum(pow(y - amplitude * x, 2)) AS squared_error
FROM points JOIN amplitudes USING (half_life) GROUP BY ALL ORDER BY squared_error, half_life LIMIT 1
"""


def _count_observed_pairs(
    spark: SparkSession, data_dir: str, *groups: Column | str
) -> DataFrame:
    shares, posts = read_logs(spark, data_dir)
    shares = shares.select("page_url", "share_time", "share_category")
    posts = posts.select("page_url", "post_time")
    return count_pairs(shares, posts, Blocking(OBSERVED_BAND), groups)


def intent_time_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denoised delay histogram for each share device category."""
    pair_counts = _count_observed_pairs(
        spark, data_dir, col("share_category").alias("category"), "t_intent_time"
    )
    return denoise_histogram(
        intent_histogram(pair_counts, ["category"], "pairs"), ["category"]
    ).selectExpr(
        "category",
        "bucket",
        "n",
        "noise_floor",
        "reduced",
        "try_divide(hi, matches) AS cumulative_fraction",
    )


INTENT_TIME_BY_DEVICE_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}, {sql.denoised_histogram_sql("pairs", "category")}
SELECT grp AS category, bucket, n, noise_floor, reduced, running / nullif(matches, 0) AS cumulative_fraction
FROM histogram
"""


def intent_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delay percentiles and the estimated fraction of matches within each classifier's time limit."""
    pair_counts = _count_observed_pairs(
        spark, data_dir, utc_month("share_time").alias("month_start"), "t_intent_time"
    )
    histogram = denoise_histogram(
        intent_histogram(pair_counts, ["month_start"], "pairs"), ["month_start"]
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(bucket) FILTER (WHERE matches > 0 AND 100 * hi >= {percent} * matches)"
        )

    def fraction_under(limit: int) -> Column:
        return try_divide(total("reduced", col("bucket") < limit), "matches").alias(
            f"under_{limit}"
        )

    return histogram.groupBy("month_start", "noise_floor", "matches").agg(
        percentile(50).alias("median_bucket"),
        percentile(90).alias("p90_bucket"),
        fraction_under(PROBABILISTIC.time_limit),
        fraction_under(COST.decay.hi),
    )


INTENT_TIME_DRIFT_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}, {sql.denoised_histogram_sql("pairs", "date_trunc('month', make_timestamp(unix_tstamp * 1000000))::DATE")}
SELECT grp AS month_start, noise_floor, matches,
       min(bucket) FILTER (matches > 0 AND 2 * running >= matches) AS median_bucket,
       min(bucket) FILTER (matches > 0 AND 10 * running >= 9 * matches) AS p90_bucket,
       sum(if(bucket < 120, reduced, 0)) / nullif(matches, 0) AS under_120,
       sum(if(bucket < 300, reduced, 0)) / nullif(matches, 0) AS under_300
FROM histogram GROUP BY grp, noise_floor, matches
"""


def article_excess_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's plausible pairs in excess of the chance baseline estimated from its control pairs."""
    band_flags = PLAUSIBLE_BAND.holds().alias("plausible"), CONTROL_BAND.holds().alias(
        "control"
    )
    pair_counts = _count_observed_pairs(spark, data_dir, "page_url", *band_flags)
    article_counts = pair_counts.groupBy("page_url").agg(
        total("pairs", pair_counts.plausible).alias("plausible_pairs"),
        total("pairs", pair_counts.control).alias("control_pairs"),
    )
    expected = (
        article_counts.control_pairs.cast("double")
        * PLAUSIBLE_BAND.width
        / CONTROL_BAND.width
    )
    return article_counts.filter(
        "plausible_pairs > 0 OR control_pairs > 0"
    ).withColumns(
        {
            "expected_by_chance": expected,
            "excess_pairs": greatest(
                article_counts.plausible_pairs - expected, lit(0.0)
            ),
        }
    )


ARTICLE_EXCESS_PAIRS_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}
SELECT block AS page_url, count(*) FILTER (d >= 0) AS plausible_pairs, count(*) FILTER (d < 0) AS control_pairs,
       control_pairs * 1201 / 596 AS expected_by_chance,
       greatest(plausible_pairs - expected_by_chance, 0) AS excess_pairs
FROM pairs WHERE d BETWEEN 0 AND 1200 OR d BETWEEN -605 AND -10 GROUP BY block
"""


def _matching_control_band(band: Band) -> Band:
    """Return a band of negative delays with the same width as `band` and the same upper bound as `CONTROL_BAND`."""
    return Band(CONTROL_BAND.hi - band.width + 1, CONTROL_BAND.hi)


def device_client_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate above-chance pairs by share device and posting client to reveal misaligned category codes."""
    shares, posts = read_logs(spark, data_dir, aligned=False)
    shares = shares.select("page_url", "share_time", "share_category")
    posts = posts.select("page_url", "post_time", "post_category")
    near_band = PROBABILISTIC.time_band
    control_band = _matching_control_band(PROBABILISTIC.time_band)
    group_columns = ["share_category", "post_category", "t_intent_time"]
    pair_counts = count_pairs(
        shares, posts, Blocking(Band.spanning([near_band, control_band])), group_columns
    )
    return (
        with_empty_groups(
            pair_counts,
            product(SHARE_CATEGORIES, POST_CATEGORIES),
            "share_category int, post_category int",
        )
        .groupBy("share_category", "post_category")
        .agg(
            total("pairs", near_band.holds()).alias("near_pairs"),
            total("pairs", control_band.holds()).alias("control_pairs"),
        )
        .selectExpr("*", "greatest(near_pairs - control_pairs, 0) AS excess")
        .selectExpr(
            "*",
            "try_divide(excess, sum(excess) OVER (PARTITION BY share_category)) AS excess_fraction",
        )
    )


DEVICE_CLIENT_CROSSTAB_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
cells AS (
    SELECT s::INT AS share_category, p::INT AS post_category, count(*) FILTER (d BETWEEN 1 AND 119) AS near_pairs,
           count(*) FILTER (d BETWEEN -128 AND -10) AS control_pairs, greatest(near_pairs - control_pairs, 0) AS excess
    FROM range(1, 5) a(s) CROSS JOIN range(1, 6) b(p)
    LEFT JOIN (SELECT * FROM pairs WHERE abs(d) < 200) ON category = s AND client = p
    GROUP BY s, p
)
SELECT *, excess / nullif(sum(excess) OVER (PARTITION BY share_category), 0) AS excess_fraction FROM cells
"""


def reversed_time_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate production link precision by applying the same rule to negative delays, which cannot be matches."""
    blocking = Blocking(
        Band.spanning([COST.link_band, _matching_control_band(COST.link_band)])
    )
    pair_counts = count_compared_pairs(
        *read_logs(spark, data_dir), blocking, COMPARISON_COLUMNS
    )
    reversed_comparison = ComparisonColumns(
        delay=CONTROL_BAND.hi + COST.link_band.lo - col("t_intent_time")
    )
    return (
        with_empty_groups(
            pair_counts.select("*", agreements()), [(0,), (1,), (2,)], "agreements int"
        )
        .groupBy("agreements")
        .agg(
            total("pairs", COST.accepts()).alias("links"),
            total("pairs", COST.accepts(reversed_comparison)).alias("control_links"),
        )
        .selectExpr(
            "*",
            "try_divide(greatest(links - control_links, 0), links) AS estimated_precision",
        )
    )


REVERSED_TIME_CONTROL_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}
SELECT k::INT AS agreements, count(*) FILTER ({sql.cost_rule_sql()}) AS links,
       count(*) FILTER ({sql.cost_rule_sql(delay="-d - 9")}) AS control_links,
       greatest(links - control_links, 0) / nullif(links, 0) AS estimated_precision
FROM range(3) counts(k) LEFT JOIN (SELECT * FROM pairs WHERE abs(d) < 300) ON loc + dev = k GROUP BY k
"""
