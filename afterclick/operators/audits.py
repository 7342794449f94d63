"""Data quality checks for the raw logs and labelled datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    length,
    levenshtein,
    lit,
)

from afterclick.functions.cleaning import canonicalize_url, clean_url
from afterclick.functions.numbers import total
from afterclick.functions.similarity import contains_city
from afterclick.functions.times import ALLOWED_LAG, BUCKET_WIDTH, arrival_lag
from afterclick.models import COST, PLAUSIBLE_BAND, SAME_SECOND_BAND
from afterclick.operators.blocking import Blocking, block_pairs, pair_unskewed_articles
from afterclick.operators.census import count_pairs
from afterclick.operators.records import conform_labelled_posts, conform_labelled_shares
from afterclick.operators.reshaping import explode_cases, row_counts, union_by_name
from afterclick.operators.synthesis import GENERIC_LOCATION


def count_rule_violations(raw_shares: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Return one row per `side` and `rule`, with the number of `violations` and the side's `total_rows`."""
    share_fields = raw_shares.select(
        "page_url", "unix_tstamp", "domain_userid", "geo_city", "loaded_at"
    )
    post_fields = raw_posts.select(
        "url", "t_unix_tstamp", "t_user_anonymized", "user_location", "fetched_at"
    )
    return union_by_name(
        _count_side_violations(
            "share",
            share_fields,
            raw_shares.select("unix_tstamp", "domain_userid", "page_url"),
        ),
        _count_side_violations("post", post_fields, raw_posts.select("t_id")),
    )


def _count_side_violations(
    side: str, fields: DataFrame, record_keys: DataFrame
) -> DataFrame:
    time = col("time")
    rules = {
        "no_url": isnull("url") | (clean_url("url") == ""),
        "no_time": time.isNull(),
        "bad_time": time <= 0,
        "no_user": expr("nvl(user_id, '') = ''"),
        "no_place": expr("nvl(place, '') = ''"),
        "late": (time > 0) & (arrival_lag("time", "arrived_at") > ALLOWED_LAG),
    }
    counts = row_counts(
        fields.toDF("url", "time", "user_id", "place", "arrived_at"),
        "total_rows",
        **rules
    )
    duplicate_count = col("total_rows") - row_counts(record_keys.distinct()).scalar()
    violations = explode_cases(
        "rule", {rule: rule for rule in (*rules, "repeat")}, "violations"
    )
    return counts.withColumn("repeat", duplicate_count).select(
        lit(side).alias("side"), violations, "total_rows"
    )


def audit_labels(synth_shares: DataFrame, synth_posts: DataFrame) -> DataFrame:
    """For each true-match post, count the shares at its injected delay and validate its device, location and delay."""
    shares = conform_labelled_shares(synth_shares, "synth_geo_city")
    posts = conform_labelled_posts(synth_posts.filter("true_match"), "t_synth_location")
    shifted_posts = posts.withColumn("post_time", expr("post_time - r_intent_time"))
    pairs, skewed = pair_unskewed_articles(
        shares, shifted_posts, Blocking(SAME_SECOND_BAND)
    )
    if skewed:
        grouped_shares = skewed.shares.groupBy(skewed.shares.drop("rn").columns)
        deduplicated_shares = grouped_shares.agg(
            F.min("rn").alias("rn"), count("*").alias("pairs")
        )
        pairs = union_by_name(
            pairs, block_pairs(deduplicated_shares, skewed.posts, SAME_SECOND_BAND)
        )

    is_generic = col("t_synth_location").eqNullSafe(GENERIC_LOCATION)
    is_same_city = expr("rn IS NOT NULL AND synth_geo_city <=> t_synth_location")
    is_valid_delay = PLAUSIBLE_BAND.holds("r_intent_time") & (
        col("r_intent_time") % BUCKET_WIDTH == 0
    )
    return (
        union_by_name(pairs, posts)
        .groupBy("post_id")
        .agg(
            total("pairs").alias("true_shares"),
            F.min("rn").alias("first_rn"),
            expr("bool_or(share_category <=> post_category) AS device_ok"),
            bool_or(is_generic | is_same_city).alias("location_ok"),
            bool_or(is_valid_delay).alias("delay_ok"),
        )
    )


def find_split_articles(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """Find articles whose records span multiple blocks, and count the pairs that blocking retains and misses."""
    blocks = (
        union_by_name(
            shares.selectExpr("page_url", "1 AS share"),
            posts.selectExpr("page_url", "1 AS post"),
        )
        .filter("page_url IS NOT NULL")
        .groupBy("page_url")
        .agg(count("share").alias("shares"), count("post").alias("posts"))
    )
    articles = blocks.groupBy(canonicalize_url("page_url").alias("article")).agg(
        count("*").alias("blocks"),
        F.sum("shares").alias("shares"),
        F.sum("posts").alias("posts"),
        expr("sum(shares * posts) AS blocked_pairs"),
    )
    return articles.filter("blocks >= 2").selectExpr(
        "*", "shares * posts - blocked_pairs AS lost_pairs"
    )


def find_near_miss_locations(
    shares: DataFrame,
    posts: DataFrame,
    max_edit_distance: int = 2,
    min_city_length: int = 5,
) -> DataFrame:
    """Count mismatched `city` and `place` values within `max_edit_distance`, among pairs that are close in time.

    Short city names are excluded because they are within a few edits of too many unrelated values.
    """
    shares = shares.filter(length("city") >= min_city_length).select(
        "page_url", "share_time", "city"
    )
    posts = posts.select(
        "page_url", "post_time", "post_id", col("location").alias("place")
    )
    return (
        count_pairs(
            shares, posts, Blocking(COST.time_band), ["city", "place", "post_id"]
        )
        .withColumn("distance", levenshtein("city", "place", max_edit_distance))
        .filter(~contains_city("place", "city") & (col("distance") >= 0))
        .groupBy("city", "place", "distance")
        .agg(F.sum("pairs").alias("pairs"), count("*").alias("posts"))
    )
