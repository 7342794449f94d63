"""Clean shares and posts and conform them to the linkage schema used by all other operators.

    shares: rn, page_url, share_time, share_category, city, cookie
    posts:  post_id, page_url, post_time, post_category, location, account

Labelled posts also have `true_match` and the injected delay `r_intent_time`. Labelled records omit cookie and
account, which would leak the label. `city` and `location` are lower-cased here, once per record rather than once
per pair. `page_url` is the only column common to both sides, so they can be joined without renaming.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, isnull, lower, when

from afterclick.functions.cleaning import (
    clean_url,
    post_device_category,
    share_device_category,
)
from afterclick.functions.numbers import as_column
from afterclick.operators.reshaping import union_by_name

NO_CITY = "No City"

# Common column name -> (share column, post column), used to union the two sides of a labelled dataset.
COMMON_COLUMN_MAPPING = {
    "record_id": ("rn", "post_id"),
    "unix_tstamp": ("unix_tstamp", "t_unix_tstamp"),
    "user_id": ("synth_domain_userid", "t_synth_domain_userid"),
    "category": ("synth_browser_category", "t_synth_browser_category"),
    "page_url": ("synth_page_url", "t_synth_page_url"),
    "place": ("synth_geo_city", "t_synth_location"),
}


class LinkageDataset(NamedTuple):
    shares: DataFrame
    posts: DataFrame


def conform_schema(
    df: DataFrame, mapping: Mapping[str, Column | str], *extra_cols: Column | str
) -> DataFrame:
    """Select the columns in `mapping` (output name -> source column or expression), followed by `extra_cols`."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items()),
        *extra_cols
    )


def fill_missing(df: DataFrame, column: str, value: str = NO_CITY) -> DataFrame:
    """Replace nulls in a string column with a placeholder that can be counted and sampled like any other value."""
    return df.fillna(value, [column])


def _deduplicate_posts(fetches: DataFrame, id_col: str, order: Column) -> DataFrame:
    # Spark also applies the one-row-per-post limit before the shuffle, so duplicates do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(order))
    return fetches.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_fetches(fetches: DataFrame, id_col: str = "t_id") -> DataFrame:
    """Return the latest fetch of each post."""
    return _deduplicate_posts(fetches, id_col, desc("fetched_at"))


def get_earliest_fetches(fetches: DataFrame, id_col: str = "t_id") -> DataFrame:
    """Return the earliest fetch of each post."""
    return _deduplicate_posts(fetches, id_col, asc("fetched_at"))


def clean_shares(raw_shares: DataFrame) -> DataFrame:
    """Normalize the URL for blocking, derive the device category and fill missing cities."""
    mapping = {
        "rn": "rn",
        "domain_userid": "domain_userid",
        "page_url": clean_url("page_url"),
        "unix_tstamp": "unix_tstamp",
        "browser_category": share_device_category("dvce_type", "os_family"),
        "geo_city": "geo_city",
    }
    return fill_missing(conform_schema(raw_shares, mapping), "geo_city")


def clean_posts(raw_posts: DataFrame) -> DataFrame:
    """Return the latest fetch of each post with a normalized URL and its unaligned and aligned device categories."""
    return get_latest_fetches(raw_posts.withColumn("url", clean_url("url"))).select(
        "t_id",
        "t_unix_tstamp",
        "t_user_anonymized",
        post_device_category("t_device").alias("t_browser_category"),
        post_device_category("t_device", aligned=True).alias("aligned_category"),
        "url",
        "user_location",
    )


def conform_raw_shares(raw_shares: DataFrame, *extra_cols: str) -> DataFrame:
    """Conform raw shares to the linkage schema. Missing cities stay null so that they never match."""
    mapping = {
        "rn": "rn",
        "page_url": clean_url("page_url"),
        "share_time": "unix_tstamp",
        "share_category": share_device_category("dvce_type", "os_family"),
        "city": lower("geo_city"),
        "cookie": "domain_userid",
    }
    return conform_schema(raw_shares, mapping, *extra_cols)


def conform_raw_posts(
    fetches: DataFrame, *extra_cols: str, aligned: bool = True
) -> DataFrame:
    """Conform raw post fetches to the linkage schema without deduplicating them."""
    mapping = {
        "post_id": "t_id",
        "page_url": clean_url("url"),
        "post_time": "t_unix_tstamp",
        "post_category": post_device_category("t_device", aligned),
        "location": lower("user_location"),
        "account": "t_user_anonymized",
    }
    return conform_schema(fetches, mapping, *extra_cols)


def conform_latest_posts(raw_posts: DataFrame, aligned: bool = True) -> DataFrame:
    """Return the latest fetch of each post in the linkage schema. Cleaning runs first to reduce shuffle size."""
    return get_latest_fetches(
        conform_raw_posts(raw_posts, "fetched_at", aligned=aligned), "post_id"
    ).drop("fetched_at")


def conform_labelled_shares(synth_shares: DataFrame, *extra_cols: str) -> DataFrame:
    """Conform the shares of a labelled dataset to the linkage schema."""
    mapping = {
        "rn": "rn",
        "page_url": "synth_page_url",
        "share_time": "unix_tstamp",
        "share_category": "synth_browser_category",
        "city": lower("synth_geo_city"),
    }
    return conform_schema(synth_shares, mapping, *extra_cols)


def conform_unlabelled_posts(
    synth_posts: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Conform a dataset's posts to the linkage schema. Label and id columns are optional in the input."""
    mapping = {
        "page_url": "t_synth_page_url",
        "post_time": "t_unix_tstamp",
        "post_category": "t_synth_browser_category",
        "location": lower("t_synth_location"),
    }
    id_cols = [
        column for column in ("post_id", "source_rn") if column in synth_posts.columns
    ]
    return conform_schema(synth_posts, mapping, *id_cols, *extra_cols)


def conform_labelled_posts(synth_posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Conform labelled posts to the linkage schema, keeping their labels. A null `true_match` becomes false."""
    return conform_unlabelled_posts(
        synth_posts,
        expr("nvl(true_match, false) AS true_match"),
        "r_intent_time",
        *extra_cols
    )


def build_dataset_from_logs(
    raw_shares: DataFrame, raw_posts: DataFrame
) -> LinkageDataset:
    """Clean the raw logs into an unlabelled dataset. Device categories are aligned and nulls are preserved."""
    share_mapping = {
        "rn": "rn",
        "unix_tstamp": "unix_tstamp",
        "synth_domain_userid": "domain_userid",
        "synth_browser_category": share_device_category("dvce_type", "os_family"),
        "synth_page_url": clean_url("page_url"),
        "synth_geo_city": "geo_city",
    }
    post_mapping = {
        "post_id": "t_id",
        "t_unix_tstamp": "t_unix_tstamp",
        "t_synth_domain_userid": "t_user_anonymized",
        "t_synth_browser_category": "aligned_category",
        "t_synth_page_url": "url",
        "t_synth_location": "user_location",
    }
    return LinkageDataset(
        conform_schema(raw_shares, share_mapping),
        conform_schema(clean_posts(raw_posts), post_mapping),
    )


def unusable_reason(url_col: str, time_col: str) -> Column:
    """Return the reason a record cannot be linked ('no_url' or 'no_time'), or null if it is usable."""
    return when(isnull(url_col), "no_url").when(isnull(time_col), "no_time")


def select_share_identifiers(shares: DataFrame) -> DataFrame:
    """Select `category`, `url`, `cookie`, `city` and `time` from raw or synthetic shares in a comparable form."""
    if "synth_page_url" in shares.columns:
        source_cols = [
            "synth_browser_category",
            "synth_page_url",
            "synth_domain_userid",
            "synth_geo_city",
        ]
    else:
        shares = clean_shares(shares)
        source_cols = ["browser_category", "page_url", "domain_userid", "geo_city"]
    return shares.select(*source_cols, "unix_tstamp").toDF(
        "category", "url", "cookie", "city", "time"
    )


def union_shares_and_posts(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """Union a labelled dataset's shares and posts under common column names, with `side` marking the source."""
    share_renames = {
        share: common for common, (share, _) in COMMON_COLUMN_MAPPING.items()
    }
    post_renames = {post: common for common, (_, post) in COMMON_COLUMN_MAPPING.items()}
    return union_by_name(
        shares.withColumnsRenamed(share_renames).selectExpr("'share' AS side", "*"),
        posts.withColumnsRenamed(post_renames).selectExpr("'post' AS side", "*"),
    )
