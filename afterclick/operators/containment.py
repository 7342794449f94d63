"""Substring matching of locations against city names, without a cross join.

A location contains a city if and only if one of its substrings of the same length equals the city. Each distinct
location is therefore exploded into its substrings of every city name length, which are equi-joined to the cities.
Substrings are taken over UTF-8 bytes. This gives the same result as using characters, and keeps the cost linear
in the length of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, length

from afterclick.sources.workspace import broadcast_if_small

DIGEST_LENGTH = 64
# Broadcast up to this many cities, so that non-matching substrings are dropped without being shuffled.
MOST_BROADCAST_CITIES = 200_000


def _location_key() -> Column:
    """Return the location, or its SHA-256 digest if shorter, to avoid copying long text into every substring row."""
    return expr(
        f"if(octet_length(location) < {DIGEST_LENGTH}, location, sha2(location, 256)) AS _location_key"
    )


def _find_city_mentions(locations: DataFrame, shares: DataFrame) -> DataFrame:
    city_names = shares.filter("city IS NOT NULL").select("city").distinct()
    city_names = broadcast_if_small(
        city_names, MOST_BROADCAST_CITIES
    ) or city_names.limit(0)
    cities = city_names.selectExpr("city", "binary(city) AS piece")
    city_lengths = cities.agg(collect_set(length("piece"))).scalar()
    distinct_locations = (
        locations.filter("location IS NOT NULL").select("location").distinct()
    )
    return (
        distinct_locations.select(
            _location_key(),
            col("location").cast("binary").alias("text"),
            city_lengths.alias("lengths"),
        )
        .selectExpr("*", "explode(lengths) AS size")
        .filter("size <= length(text)")
        .selectExpr(
            "*",
            "explode(sequence(1, if(size = 0, 1, length(text) - size + 1))) AS start",
        )
        .selectExpr("_location_key", "substring(text, start, size) AS piece")
        .join(cities, "piece")
        .select("_location_key", "city")
        .distinct()
    )


def with_mentioned_cities(
    posts: DataFrame, shares: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Return one row per post and share `city` contained in the post's location.

    Pairs that agree on location can then be found with an equi-join on `city`. `locations` optionally provides
    a cheaper source of the posts' locations, such as the table that `posts` was aggregated from.
    """
    mentions = _find_city_mentions(posts if locations is None else locations, shares)
    return (
        posts.select("*", _location_key())
        .join(mentions, "_location_key")
        .drop("_location_key")
    )
