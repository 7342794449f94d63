"""Similarity functions for share-post pairs. Missing values never count as a match."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lower,
    regexp_replace,
    rint,
    rlike,
    when,
)

from afterclick.functions.numbers import ColumnOrNumber, as_column, to_indicator


def temporal_similarity(
    delay: ColumnOrNumber,
    scale: ColumnOrNumber = 110,
    offset: ColumnOrNumber = 5,
    origin: ColumnOrNumber = 5,
    lo: int = 0,
    hi: int = 300,
) -> Column:
    """Return an exponential time-decay score from 0 to 1, rounded half-even to two decimals.

    The score is 1 within `offset` seconds of `origin` and halves with every further `scale` seconds. It is 0
    unless the delay is strictly between `lo` and `hi`.
    """
    delay = as_column(delay)
    excess_seconds = greatest(
        F.abs(delay - as_column(origin)) - as_column(offset), lit(0)
    )
    score_percent = rint(100 * F.pow(2.0, -excess_seconds / as_column(scale)))
    return when((delay > lo) & (delay < hi), score_percent / 100).otherwise(0.0)


def contains_city(location: ColumnOrNumber, city: ColumnOrNumber) -> Column:
    """Check whether `location` contains `city` as a case-sensitive substring, even inside a word."""
    return as_column(location).contains(as_column(city))


def contains_city_as_word(location: ColumnOrNumber, city: ColumnOrNumber) -> Column:
    """Like `contains_city`, but require a whole-word match, with no letter directly before or after it."""
    escaped_city = regexp_replace(city, r"\p{Punct}", r"\\$0")
    pattern = concat(lit(r"(?:\A|\P{L})"), escaped_city, lit(r"(?!\p{L})"))
    return contains_city(location, city) & rlike(location, pattern)


def location_similarity(
    city: ColumnOrNumber, location: ColumnOrNumber, missing: Sequence[str] = ()
) -> Column:
    """Return 1 if the post's free-text location contains the share's city (case-insensitive), else 0.

    Cities listed in `missing` are placeholders and never match.
    """
    city = lower(city)
    return to_indicator(
        contains_city(lower(location), city)
        & ~city.isin([name.lower() for name in missing])
    )


def device_similarity(
    share_category: ColumnOrNumber, post_category: ColumnOrNumber
) -> Column:
    """Return 1 if the device categories are equal, else 0."""
    return to_indicator(as_column(share_category) == as_column(post_category))
