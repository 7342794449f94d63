"""Normalization of URL and device fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    rtrim,
    substring_index,
    trim,
    when,
)

from afterclick.functions.numbers import ColumnOrNumber, as_column

# Device categories. Shares use the first four; OTHER_CLIENT applies only to posts.
ANDROID = 1
IOS_TABLET = 2
IOS_PHONE = 3
BROWSER = 4
OTHER_CLIENT = 5
SHARE_CATEGORIES = (ANDROID, IOS_TABLET, IOS_PHONE, BROWSER)
POST_CATEGORIES = (*SHARE_CATEGORIES, OTHER_CLIENT)

# Maps each posting client to its code in labelled datasets.
CLIENT_CODES = {
    "Twitter for Android": 1,
    "Twitter for iPhone": 2,
    "Twitter for iPad": 3,
    "Twitter Web Client": 4,
}
ALIGNED_CLIENT_CODES = {
    **CLIENT_CODES,
    "Twitter for iPhone": IOS_PHONE,
    "Twitter for iPad": IOS_TABLET,
}


def clean_url(url: ColumnOrNumber) -> Column:
    """Strip the query string from a URL to get the blocking key. No other normalization is applied."""
    return substring_index(url, "?", 1)


def canonicalize_url(url: ColumnOrNumber) -> Column:
    """Lowercase a cleaned URL and strip its fragment, surrounding spaces, scheme and trailing slashes."""
    normalized_url = lower(trim(substring_index(url, "#", 1)))
    return rtrim(regexp_replace(normalized_url, "^https?://", ""), lit("/"))


def share_device_category(
    device_type: ColumnOrNumber, os_family: ColumnOrNumber
) -> Column:
    """Return the device category of a share. Names must match exactly; unknown values default to `BROWSER`."""
    device_type = as_column(device_type)
    os_family = as_column(os_family)
    is_ios = os_family == "iOS"
    return (
        when(os_family == "Android", ANDROID)
        .when(is_ios & (device_type == "Tablet"), IOS_TABLET)
        .when(is_ios & (device_type == "Mobile"), IOS_PHONE)
        .otherwise(BROWSER)
    )


def post_device_category(client: ColumnOrNumber, aligned: bool = False) -> Column:
    """Return the device category of a post.

    The dataset's iPhone and iPad codes are swapped relative to the share categories.
    Set `aligned` to correct this, which is required when comparing real posts with real shares.
    """
    codes = ALIGNED_CLIENT_CODES if aligned else CLIENT_CODES
    client = as_column(client)
    return coalesce(
        *(when(client == name, code) for name, code in codes.items()), lit(OTHER_CLIENT)
    )
