"""Small test tables that cover edge cases. All IDs, locations and malformed lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from afterclick.sources import schemas
from afterclick.sources.schemas import Layout

LAYOUTS = (
    schemas.RAW_SHARES,
    schemas.RAW_POSTS,
    schemas.PAST_PAIRS,
    schemas.SYNTH_SHARES,
    schemas.SYNTH_POSTS,
    schemas.SHARE_LINES,
    schemas.POST_LINES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Make Spark plan small tables like large ones: multiple partitions and no automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

HOT_URL = "https://news.example/live"
URLS = [
    *(f"https://news.example/{i}" for i in range(6)),
    "HTTP://News.example/1//",
    " https://news.example/1#top",
    "https://news.example/één",
    "",
    None,
]
CITIES = [
    *(
        "Ede",
        "EDE",
        "Ede ",
        "Utrecht",
        "Den Haag",
        "Éskerwoud",
        "Zeeëns",
        "No City",
        "",
        None,
    ),
    *("a.b (c)", "\\E[", "雲の上の町", "🌍", "～"),
]
LOCATIONS = [
    *CITIES,
    *(
        "Nederland",
        "Nederland",
        "ede, nederland",
        "Utrect",
        "Utrechtt",
        "haag",
        "Eskerwoud",
        "Zeeëns",
        "null",
    ),
    *("near a.b (c)!", "axb (c)", "𝒜ede", "ede𝒜", "雲の🌍の町", 'the "quiet", \\ side'),
    *("two\nlines", "x " * 300 + "utrecht"),
]
COOKIES = [*(f"c{i}" for i in range(40)), "robot", "robot", "robot", "same", "", None]
ACCOUNTS = [*(f"u{i}" for i in range(40)), "feed", "feed", "feed", "same", "", None]
DEVICES = [
    ("Mobile", "Android"),
    ("Tablet", "iOS"),
    ("Mobile", "iOS"),
    ("mobile", "iOS"),
    (None, "iOS"),
    (None, None),
]
CLIENTS = [
    "Twitter for Android",
    "Twitter for iPhone",
    "Twitter for iPad",
    "Twitter Web Client",
    "Other",
    "",
    None,
]
# Boundary values on both sides of every rule threshold.
DELAYS = [
    -606,
    -605,
    -193,
    -192,
    -129,
    -128,
    -84,
    -83,
    -20,
    -19,
    -10,
    -9,
    -4,
    -1,
    0,
    0,
    1,
    5,
    10,
    11,
    30,
    30,
    74,
    75,
]
DELAYS += [119, 120, 175, 183, 184, 299, 300, 1200, 1201, 90_000]
LAGS = [
    0,
    1.5,
    3,
    7,
    20,
    60,
    4_000,
    86_399,
    86_400,
    86_400.000001,
    3_000_000,
    -0.000001,
    -50_000,
]
# Timestamps near the Unix epoch, a month boundary, and a daylight saving transition in the test session's time zone.
BASE_TIMESTAMPS = [-900, 1_706_744_700, 1_710_036_000, 1_710_122_000, 1_710_554_000]

SHARE_HEADER = "rn,unix_tstamp,synth_browser_category,synth_page_url,synth_geo_city"
POST_HEADER = "t_unix_tstamp,t_synth_browser_category,t_synth_page_url,true_match,t_synth_location,r_intent_time"
MALFORMED_SHARE_LINES = [
    *(
        "",
        " ",
        ",,,,",
        '"","","","",""',
        "1,2,3,u",
        "1,2,3,u,c,",
        '1,2,3,u,"open',
        '1,2,3,u,a"b',
        '1,2,3,"u"x,c',
    ),
    *(
        "1,2.5,3,u,c",
        "1,2.00,+3,u, c ",
        "1, 2,3,u,c",
        "1,2,2147483648,u,c",
        "9223372036854775808,2,3,u,c",
    ),
    *("9223372036854775807.0,-2,3,u,c", '"1","2","3","u,v",""""', SHARE_HEADER),
]
MALFORMED_POST_LINES = [
    *("", "5,1,u,maybe,x,5", "5,1,u,t,x,5", "5,1,u,TrUe,x,NaN"),
    *("7,3,u,tRUE,c,5.0", "7,,u,,,", "7,3,u,true,c,"),
]


def _epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def _add_delay(timestamp: int | None, delay: int) -> int | None:
    return None if timestamp is None else timestamp + delay


def _format_csv_line(values: Sequence) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        for field in fields
    )


def _make_archive_rows(name: str, header: str, lines: list[str]) -> list[tuple]:
    files = {
        f"{name} 0.csv": lines[::2],
        f"{name}=1.csv": lines[1::2],
        f"_{name}.csv": lines[:3],
    }
    numbered_lines = [
        (file, *line)
        for file, body in files.items()
        for line in enumerate([header, *body], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def make_edge_case_tables(num_rows: int = 400, seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables.

    One hot URL accounts for a third of the rows, IDs are non-contiguous and can be negative, and timestamps cluster.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_url() -> str | None:
        return HOT_URL if rng.random() < 1 / 3 else choice(URLS)

    def add_query_string(base_url: str | None) -> str | None:
        return (
            base_url
            if base_url is None
            else base_url + choice(["", "", "?s=1", "?a?b#c"])
        )

    def random_timestamp() -> int | None:
        return (
            choice([None, 0])
            if rng.random() < 0.04
            else choice(BASE_TIMESTAMPS) + 15 * rng.randrange(150)
        )

    def random_arrival_time(ts: int | None) -> datetime:
        return _epoch_to_datetime(
            choice(BASE_TIMESTAMPS) if ts is None else ts
        ) + timedelta(seconds=choice(LAGS))

    ids = rng.sample(range(-num_rows, 5 * num_rows), num_rows)
    share_events = [(random_url(), random_timestamp()) for _ in ids]
    raw_shares = [
        (
            rn,
            choice(COOKIES),
            add_query_string(url),
            ts,
            *choice(DEVICES),
            choice(CITIES),
            random_arrival_time(ts),
        )
        for rn, (url, ts) in zip(ids, share_events)
    ]
    raw_shares += [(10 * num_rows + i, *raw_shares[i % 5][1:]) for i in range(15)]

    posts_by_key = {}
    for post_id in ids:
        url, ts = choice(share_events)
        for _ in range(choice([1, 1, 1, 2, 3])):
            ts = _add_delay(ts, choice([choice(DELAYS), choice(DELAYS), 0]))
            post = (
                2**60 + post_id,
                ts,
                choice(ACCOUNTS),
                choice(CLIENTS),
                add_query_string(url),
                choice(LOCATIONS),
                random_arrival_time(ts),
            )
            posts_by_key[post[0], post[-1]] = post
            url = choice([url, url, random_url()])
    raw_posts = [*posts_by_key.values(), *list(posts_by_key.values())[:20]]

    synth_shares = [
        (
            rn,
            random_timestamp(),
            choice(COOKIES),
            rng.randint(1, 4),
            random_url(),
            choice(CITIES),
        )
        for rn in ids
    ]
    synth_posts = []
    for post_id in ids:
        _, ts, cookie, category, url, city = choice(synth_shares)
        delay, category = choice(DELAYS), choice(
            [category, category, rng.randint(1, 5)]
        )
        location = choice([city, choice(LOCATIONS)])
        label_fields = (
            rng.random() < 0.5,
            location,
            choice([delay] * 9 + [choice(DELAYS)]),
        )
        synth_posts.append(
            (post_id, _add_delay(ts, delay), cookie, category, url, *label_fields)
        )

    share_lines = [
        _format_csv_line([rn, ts, category, url, city])
        for rn, ts, _, category, url, city in synth_shares
    ]
    post_lines = [
        _format_csv_line([ts, *fields, float(delay)])
        for _, ts, _, *fields, delay in synth_posts
    ]
    return {
        "raw_shares": raw_shares,
        "raw_posts": raw_posts,
        "past_pairs": [
            (
                HOT_URL,
                random_timestamp(),
                choice([*DELAYS, None, *rng.sample(range(1200), 3)]),
            )
            for _ in range(2 * num_rows)
        ],
        "synth_shares": synth_shares,
        "synth_posts": synth_posts,
        "share_csv": _make_archive_rows(
            "shares", SHARE_HEADER, share_lines + MALFORMED_SHARE_LINES
        ),
        "post_csv": _make_archive_rows(
            "posts", POST_HEADER, post_lines + MALFORMED_POST_LINES
        ),
    }


def write_rows(path: Path, layout: Layout, rows: Sequence[Sequence]) -> str:
    """Write rows to a single Parquet file."""
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in layout.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(layout.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_data_folder(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write all input tables to a data directory. Tables missing from `tables` are written empty."""
    for layout in LAYOUTS:
        for part in range(files):
            rows = tables.get(layout.name, [])[part::files]
            write_rows(
                data_dir / f"{layout.name}.parquet" / f"part-{part}.parquet",
                layout,
                rows,
            )
    return str(data_dir)


class Pair(NamedTuple):
    rn: int
    post_id: int
    delay: int | None
    location: int
    device: int
    is_true: bool
    page_url: str


@cache
def awkward_pairs() -> list[Pair]:
    """Return all candidate pairs of the labelled edge-case dataset, using a nested-loop join on the URL blocking key."""
    tables, pairs = make_edge_case_tables(), []
    for rn, share_time, _, share_category, share_url, city in tables["synth_shares"]:
        for (
            post_id,
            post_time,
            _,
            category,
            url,
            true_match,
            location,
            true_delay,
        ) in tables["synth_posts"]:
            if url is not None and url == share_url:
                delay = (
                    None if None in (share_time, post_time) else post_time - share_time
                )
                location_matches = (
                    None not in (city, location) and city.lower() in location.lower()
                )
                is_true = true_match and delay == true_delay
                pairs.append(
                    Pair(
                        rn,
                        post_id,
                        delay,
                        int(location_matches),
                        int(category == share_category),
                        is_true,
                        url,
                    )
                )
    return pairs
