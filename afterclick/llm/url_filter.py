"""Allow or block URLs by host and path rules, using only equi-joins so that rule lists can be any size.

Each URL is expanded into the (host suffix, path prefix) combinations that could match a rule. These are prefiltered
with a semi-join on the first four bytes of their SHA-256 digest, since the rules' digest prefixes are small enough
to broadcast even when the rules are not. The few remaining candidates are then joined on the full digest. Only
built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    when,
)

from afterclick.llm.corpus import (
    join_annotations,
    join_lookup,
    wrap_with_key,
    row_key,
    stored,
    unwrap_row,
)
from afterclick.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and the `verdict` to each row of `pages` (`page_id`, `url`).

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest rule takes precedence. Ties go to the longer host, and then to the rule that blocks.
    If no rule matches, `rule` is null and the verdict is `default`, except that null or hostless URLs are blocked.

    A rule with a null path matches every path. Rules without a host, or with a verdict other than `allow` or `block`,
    are ignored. Null or duplicate IDs and rules are allowed.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    key = row_key("page_id", "url")
    rules = stored(_compile_rules(rules))
    urls = pages.select(
        key, url_host("url").alias("host"), url_path("url").alias("path")
    )

    prefixes = rules.select(_digest_prefix()).distinct()
    candidates = join_lookup(
        _generate_lookup_digests(urls, rules).select("*", _digest_prefix()),
        prefixes,
        ["prefix"],
        "left_semi",
    )
    match_bytes = 64 + octet_length("claim.rule")
    matches = join_lookup(
        candidates, rules.select("digest", "claim"), ["digest"], "inner", match_bytes
    )
    best_matches = matches.groupBy("key").agg(F.max("claim").alias("claim"))

    host = url_host("row.url")
    verdict = coalesce("claim.verdict", when(host == "", BLOCK).otherwise(default))
    annotated = join_annotations(
        wrap_with_key(pages, key), best_matches, "left", match_bytes
    )
    return unwrap_row(
        annotated,
        host=host,
        path=url_path("row.url"),
        rule=col("claim.rule"),
        verdict=verdict,
    )


def _url_digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, lit("#"), path), 256)).alias("digest")


def _digest_prefix() -> Column:
    return (
        conv(F.hex(substring("digest", 1, PREFIX_BYTES)), 16, 10)
        .cast("long")
        .alias("prefix")
    )


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's `digest`, shape (`labels`, `path_length`) and a `claim` struct that sorts by precedence."""
    host = ascii_lower("host")
    path = null_to_empty("path")
    verdict = col("verdict")
    rule = concat(host, path)
    precedence = (
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
    )
    return rules.filter((host != "") & verdict.isin(ALLOW, BLOCK)).select(
        _url_digest(host, path),
        _count_host_labels(host).alias("labels"),
        F.length(path).alias("path_length"),
        struct(*precedence, rule.alias("rule")).alias("claim"),
    )


def _generate_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a `digest` for each (host suffix, path prefix) of a URL that has the same shape as some rule.

    A shape is a host label count and a path length. The number of distinct shapes is bounded by the length of the
    longest rule, not by the number of rules.
    """
    shapes = [
        f"array({labels}, {length})"
        for labels, length in sorted(
            rules.select("labels", "path_length").distinct().collect()
        )
    ]
    shapes = expr(f"array({', '.join(shapes)})").cast("array<array<int>>")
    host = col("host")
    path = col("path")
    shape = col("shape")
    exploded = urls.select("*", _count_host_labels(host).alias("labels")).select(
        "*", explode(shapes).alias("shape")
    )
    applicable = exploded.filter(
        (shape[0] <= col("labels")) & (shape[1] <= F.length(path))
    )
    return applicable.select(
        "key",
        _url_digest(
            expr("substring_index(host, '.', -shape[0])"), left(path, shape[1])
        ),
    )
