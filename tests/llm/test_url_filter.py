"""Test hashed rule lookup against a brute-force scan of all rules. All hosts are synthetic."""

import hashlib
import random
from itertools import count

import pytest

from afterclick.llm.corpus import PAGES
from afterclick.llm.url_filter import apply_url_rules
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_pages, with_conflicting_columns


def run_url_filter(spark, urls, rules, **options):
    rules = create_local_table(spark, rules, "host string, path string, verdict string")
    return apply_url_rules(
        with_conflicting_columns(create_local_table(spark, urls, PAGES.ddl)),
        rules,
        **options,
    )


@pytest.mark.usefixtures("no_broadcast")
def test_overlapping_rules_resolve_to_longest_match(spark):
    rng = random.Random(6)

    def make_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("x/", k=rng.randrange(5))
        )

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)]
    url_parts = [make_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (h, p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            ((len(h + p), len(h), verdict, h + p) for h, p, verdict in matching_rules),
            default=(0, 0, "allow", None),
        )
        expected.append((page_id, *best_match[2:]))
    urls = [
        (page_id, f"https://{host}{path}?q")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert_same_rows(
        run_url_filter(spark, urls, rules).select("page_id", "verdict", "rule"),
        expected,
    )


def test_hash_prefix_collision_does_not_block_url(spark):
    hosts_by_hash_prefix = {}
    for host in (f"h{i}.example" for i in count()):
        colliding_host = hosts_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    verdicts_df = run_url_filter(
        spark,
        [(1, f"http://{colliding_host}/"), (2, f"http://{host}/")],
        [(colliding_host, "/", "block")],
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.example", None, "allow"),
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("b.example", "/", None),
    ]
    rules += [
        ("c.example", "/", "allow"),
        ("c.example", "/", "block"),
        ("c.example", "/", "allow"),
    ]
    urls = [
        (1, "http://a.example"),
        (2, "http://b.example/"),
        (3, "http://c.example/"),
        (4, ":///"),
    ]
    verdicts_df = run_url_filter(spark, urls, rules, default="block").select(
        "page_id", "rule", "verdict"
    )
    expected = [
        (1, "a.example", "allow"),
        (2, None, "block"),
        (3, "c.example/", "block"),
        (4, None, "block"),
    ]
    assert_same_rows(verdicts_df, expected)


def test_empty_rules_preserve_all_rows_and_block_only_urls_without_host(spark):
    rows = run_url_filter(spark, make_edge_case_pages(), []).collect()
    assert_same_rows((row[:2] for row in rows), make_edge_case_pages())
    assert all(
        (row.key, row.rule, row.verdict)
        == ("mine", None, "allow" if row.host else "block")
        for row in rows
    )
