"""Test that the second linking pass prunes its join inputs and still returns exact results. All IDs are synthetic."""

from pyspark.sql.functions import length

from afterclick.operators import recovery
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_same_rows

# The first pass maps cookie c1 to account a1 and c2 to a2, both on article u.
IDENTITY_SEED_SHARES = [(1, "u", 0, "c1"), (2, "u", 5_000, "c2")]
IDENTITY_SEED_POSTS = [(1, "u", 5, "a1"), (2, "u", 5_005, "a2")]
SHARES = [
    *IDENTITY_SEED_SHARES,
    (3, "v", 10_000, "c1"),
    (4, "w", 10_000, "c2"),
    (5, "v", 10_000, "c3"),
]
POSTS = [
    *IDENTITY_SEED_POSTS,
    (3, "v", 10_600, "a1"),
    (4, "x", 10_700, "a2"),
    (5, "v", 10_800, "a3"),
]
EXPECTED_RECOVERED_LINKS = [(3, 3, "v", 600, 1, 1), (4, 4, "w", 700, 1, 1)]


def run_link_recovery(spark, shares, posts):
    shares = create_local_table(
        spark, shares, "rn long, page_url string, share_time long, cookie string"
    )
    posts = create_local_table(
        spark, posts, "post_id long, page_url string, post_time long, account string"
    )
    return recovery.recover_links(
        shares.selectExpr("*", "1 AS share_category", "'ede' AS city"),
        posts.selectExpr("*", "1 AS post_category", "'ede' AS location"),
    )


def test_joins_only_identity_matched_records_without_string_columns(spark, monkeypatch):
    block_pairs = recovery.block_pairs
    join_inputs = []

    def block_pairs_spy(shares, posts, *blocking_args):
        join_inputs.append((shares, posts))
        return block_pairs(shares, posts, *blocking_args)

    monkeypatch.setattr(recovery, "block_pairs", block_pairs_spy)
    assert_same_rows(run_link_recovery(spark, SHARES, POSTS), EXPECTED_RECOVERED_LINKS)
    # Only a2 has a post for an unknown article, so only the shares of c2 appear twice in the join inputs.
    assert sorted(row.rn for shares, _ in join_inputs for row in shares.collect()) == [
        1,
        2,
        2,
        3,
        4,
        4,
    ]
    assert sorted(
        row.post_id for _, posts in join_inputs for row in posts.collect()
    ) == [3, 4]
    assert {
        dtype for sides in join_inputs for df in sides for _, dtype in df.dtypes
    } == {"bigint"}


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(recovery, "_hashed", lambda text: length(text).cast("long"))
    assert_same_rows(run_link_recovery(spark, SHARES, POSTS), EXPECTED_RECOVERED_LINKS)


def test_null_or_empty_identities_never_match_and_duplicate_shares_are_counted(spark):
    shares = [
        *IDENTITY_SEED_SHARES,
        *[(3, "", 10_000, "c1")] * 2,
        (4, None, 10_100, "c1"),
        (5, "v", None, "c1"),
    ]
    posts = [
        *IDENTITY_SEED_POSTS,
        (3, "", 10_600, "a1"),
        (4, None, 10_700, "a1"),
        (5, "v", 10_800, "a1"),
        (6, "", None, "a1"),
    ]
    for n, (cookie, account) in enumerate(
        [(None, "a7"), ("", "a8"), ("c7", None), ("c8", "")], start=2
    ):
        shares += [
            (10 * n, "u", 10_000 * n, cookie),
            (10 * n + 1, "w", 10_000 * n, cookie),
        ]
        posts += [
            (10 * n, "u", 10_000 * n + 5, account),
            (10 * n + 1, "w", 10_000 * n + 600, account),
        ]
    assert_same_rows(
        run_link_recovery(spark, shares, posts),
        [(3, 3, "", 600, 1, 2), (4, 3, "", 700, 1, 2)],
    )
