"""Test that incremental loads produce correct tables regardless of batch order or interrupted runs."""

from contextlib import contextmanager

import pytest

from afterclick.jobs import incremental
from afterclick.jobs.incremental import LINKS, POSTS
from afterclick.models import COST, PROBABILISTIC
from afterclick.operators.reshaping import union_by_name
from afterclick.plans.maintenance import LINK_INCREMENTAL_SQL, UPSERT_POSTS_SQL
from afterclick.sources import files
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.store import Store, StoredTable
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_matches_sql, assert_same_rows, recorded_plans
from tests.datasets import make_edge_case_tables
from tests.test_streaming import SECONDS_PER_DAY, datetime_at_offset, post, share

NOTES_TABLE = StoredTable(
    Layout("notes", {"id": "bigint", "text": "string"}), key=["id"]
)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_before_the_record():
    """Simulate a worst-case failure: after a batch's data is written but before its commit is recorded."""

    def raise_failure(*_):
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "create_text", raise_failure)
        yield


def split_into_three_batches(spark, layout):
    """Split the edge-case log round-robin into three batches, ignoring arrival time so that old fetches arrive late."""
    return [
        create_local_table(
            spark, make_edge_case_tables()[layout.name][start::3], layout.ddl
        )
        for start in range(3)
    ]


def test_upsert_handles_out_of_order_duplicate_and_failed_batches(
    spark, awkward_dir, tmp_path
):
    store, (first, second, third) = Store(
        spark, str(tmp_path)
    ), split_into_three_batches(spark, RAW_POSTS)
    incremental.upsert_posts(store, "2024/3", third)
    rows_before = store.read(POSTS).collect()
    with stopping_before_the_record():
        incremental.upsert_posts(store, "2024/1", first)
    assert_same_rows(store.read(POSTS), rows_before)

    for batch_id, fetches in (
        ("2024/3", third),
        ("2024/1", first),
        ("2024/2", second),
        ("resent", third),
    ):
        incremental.upsert_posts(Store(spark, str(tmp_path)), batch_id, fetches)
    assert store.finished() == ["2024/3", "2024/1", "2024/2", "resent"]
    assert_matches_sql(store.read(POSTS), awkward_dir, UPSERT_POSTS_SQL)


def test_incremental_links_match_full_recompute_before_and_after_model_change(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    batches = dict(
        zip(
            "abc",
            zip(
                split_into_three_batches(spark, RAW_SHARES),
                split_into_three_batches(spark, RAW_POSTS),
            ),
        )
    )
    incremental.link_incremental_batch(store, "a", *batches["a"])
    with stopping_before_the_record():
        incremental.link_incremental_batch(store, "b", *batches["b"])
    for batch_id in "abcb":
        incremental.link_incremental_batch(store, batch_id, *batches[batch_id])
    assert store.finished() == ["a", "b", "c"]
    assert_matches_sql(store.read(LINKS), awkward_dir, LINK_INCREMENTAL_SQL)

    incremental.relink(store, "stricter", PROBABILISTIC)
    assert_matches_sql(
        store.read(LINKS),
        awkward_dir,
        f"{LINK_INCREMENTAL_SQL} WHERE agreements = 2 AND d < 120",
    )


def test_batch_after_relink_uses_new_model(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    (shares, *later_shares), (posts, *later_posts) = split_into_three_batches(
        spark, RAW_SHARES
    ), split_into_three_batches(spark, RAW_POSTS)
    incremental.link_incremental_batch(store, "a", shares, posts)
    incremental.relink(store, "stricter", PROBABILISTIC)
    store.compact(incremental.SHARES, POSTS, LINKS)
    with pytest.raises(ValueError, match="another model"):
        incremental.link_incremental_batch(
            store, "b", union_by_name(*later_shares), union_by_name(*later_posts), COST
        )
    incremental.link_incremental_batch(
        store, "b", union_by_name(*later_shares), union_by_name(*later_posts)
    )
    assert_matches_sql(
        store.read(LINKS),
        awkward_dir,
        f"{LINK_INCREMENTAL_SQL} WHERE agreements = 2 AND d < 120",
    )


def deliver(store, batch_id, shares, fetches):
    tables = create_local_table(
        store.spark, shares, RAW_SHARES.ddl
    ), create_local_table(store.spark, fetches, RAW_POSTS.ddl)
    incremental.link_incremental_batch(store, batch_id, *tables)


def test_history_is_joined_only_with_refetched_posts_and_shares_in_time_window(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    lookup_ids_by_table = {}
    link_calls = []
    original_read = store.read
    original_link_rows = incremental.link_rows

    def spy_read(table, ids=None):
        if ids is not None:
            lookup_ids_by_table[table.layout.name] = ids
        return original_read(table, ids)

    def spy_link_rows(shares, posts, model):
        link_calls.append(
            (
                {row.rn for row in shares.collect()},
                {row.post_id for row in posts.collect()},
            )
        )
        return original_link_rows(shares, posts, model)

    monkeypatch.setattr(store, "read", spy_read)
    deliver(store, "a", [share(1, 0)], [post(1, 5), post(2, 183, "v")])
    assert not lookup_ids_by_table

    monkeypatch.setattr(incremental, "link_rows", spy_link_rows)
    with recorded_plans(spark) as plans:
        deliver(
            store,
            "b",
            [share(2, 0, "v", SECONDS_PER_DAY), share(3, SECONDS_PER_DAY)],
            [post(1, 6, lag=SECONDS_PER_DAY), post(3, SECONDS_PER_DAY + 7)],
        )
    assert_same_rows(
        original_read(LINKS),
        [(1, 1, "u", 6, 2), (2, 2, "v", 183, 2), (3, 3, "u", 7, 2)],
    )
    assert_same_rows(lookup_ids_by_table["links"], [(1,)])
    assert ({2}, {2}) in link_calls
    # One scan each: stored links, stored shares, new posts, new shares, and new shares in a stored post's time window.
    assert plans[-1].count(") Scan parquet") == 5


def test_handles_empty_batches_and_duplicate_or_incomplete_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    null_timestamp_share = (
        9,
        "c",
        "u",
        None,
        None,
        None,
        None,
        datetime_at_offset(SECONDS_PER_DAY),
    )
    null_timestamp_post = (
        2,
        None,
        "a",
        None,
        "u",
        None,
        datetime_at_offset(SECONDS_PER_DAY),
    )
    deliver(store, "a", [share(1, 0)], [post(t_id, t_id) for t_id in (1, 2, 3, 4, 4)])
    refetches = [
        *[post(1, 1, None, SECONDS_PER_DAY)] * 2,
        null_timestamp_post,
        post(3, 1, "outdated"),
    ]
    deliver(
        store,
        "b",
        [
            *[share(2, 0, lag=SECONDS_PER_DAY)] * 2,
            share(3, 0, None, SECONDS_PER_DAY),
            null_timestamp_share,
        ],
        refetches,
    )
    deliver(store, "c", [], [])
    assert_same_rows(
        store.read(LINKS),
        [(rn, t_id, "u", t_id, 2) for rn in (1, 2) for t_id in (3, 4)],
    )


def rows_scanned(df):
    """Execute the DataFrame and count the rows output by its Parquet scans, excluding skipped pages and files."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_lookup_with_one_late_id_avoids_full_scan(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    store = Store(spark, str(tmp_path))
    for start in range(0, 800_000, 200_000):
        with store.delivery(str(start)) as batch:
            batch.merge(
                NOTES_TABLE,
                spark.range(start, start + 200_000)
                .selectExpr("id", "'x' AS text")
                .repartition(1),
            )
    ids = create_local_table(spark, [(7,), *zip(range(799_900, 800_100))], "id long")
    for _ in range(2):
        assert store.read(NOTES_TABLE, ids).count() == 101
        assert 0 < rows_scanned(store.read(NOTES_TABLE, ids)) < 80_000
        store.compact(NOTES_TABLE)


def test_apply_link_changes_is_idempotent(spark, tmp_path):
    old_links = create_local_table(
        spark,
        [(1, 1, "u", 5, 0), (2, 2, "u", 5, 1), (3, 3, "u", 5, 2)],
        LINKS.layout.ddl,
    )
    new_links = create_local_table(
        spark,
        [(2, 2, "u", 5, 2), (3, 3, "u", 5, 2), (4, 4, "u", 5, 0)],
        LINKS.layout.ddl,
    )
    store = Store(spark, str(tmp_path))
    changes = incremental.diff_links(old_links, new_links)
    assert_same_rows(
        changes.select("rn", "change_type"),
        [(1, "delete"), (2, "update"), (4, "insert")],
    )
    with store.delivery("old") as batch:
        batch.replace(LINKS, old_links)
    for change_id in ("fix", "fix", "fix under another name"):
        incremental.apply_link_changes(store, change_id, changes)
        assert_same_rows(store.read(LINKS), new_links)


def test_compaction_keeps_current_rows_and_drops_history(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id, rows in {
        "a": [(1, "x"), (2, "y")],
        "b": [(1, None), (2, "z")],
    }.items():
        with store.delivery(batch_id) as batch:
            batch.merge(
                NOTES_TABLE,
                create_local_table(spark, rows, NOTES_TABLE.layout.ddl),
                deleted="text IS NULL",
            )
    store.compact(NOTES_TABLE)
    assert_same_rows(store.read(NOTES_TABLE), [(2, "z")])
    assert store.history(NOTES_TABLE).count() == 1


def test_detects_concurrent_writer(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"), store.delivery(
        "slow"
    ), store.delivery("fast"):
        pass
    assert store.finished() == ["fast"]
