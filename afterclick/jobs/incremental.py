"""Incremental updates of the stored posts and links, one delivery (input batch) at a time.

Write volume is proportional to the size of the delivery. Existing data is read only for the time ranges and id
ranges that the delivery touches, so Parquet statistics can be used to skip files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, when

from afterclick.concurrency import run_concurrently
from afterclick.models import COST, LinkModel
from afterclick.operators.blocking import time_range_filter
from afterclick.operators.linking import agreements, link
from afterclick.operators.records import conform_raw_posts, conform_raw_shares
from afterclick.operators.reshaping import union_by_name
from afterclick.sources.model_files import model_to_dict, model_from_dict
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.store import Delivery, Store, StoredTable
from afterclick.sources.workspace import checkpoint

SHARES = StoredTable(Layout("shares", RAW_SHARES.types), order=["unix_tstamp"])
POSTS = StoredTable(
    Layout("posts", RAW_POSTS.types).plus(first_fetched_at="timestamp_ntz"),
    key=["t_id"],
)
LINKS = StoredTable(
    Layout(
        "links",
        {
            "rn": "bigint",
            "t_id": "bigint",
            "page_url": "string",
            "t_intent_time": "bigint",
            "agreements": "int",
        },
    ),
    key=["t_id", "rn"],
)


def upsert_posts(store: Store, delivery_id: str, fetched_posts: DataFrame) -> None:
    """Upsert fetched posts into the stored posts table. No-op if this delivery was already applied."""
    if delivery_id not in store.finished():
        with store.delivery(delivery_id) as delivery:
            _merge_posts(
                delivery,
                fetched_posts,
                _lookup_existing_posts(store, delivery, fetched_posts),
            )


def link_incremental_batch(
    store: Store,
    delivery_id: str,
    raw_shares: DataFrame,
    fetched_posts: DataFrame,
    model: LinkModel | None = None,
) -> None:
    """Ingest a delivery of shares and posts and update the links. No-op if this delivery was already applied.

    Each share row must appear in only one delivery. A post may appear in any number of deliveries, in any order.
    The store persists the first model used (`model`, or the cost-based default). Use `relink` to change it.
    """
    if delivery_id in store.finished():
        return
    stored_model = load_stored_model(store)
    if model and stored_model and model != stored_model:
        raise ValueError(
            f"{store.root} is linked by another model; relink it before delivering with this one"
        )
    model = model or stored_model or COST
    with store.delivery(delivery_id) as delivery:
        delivery.settings["model"] = model_to_dict(model)
        new_shares, existing_posts = run_concurrently(
            store.spark,
            lambda: conform_raw_shares(
                delivery.merge(SHARES, RAW_SHARES.require(raw_shares))
            ),
            lambda: checkpoint(_lookup_existing_posts(store, delivery, fetched_posts)),
        )
        new_posts = conform_raw_posts(
            _merge_posts(delivery, fetched_posts, existing_posts)
        )
        if delivery.version == 0:
            delivery.merge(LINKS, link_rows(new_shares, new_posts, model))
        else:
            _merge_changes(
                delivery,
                _compute_incremental_changes(
                    store, new_shares, new_posts, existing_posts.select("t_id"), model
                ),
            )


def load_stored_model(store: Store) -> LinkModel | None:
    model_dict = store.settings().get("model")
    return model_dict and model_from_dict(model_dict)


def _compute_incremental_changes(
    store: Store,
    new_shares: DataFrame,
    new_posts: DataFrame,
    refetched_ids: DataFrame,
    model: LinkModel,
) -> DataFrame:
    """Compute the link changes caused by a delivery.

    Posts in the delivery are relinked from scratch. All other posts can only gain links to the new shares.
    Within the delivery, only refetched posts were stored before, so only they can have existing rows or links.
    """
    band = None if model.distant_links else model.link_band

    def link_new_posts() -> DataFrame:
        old_shares = conform_raw_shares(store.read(SHARES)).filter(
            time_range_filter("share_time", new_posts, "post_time", band)
        )
        return link_rows(new_shares.union(old_shares), new_posts, model)

    def link_old_posts() -> DataFrame:
        versions_in_range = store.history(POSTS).filter(
            time_range_filter("t_unix_tstamp", new_shares, "share_time", band)
        )
        # Checkpoint both: the lookup scans the ids three times, and linking scans the posts twice.
        old_ids = checkpoint(
            versions_in_range.select("t_id").join(refetched_ids, "t_id", "left_anti")
        )
        old_posts = checkpoint(
            conform_raw_posts(store.read(POSTS, old_ids)).drop("account")
        )
        shares_in_range = new_shares.filter(
            time_range_filter("share_time", old_posts, "post_time", band)
        )
        return link_rows(shares_in_range, old_posts, model)

    stored_links, new_post_links, old_post_links = run_concurrently(
        store.spark,
        lambda: store.read(LINKS, refetched_ids),
        link_new_posts,
        link_old_posts,
    )
    return diff_links(stored_links, new_post_links.unionByName(old_post_links))


def relink(store: Store, change_id: str, model: LinkModel) -> None:
    """Make the stored links those of another model, writing only the links that differ."""
    if change_id not in store.finished():
        links = link_rows(
            conform_raw_shares(store.read(SHARES)),
            conform_raw_posts(store.read(POSTS)),
            model,
        )
        apply_link_changes(
            store, change_id, diff_links(store.read(LINKS), links), model
        )


def apply_link_changes(
    store: Store, change_id: str, changes: DataFrame, model: LinkModel | None = None
) -> None:
    """Apply the output of `diff_links` to the stored links. Idempotent, even under a different `change_id`.

    Pass `model` if the changes were computed with another model, so that later deliveries use it.
    """
    if change_id not in store.finished():
        with store.delivery(change_id) as delivery:
            _merge_changes(delivery, changes)
            if model:
                delivery.settings["model"] = model_to_dict(model)


def link_rows(
    shares: DataFrame, posts: DataFrame, model: LinkModel = COST
) -> DataFrame:
    """Link shares to posts and return the result in the schema of the stored links table."""
    links = link(shares, posts, model).withColumnRenamed("post_id", "t_id")
    return links.select("rn", "t_id", "page_url", "t_intent_time", agreements())


def diff_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changed links with `old` and `new` values and a `change_type` of 'insert', 'update' or 'delete'."""
    values = struct(*LINKS.layout.without(*LINKS.key).columns)
    old = old.select(*LINKS.key, values.alias("old"))
    new = new.select(*LINKS.key, values.alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        old.join(new, LINKS.key, "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_type", change_type)
    )


def _lookup_existing_posts(
    store: Store, delivery: Delivery, fetched_posts: DataFrame
) -> DataFrame:
    """Return the stored rows of the fetched posts. The id lookup is skipped for a new store, which is empty."""
    post_ids = RAW_POSTS.require(fetched_posts).select("t_id")
    return store.read(POSTS, post_ids if delivery.version else None)


def _merge_posts(
    delivery: Delivery, fetched_posts: DataFrame, existing_posts: DataFrame
) -> DataFrame:
    """Upsert one row per fetched post, keeping the latest fetch regardless of delivery order."""
    fetched_posts = RAW_POSTS.require(fetched_posts).withColumn(
        "first_fetched_at", col("fetched_at")
    )
    latest_fetch = max_by(
        struct(*RAW_POSTS.without("t_id").columns), "fetched_at"
    ).alias("newest")
    merged = union_by_name(fetched_posts, existing_posts).groupBy("t_id")
    merged = merged.agg(
        latest_fetch, F.min("first_fetched_at").alias("first_fetched_at")
    )
    return delivery.merge(POSTS, merged.select("t_id", "newest.*", "first_fetched_at"))


def _merge_changes(delivery: Delivery, changes: DataFrame) -> None:
    delivery.merge(
        LINKS,
        changes.select(*LINKS.key, "new.*", "change_type"),
        deleted="change_type = 'delete'",
    )
