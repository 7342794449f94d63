"""Incremental loads and corrections for stored tables. These queries backfill a new store from the logs."""

from pyspark.sql import DataFrame, SparkSession

from afterclick.jobs import incremental
from afterclick.jobs.inputs import read_logs
from afterclick.plans import common_sql as sql
from afterclick.sources.deliveries import split_into_deliveries
from afterclick.sources.schemas import RAW_POSTS, RAW_SHARES, Layout
from afterclick.sources.store import Store
from afterclick.sources.tables import read_table, write_table
from afterclick.sources.workspace import make_scratch_folder


def _load_delivery_batches(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> dict[str, list[DataFrame]]:
    logs = {layout.name: read_table(spark, data_dir, layout) for layout in layouts}
    return {
        f"backfill-{batch_index}": [
            spark.read.schema(layout.ddl).parquet(paths[layout.name])
            for layout in layouts
        ]
        for batch_index, paths in enumerate(
            split_into_deliveries(logs, make_scratch_folder(spark, "deliveries"))
        )
    }


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the post log batch by batch and return the resulting post table."""
    store = Store(spark, make_scratch_folder(spark, "post-store"))
    for delivery_id, (raw_posts,) in _load_delivery_batches(
        spark, data_dir, RAW_POSTS
    ).items():
        incremental.upsert_posts(store, delivery_id, raw_posts)
    return store.read(incremental.POSTS)


UPSERT_POSTS_SQL = """
SELECT *, min(fetched_at) OVER (PARTITION BY t_id) AS first_fetched_at FROM raw_posts
QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY fetched_at DESC) = 1
"""


def link_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the share and post logs batch by batch and return the resulting link table."""
    store = Store(spark, make_scratch_folder(spark, "link-store"))
    for delivery_id, (raw_shares, raw_posts) in _load_delivery_batches(
        spark, data_dir, RAW_SHARES, RAW_POSTS
    ).items():
        incremental.link_incremental_batch(store, delivery_id, raw_shares, raw_posts)
    return store.read(incremental.LINKS)


LINK_INCREMENTAL_SQL = f"""
WITH {sql.LOG_PAIRS_CTE}
SELECT rn, t_id, block AS page_url, d AS t_intent_time, loc + dev AS agreements FROM links
"""


def relink_after_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a link table built with swapped tablet and phone codes and return the applied changes."""
    store = Store(spark, make_scratch_folder(spark, "link-store"))
    with store.delivery("crossed-device-codes") as delivery:
        delivery.replace(
            incremental.LINKS,
            incremental.link_rows(*read_logs(spark, data_dir, aligned=False)),
        )

    corrected_links = incremental.link_rows(*read_logs(spark, data_dir))
    changes = write_table(
        incremental.diff_links(store.read(incremental.LINKS), corrected_links),
        f"{store.root}/changes",
    )
    incremental.apply_link_changes(store, "aligned-device-codes", changes)
    return changes.selectExpr(
        "rn",
        "t_id",
        "change_type",
        "old.agreements AS old_agreements",
        "new.agreements AS new_agreements",
    )


RELINK_AFTER_MODEL_CHANGE_SQL = f"""
WITH {sql.LOG_PAIRS_CTE},
versions AS (
    SELECT rn, t_id, loc + (category = client)::INT AS crossed,
           CASE WHEN {sql.cost_rule_sql("crossed")} THEN crossed END AS old_agreements,
           CASE WHEN {sql.cost_rule_sql()} THEN loc + dev END AS new_agreements
    FROM pairs WHERE d BETWEEN 0 AND 300
)
SELECT rn, t_id,
       CASE WHEN old_agreements IS NULL THEN 'insert' WHEN new_agreements IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       old_agreements, new_agreements
FROM versions WHERE old_agreements IS DISTINCT FROM new_agreements
"""
