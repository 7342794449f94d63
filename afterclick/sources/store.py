"""Versioned Parquet tables with atomic, crash-safe commits across tables.

Each delivery (transaction) writes only its changed rows to new folders, then commits by creating a small manifest
that lists the folders of every table. Readers use the latest manifest, so they never see a partial delivery, and a
committed delivery is never applied twice. Files are never overwritten or deleted. Concurrent writers are not
supported.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number

from afterclick.sources import files
from afterclick.sources.schemas import Layout
from afterclick.sources.tables import create_local_table, write_table

# Requested ids are grouped into ID_BUCKETS equal-width buckets, then merged into at most MAX_ID_RANGES scan ranges.
ID_BUCKETS = 65_536
MAX_ID_RANGES = 32
SETTINGS_KEY = "_settings"


@dataclass(frozen=True)
class StoredTable:
    """A table definition for a `Store`. Rows are upserted by `key`; a table without a key is append-only.

    Rows are sorted by `order` (default: the key) to enable Parquet data skipping on those columns.
    """

    layout: Layout
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    @property
    def sorted_by(self) -> Sequence[str]:
        return self.order or self.key

    @property
    def stored(self) -> Layout:
        return self.layout.plus(_deleted="boolean", _version="int")


class Store:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._records = f"{root}/deliveries"

    def finished(self) -> list[str]:
        """Return the ids of all committed deliveries, in commit order."""
        manifest_names = files.list_names(self.spark, self._records)
        return [
            unquote(name.removesuffix(".json").split("-", 1)[1])
            for name in manifest_names
        ]

    def history(self, table: StoredTable) -> DataFrame:
        """Return every stored version of every row. Filters on the result are pushed down to the Parquet scan."""
        folders = [
            f"{self.root}/{folder}"
            for folder in self._record().get(table.layout.name, [])
        ]
        if not folders:
            return create_local_table(self.spark, [], table.stored.ddl)
        return self.spark.read.schema(table.stored.ddl).parquet(*folders)

    def read(self, table: StoredTable, ids: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the key values in the single-column DataFrame `ids`.

        Ids tend to increase over time, so filtering on a few id ranges lets Parquet skip most old rows.
        """
        df = self.history(table)
        if ids is not None:
            df = df.filter(build_id_range_filter(ids)).join(
                ids.distinct(), ids.columns, "left_semi"
            )
        if table.key:
            version_rank = row_number().over(
                Window.partitionBy(*table.key).orderBy(desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1 AND NOT _deleted")
        return df.select(table.layout.columns)

    @contextmanager
    def delivery(self, delivery_id: str) -> Iterator["Delivery"]:
        """Stage changes and commit them atomically if the block exits without an error."""
        committed_ids = self.finished()
        if delivery_id in committed_ids:
            raise ValueError(
                f"delivery {delivery_id!r} has already been applied to {self.root}"
            )
        delivery = Delivery(self.root, len(committed_ids), self._record())
        yield delivery
        if self.finished() != committed_ids:
            raise RuntimeError(
                f"another writer changed {self.root} during delivery {delivery_id!r}"
            )
        manifest_name = f"{delivery.version:09d}-{quote(delivery_id, safe='')}.json"
        manifest = {**delivery.folders, SETTINGS_KEY: delivery.settings}
        files.create_text(
            self.spark,
            f"{self._records}/{manifest_name}",
            json.dumps(manifest, indent=1),
        )

    def compact(self, *tables: StoredTable) -> None:
        """Rewrite the tables in sort order, dropping superseded and deleted rows. Tables not in the store are skipped.

        Run this periodically to keep reads fast: each table becomes one folder of files with non-overlapping ranges.
        """
        with self.delivery(f"compaction-{uuid.uuid4().hex}") as delivery:
            for table in tables:
                if table.layout.name in delivery.folders:
                    df = self.read(table)
                    delivery.replace(
                        table,
                        (
                            df.repartitionByRange(*table.sorted_by)
                            if table.sorted_by
                            else df
                        ),
                    )

    def settings(self) -> dict[str, object]:
        """Return the settings persisted by earlier deliveries."""
        return self._record().get(SETTINGS_KEY, {})

    def _record(self) -> dict:
        names = files.list_names(self.spark, self._records)
        return (
            json.loads(files.read_text(self.spark, f"{self._records}/{names[-1]}"))
            if names
            else {}
        )


def build_id_range_filter(ids: DataFrame) -> Column:
    """Build a predicate of a few ranges that covers all values in single-column `ids` and excludes the widest gaps."""
    (id_col,) = ids.columns
    min_id, max_id = ids.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return lit(False)
    bucket = expr(f"{id_col} div {(max_id - min_id) // ID_BUCKETS + 1}")
    bounds = sorted(
        row[1:]
        for row in ids.dropna()
        .groupBy(bucket)
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_ID_RANGES - 1]), len(bounds)]
    ranges = (
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    )
    return expr(
        " OR ".join(
            f"{id_col} >= {lower} AND {id_col} <= {upper}" for lower, upper in ranges
        )
    )


class Delivery:
    """A transaction that stages changes to tables and `settings`. Readers see none of them until it is committed."""

    def __init__(self, root: str, version: int, record: Mapping) -> None:
        self.root = root
        self.version = version
        self.folders = dict(record)
        self.settings = self.folders.pop(SETTINGS_KEY, {})

    def merge(
        self, table: StoredTable, rows: DataFrame, deleted: str = "false"
    ) -> DataFrame:
        """Upsert `rows`, marking those that match the SQL condition `deleted` as deleted. Return the written rows."""
        table_name = table.layout.name
        folder = f"{table_name}/{self.version:09d}-{uuid.uuid4().hex}"
        versioned_df = rows.withColumns(
            {"_deleted": expr(deleted), "_version": lit(self.version)}
        )
        versioned_df = table.stored.require(versioned_df)
        sorted_df = (
            versioned_df.sortWithinPartitions(*table.sorted_by)
            if table.sorted_by
            else versioned_df
        )
        written_df = write_table(sorted_df, f"{self.root}/{folder}")
        self.folders[table_name] = [*self.folders.get(table_name, []), folder]
        return written_df.select(table.layout.columns)

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self.folders.pop(table.layout.name, None)
        self.merge(table, rows)
