"""Helpers for reading and writing Parquet tables and creating small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterclick.sources import files
from afterclick.sources.schemas import Layout


def table_path(data_dir: str, layout: Layout) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{layout.name}.parquet"


def scan_parquet(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a Parquet file or folder, raising an error if any declared column is missing.

    The stored schema is validated rather than overridden, because Spark would fill a missing column with nulls.
    """
    return layout.require(spark.read.parquet(path))


def read_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, layout), layout)


def to_single_partition(table: DataFrame, order: Sequence[str] | None) -> DataFrame:
    """Repartition into one sorted partition if `order` is given. A single task writes it, so keep this opt-in."""
    return table.repartition(1).sortWithinPartitions(*order) if order else table


def write_table(
    table: DataFrame, path: str, single_file_order: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that downstream steps do not recompute it."""
    files.check_safe_to_overwrite(table.sparkSession, path)
    to_single_partition(table, single_file_order).write.parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Spark knows its exact size and reads it without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
