"""Intermediate results that outlive any executor, in the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from afterclick.sources import files
from afterclick.sources.tables import create_local_table, write_table

_WORKSPACE_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. `spark.checkpoint.dir` is optional only in local mode."""
    sc = spark.sparkContext
    with _WORKSPACE_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None)
                or _make_local_fallback_folder(spark)
            )
    return sc.getCheckpointDir()


def _make_local_fallback_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return files.make_temporary_folder(
        spark, f"file://{tempfile.gettempdir()}", "afterclick"
    )


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that lasts until the enclosing `scratch_scope` or application ends."""
    return files.make_temporary_folder(
        spark, _SCRATCH_SCOPE.get() or get_shared_folder(spark), purpose
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block, including their tables."""
    with files.short_lived_folder(spark, get_shared_folder(spark), "scope") as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage and truncate its lineage.

    Also use this before joining an aggregate back to its skewed input: Spark's skew join optimization applies only
    if both sides come directly from a shuffle.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use this instead of `checkpoint` between loop iterations.

    A checkpoint retains the plan's size estimate. Every join multiplies these estimates, so after a few iterations
    they have millions of digits and query planning stalls. A written table reports its actual size.
    """
    return write_table(df, f"{make_scratch_folder(df.sparkSession, 'pass')}/table")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Eagerly evaluate `df`: broadcast it if it has at most `max_rows` rows, else checkpoint it. Return None if empty.

    Without the hint, Spark only discovers that a computed table is small after shuffling the other side of the join.
    """
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        return checkpoint(df)
    return (
        broadcast(create_local_table(df.sparkSession, rows, df.schema))
        if rows
        else None
    )
