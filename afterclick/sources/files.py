"""File utilities built on the Hadoop FileSystem API, for any file system that Spark supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it recursively when the context exits."""
    path = make_temporary_folder(spark, parent, prefix)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything but Spark output files, to prevent data loss on overwrite."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        table_files = (
            file_system.globStatus(
                _resolve_hadoop_path(spark, f"{path}/{{part-*,_*,.part-*,._*}}")[1]
            )
            or []
        )
        if len(file_system.listStatus(hadoop_path)) > len(table_files):
            raise FileExistsError(
                f"{path} holds something other than an earlier output, so it is not overwritten"
            )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises `FileExistsError` if `target` already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by renaming a hidden temporary file, so readers never see a partial write."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)
