"""Test helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        ).fetchall()
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and with a 1e-9 tolerance for floats."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of the DuckDB query."""
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in run_sql(data_dir, f"DESCRIBE {sql}")
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, run_sql(data_dir, sql))


def assert_matches_distribution(samples: Iterable, weights: Mapping) -> None:
    """Assert that only values with positive weight were sampled, each roughly in proportion to its weight."""
    counts = Counter(samples)
    assert all(weights.get(value, 0) > 0 for value in counts)
    scale = counts.total() / sum(weights.values())
    for value, weight in weights.items():
        assert (
            abs(counts[value] - scale * weight) <= 5 * math.sqrt(scale * weight) + 5
        ), value


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


class RecordedPlans(list):
    def record(self, df: DataFrame) -> None:
        self.append(get_physical_plan(df))


_PLANS_BY_SESSION: dict[SparkSession, RecordedPlans] = {}


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[RecordedPlans]:
    """Record the plan of each DataFrame the session writes or checkpoints in the block; the final plan omits these."""
    _PLANS_BY_SESSION[spark] = RecordedPlans()
    try:
        yield _PLANS_BY_SESSION[spark]
    finally:
        del _PLANS_BY_SESSION[spark]


def wrap_with_plan_recording(method: Callable) -> Callable:
    """Wrap a DataFrame method so that `recorded_plans` captures the DataFrame's plan on each call."""

    def wrapper(df: DataFrame, *args):
        if df.sparkSession in _PLANS_BY_SESSION:
            _PLANS_BY_SESSION[df.sparkSession].record(df)
        return method(df, *args)

    return wrapper
