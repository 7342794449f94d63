"""Reshaping and aggregation helpers for computing several results in a single pass."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from afterclick.functions.numbers import as_column
from afterclick.sources.tables import create_local_table


def explode_cases(
    label_col: str, cases: Mapping[object, Column | str], value_col: str
) -> Column:
    """Explode each row into one row per case, with the case name in `label_col` and its expression in `value_col`."""
    structs = (
        struct(lit(name).alias(label_col), as_column(expr).alias(value_col))
        for name, expr in cases.items()
    )
    return inline(array(*structs))


def aggregate_grouping_sets(
    df: DataFrame,
    label_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
    *aggregates: Column,
    within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate over named grouping sets. `label_col` holds each row's set name; columns outside that set are null."""
    columns = list(
        dict.fromkeys(
            column for set_cols in grouping_sets.values() for column in set_cols
        )
    )

    def grouping_id(set_cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in set_cols
        )

    set_name = coalesce(
        *(
            when(col("_set") == grouping_id(set_cols), name)
            for name, set_cols in grouping_sets.items()
        )
    )
    grouped = df.groupingSets(
        [[*within, *set_cols] for set_cols in grouping_sets.values()], *within, *columns
    )
    return (
        grouped.agg(F.grouping_id().alias("_set"), *aggregates)
        .withColumn(label_col, set_name)
        .drop("_set")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union is equivalent to a full outer join of aggregates, but takes one shuffle instead of three.
    """
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def with_empty_groups(
    df: DataFrame, groups: Iterable[Sequence], schema: str
) -> DataFrame:
    """Append a null-filled row for each listed group, so that groups without data still appear in aggregations."""
    return union_by_name(df, create_local_table(df.sparkSession, groups, schema))


def count_by_all_columns(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in column `name`."""
    return df.groupBy(*df.columns).agg(count("*").alias(name))


def row_counts(df: DataFrame, name: str = "rows", **conditions: Column) -> DataFrame:
    """Return one row with the total row count and the count matching each condition, computed in a single pass."""
    counts = (
        count_if(condition).alias(label) for label, condition in conditions.items()
    )
    return df.agg(count("*").alias(name), *counts)
