"""Mergeable sketches of the logs: approximate distinct users per article, and heavy hitters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from afterclick.functions.times import utc_month
from afterclick.operators.reshaping import explode_cases, union_by_name

# 2^14 registers give a relative error of 0.8%. Low-cardinality sketches stay small and almost exact.
HLL_LG_CONFIG_K = 14
# Number of tasks that merge the per-partition sketches before the final merge.
MERGE_TASKS = 256


def build_audience_sketches(shares: DataFrame, posts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of `cookies` and `accounts` per article and UTC `month`."""
    # Hash the IDs first because the sketch ignores empty strings.
    hashed_ids = union_by_name(
        shares.dropna(subset=["page_url", "share_time", "cookie"]).select(
            "page_url",
            utc_month("share_time").alias("month"),
            xxhash64("cookie").alias("cookies"),
        ),
        posts.dropna(subset=["page_url", "post_time", "account"]).select(
            "page_url",
            utc_month("post_time").alias("month"),
            xxhash64("account").alias("accounts"),
        ),
    )
    sketches = (
        hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(column)
        for column in ("cookies", "accounts")
    )
    return hashed_ids.groupBy("page_url", "month").agg(*sketches)


def estimate_audience(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate distinct cookies and accounts per article and `period`. Each of `periods` maps `month` to a period."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(column)).alias(column)
        for column in ("cookies", "accounts")
    )
    return (
        sketches.withColumn("period", explode(array(*periods)))
        .groupBy("page_url", "period")
        .agg(*estimates)
    )


def find_heavy_hitters(
    df: DataFrame, min_fraction: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """For each column (`kind`), find the non-null values (`val`) that occur in at least `min_fraction` of the rows.

    Uses frequent-item sketches in a single pass, so no input rows are shuffled. `estimated_rows` is accurate to
    within `max_error` times the row count, and values up to twice that far below the threshold may also be returned.
    """
    # A sketch that tracks t items has an error of at most 3.5 / t of the row count.
    max_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_fraction - 2 * max_error)) + 1

    def build_sketch_exprs(function_name: str) -> list[Column]:
        return [
            expr(f"{function_name}({column}, {max_tracked}) AS {column}")
            for column in df.columns
        ]

    merged = (
        df.groupBy(spark_partition_id() % MERGE_TASKS)
        .agg(count("*").alias("rows"), *build_sketch_exprs("approx_top_k_accumulate"))
        # Combining zero sketches raises an error. Grouping by a constant yields no groups on empty input.
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("rows"), *build_sketch_exprs("approx_top_k_combine"))
    )
    top_items = {
        column: expr(f"approx_top_k_estimate({column}, {top_k})")
        for column in df.columns
    }
    return (
        merged.select("rows", explode_cases("kind", top_items, "top"))
        .select("rows", "kind", inline("top").alias("val", "estimated_rows"))
        .filter(
            isnotnull("val")
            & (col("estimated_rows") >= (min_fraction - max_error) * col("rows"))
        )
        .drop("rows")
    )
