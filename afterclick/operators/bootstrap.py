"""Article-level bootstrap using exact multinomial resampling distributed across tasks."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile, pmod, when, xxhash64

from afterclick.models import COST, PROBABILISTIC, LinkModel
from afterclick.operators.evaluation import outcome_aggregates, tally_for_models
from afterclick.operators.reshaping import (
    count_by_all_columns,
    explode_cases,
    with_empty_groups,
)
from afterclick.sources.workspace import checkpoint

NUM_RESAMPLES = 2_000
PROFILES_PER_STRATUM = 500
MAX_STRATA = 4_096
ORIGINAL_SAMPLE_ID = -1


def resample_totals(df: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return the column totals for each `resample`, which draws as many rows as `df` has, with replacement.

    Identical rows are deduplicated into counted profiles, which are hash-partitioned into strata. Every task derives
    the same allocation of draws to strata from the seed, then samples within its own stratum. Resample
    `ORIGINAL_SAMPLE_ID` holds the totals of the original data.
    """
    columns = df.columns
    profiles = checkpoint(count_by_all_columns(df, "copies"))
    num_strata = min(
        max(math.ceil(profiles.count() / PROFILES_PER_STRATUM), 2), MAX_STRATA
    )
    profiles = profiles.withColumn("stratum", pmod(xxhash64(*columns), lit(num_strata)))
    size_by_stratum = dict(profiles.groupBy("stratum").sum("copies").collect())
    sizes = np.array([size_by_stratum.get(stratum, 0) for stratum in range(num_strata)])

    def resample_stratum(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        (stratum,) = key
        pdf = pdf.sort_values(columns)
        original_counts = pdf.copies.to_numpy()
        draws_per_stratum = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), resamples
        )
        sampled_counts = np.random.default_rng([seed, stratum + 1]).multinomial(
            draws_per_stratum[:, stratum], original_counts / original_counts.sum()
        )
        totals = np.vstack([original_counts, sampled_counts]) @ pdf[columns].to_numpy()
        return pd.DataFrame(totals, columns=columns).assign(
            resample=range(ORIGINAL_SAMPLE_ID, resamples)
        )

    stratum_totals = profiles.groupBy("stratum").applyInPandas(
        resample_stratum, df.withColumn("resample", lit(0)).schema
    )
    return stratum_totals.groupBy("resample").agg(
        *(F.sum(column).alias(column) for column in columns)
    )


def f1_intervals(
    shares: DataFrame,
    posts: DataFrame,
    seed: int,
    models: Sequence[LinkModel] = (COST, PROBABILISTIC),
    resamples: int = NUM_RESAMPLES,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute percentile confidence intervals for two models' F1 scores and their difference (first minus second).

    Whole articles are resampled because pairs from the same article share records and are not independent.
    """
    aggregates = (
        aggregate
        for model in models
        for aggregate in outcome_aggregates(model.accepts(), f"{model.name}_")
    )
    article_counts = (
        tally_for_models(shares, posts, models, by=["page_url"])
        .groupBy("page_url")
        .agg(*aggregates)
        .drop("page_url")
    )
    totals = resample_totals(article_counts, resamples, seed)

    statistics = {
        model.name: expr(
            "nvl(try_divide(2 * {0}_tp, 2 * {0}_tp + {0}_fp + {0}_fn), 0)".format(
                model.name
            )
        )
        for model in models
    }
    first_f1, second_f1 = statistics.values()
    statistics["difference"] = first_f1 - second_f1
    values = totals.select("resample", explode_cases("statistic", statistics, "value"))

    is_original = col("resample") == ORIGINAL_SAMPLE_ID
    tail_probability = (1 - confidence) / 2
    return (
        with_empty_groups(values, [(name,) for name in statistics], "statistic string")
        .groupBy("statistic")
        .agg(
            F.max(when(is_original, col("value"))).alias("estimate"),
            percentile(when(~is_original, col("value")), tail_probability).alias(
                "ci_low"
            ),
            percentile(when(~is_original, col("value")), 1 - tail_probability).alias(
                "ci_high"
            ),
        )
        .fillna(0.0)
    )
