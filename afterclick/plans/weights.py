"""Queries that fit weights, thresholds and classifiers to the data instead of setting them manually."""

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from afterclick.functions.numbers import total
from afterclick.jobs.inputs import labelled_paths, read_labelled, read_logs
from afterclick.jobs.training import (
    refit_cost_weights,
    refit_probabilistic,
    train_pair_classifier,
)
from afterclick.models import OBSERVED_BAND, PROBABILISTIC, SAME_SECOND_BAND
from afterclick.operators.blocking import Blocking
from afterclick.operators.census import (
    COMPARISON_COLUMNS,
    add_remaining_pairs,
    count_compared_pairs,
    tally_all_pairs,
    tally_pairs_in_band,
)
from afterclick.operators.estimation import (
    COMPARISON_FIELDS,
    estimate_threshold,
    estimate_weights,
    fit_mixture,
    log2_ratio,
)
from afterclick.operators.reshaping import with_empty_groups
from afterclick.plans import common_sql as sql
from afterclick.sources.tables import create_local_table
from afterclick.sources.workspace import make_scratch_folder


def agreement_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all blocked pairs by agreement pattern and compute each pattern's true match rate."""
    pair_counts = tally_all_pairs(
        *read_labelled(spark, data_dir), PROBABILISTIC.time_band
    )
    agreement_columns = {
        f"{field}_agrees": agrees
        for field, agrees in PROBABILISTIC.agreements().items()
    }
    all_patterns = product([False, True], repeat=len(agreement_columns))
    return (
        with_empty_groups(
            pair_counts.withColumns(agreement_columns),
            all_patterns,
            ", ".join(f"{name} boolean" for name in agreement_columns),
        )
        .groupBy(*agreement_columns)
        .agg(
            total("pairs").alias("pairs"),
            total("pairs", col("is_true")).alias("true_pairs"),
        )
        .withColumn("match_rate", try_divide("true_pairs", "pairs"))
    )


AGREEMENT_PATTERN_COUNTS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
counts AS (SELECT soon, loc, dev, count(*) AS n, count(*) FILTER (is_true) AS yes FROM pairs GROUP BY ALL)
SELECT soon = 1 AS time_agrees, loc = 1 AS location_agrees, dev = 1 AS device_agrees, coalesce(n, 0) AS pairs,
       coalesce(yes, 0) AS true_pairs, yes / n AS match_rate
FROM range(2) a(soon) CROSS JOIN range(2) b(loc) CROSS JOIN range(2) c(dev) LEFT JOIN counts USING (soon, loc, dev)
"""


def estimate_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's m and u probabilities and its agreement and disagreement weights."""
    return estimate_weights(
        tally_all_pairs(*read_labelled(spark, data_dir), PROBABILISTIC.time_band)
    )


ESTIMATE_FIELD_WEIGHTS_SQL = (
    f"WITH {sql.LABELLED_PAIRS_CTE} {sql.field_weights_sql('pairs')}"
)


def estimate_match_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probabilistic score at which a blocked pair has a 90% match probability."""
    records = read_labelled(spark, data_dir)
    pair_counts = tally_pairs_in_band(*records, SAME_SECOND_BAND)
    return estimate_threshold(
        add_remaining_pairs(pair_counts, *records, with_agreements=False)
    )


ESTIMATE_MATCH_THRESHOLD_SQL = (
    f"WITH {sql.LABELLED_PAIRS_CTE} {sql.match_threshold_sql('pairs')}"
)


def city_specific_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a location weight per city, since a rare city is stronger evidence than a common or short-named one."""
    shares, posts = read_labelled(spark, data_dir)
    shares = shares.filter("city IS NOT NULL").withColumn("town", col("city"))
    pair_counts = tally_all_pairs(
        shares, posts, SAME_SECOND_BAND, by=["town"]
    ).withColumnRenamed("town", "city")
    is_true = pair_counts.is_true
    agrees = pair_counts.score_location == 1
    city_counts = pair_counts.groupBy("city").agg(
        total("pairs", is_true).alias("true_pairs"),
        total("pairs", ~is_true).alias("other_pairs"),
        total("pairs", agrees & is_true).alias("agreeing_true"),
        total("pairs", agrees & ~is_true).alias("agreeing_other"),
    )
    m = try_divide("agreeing_true", "true_pairs")
    u = try_divide("agreeing_other", "other_pairs")
    return city_counts.withColumn("wm", log2_ratio(m, u))


CITY_SPECIFIC_WEIGHTS_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE}
SELECT lower(synth_geo_city) AS city, count(*) FILTER (is_true) AS true_pairs,
       count(*) FILTER (NOT is_true) AS other_pairs, count(*) FILTER (loc = 1 AND is_true) AS agreeing_true,
       count(*) FILTER (loc = 1 AND NOT is_true) AS agreeing_other,
       log2((nullif(agreeing_true, 0) / true_pairs) / (nullif(agreeing_other, 0) / other_pairs)) AS wm
FROM pairs WHERE synth_geo_city IS NOT NULL GROUP BY city
"""


def em_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate m and u probabilities and the match fraction from the unlabelled logs by expectation-maximization."""
    fit = fit_mixture(
        count_compared_pairs(
            *read_logs(spark, data_dir), Blocking(OBSERVED_BAND), COMPARISON_COLUMNS
        )
    )
    estimates = {
        field: (fit.m[field], fit.u[field], fit.match_fraction)
        for field in COMPARISON_FIELDS
    }
    rows = [
        (field, *(None if math.isnan(value) else value for value in values))
        for field, values in estimates.items()
    ]
    return create_local_table(
        spark, rows, "field string, m double, u double, match_fraction double"
    )


def fit_logistic_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-odds weights for time, location and device by logistic regression on the labelled data."""
    return refit_cost_weights(
        spark, *labelled_paths(data_dir), make_scratch_folder(spark, "logistic-model")
    )


def refit_probabilistic_linker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the probabilistic weights and threshold on 80% of the posts and evaluate on the held-out 20%."""
    metrics = refit_probabilistic(
        spark,
        *labelled_paths(data_dir),
        make_scratch_folder(spark, "probabilistic-model"),
    )
    return metrics.select("threshold", "tp", "fp", "fn", "tn", "f1")


REFIT_PROBABILISTIC_LINKER_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
model AS (
    SELECT count(*) FILTER (is_true) AS yes, count(*) FILTER (NOT is_true) AS no,
           (count(*) FILTER (is_true AND soon = 1) + 1) / (yes + 2) AS m_time,
           (count(*) FILTER (is_true AND loc = 1) + 1) / (yes + 2) AS m_loc,
           (count(*) FILTER (is_true AND dev = 1) + 1) / (yes + 2) AS m_dev,
           (count(*) FILTER (NOT is_true AND soon = 1) + 1) / (no + 2) AS u_time,
           (count(*) FILTER (NOT is_true AND loc = 1) + 1) / (no + 2) AS u_loc,
           (count(*) FILTER (NOT is_true AND dev = 1) + 1) / (no + 2) AS u_dev,
           log2(9 * (no + 1) / (yes + 1)) AS threshold
    FROM pairs WHERE post_id % 5 != 0
),
judged AS (
    SELECT threshold, is_true,
           log2(if(soon = 1, m_time / u_time, (1 - m_time) / (1 - u_time)))
           + log2(if(loc = 1, m_loc / u_loc, (1 - m_loc) / (1 - u_loc)))
           + log2(if(dev = 1, m_dev / u_dev, (1 - m_dev) / (1 - u_dev))) >= threshold AS linked
    FROM model LEFT JOIN (SELECT * FROM pairs WHERE post_id % 5 = 0) ON true
)
SELECT *, {sql.F1_SQL} AS f1
FROM (SELECT threshold, {sql.OUTCOME_COUNTS_SQL}, count(*) FILTER (NOT linked AND NOT is_true) AS tn FROM judged GROUP BY ALL)
"""


def learned_link_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict match probabilities for held-out posts' candidate pairs, using features that include competing pairs."""
    model_dir = make_scratch_folder(spark, "classifier")
    return train_pair_classifier(
        spark, *labelled_paths(data_dir), model_dir, use_generic_location=True
    )
