"""Cost model tuning: evaluate alternative fields, parameters and rules. Each query joins the data only once."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, explode, lit, rank

from afterclick.functions.accuracy import f1, precision, recall
from afterclick.functions.numbers import to_indicator
from afterclick.functions.similarity import (
    device_similarity,
    location_similarity,
    contains_city,
    contains_city_as_word,
    temporal_similarity,
)
from afterclick.jobs.inputs import read_labelled
from afterclick.jobs.training import NUM_FOLDS, with_fold
from afterclick.models import COST, ComparisonColumns, meets_threshold
from afterclick.operators.blocking import Blocking
from afterclick.operators.census import (
    count_pairs,
    tally_all_pairs,
    tally_pairs_in_band,
)
from afterclick.operators.evaluation import (
    cross_validate,
    outcome_aggregates,
    outcomes_by_rule,
)
from afterclick.operators.linking import TRUE_DELAY_EXPR, agreements, is_true_pair
from afterclick.operators.records import NO_CITY
from afterclick.operators.reshaping import with_empty_groups
from afterclick.plans import common_sql as sql

DECAY_GRID = {
    "decay_scale": [55, 110, 220],
    "origin": [0, 5, 30],
    "time_weight": [2, 3, 4],
}
# Candidate thresholds, from just above the best score for location and device alone up to the maximum score.
THRESHOLDS = [hundredths / 100 for hundredths in range(205, 501, 5)]


def field_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of time, location and device by evaluating the model without each field."""
    variants = {
        "all": COST,
        "no_location": replace(COST, location_weight=0),
        "no_device": replace(COST, device_weight=0),
        "time_only": replace(COST, location_weight=0, device_weight=0),
        "no_time": replace(
            COST, time_weight=0, threshold=COST.distant_score(location=1, device=1)
        ),
    }
    pair_counts = tally_all_pairs(*read_labelled(spark, data_dir), COST.link_band)
    outcomes = outcomes_by_rule(
        pair_counts,
        "variant_name",
        {name: model.accepts() for name, model in variants.items()},
    )
    return outcomes.select("*", precision(), recall(), f1())


FIELD_ABLATION_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
judged AS (
    SELECT variant_name, is_true,
           CASE variant_name WHEN 'all' THEN cost_links WHEN 'no_location' THEN {sql.cost_rule_sql("dev")}
                             WHEN 'no_device' THEN {sql.cost_rule_sql("loc")} WHEN 'time_only' THEN {sql.cost_rule_sql("0")}
                             ELSE loc + dev = 2 END AS linked
    FROM unnest(['all', 'no_location', 'no_device', 'time_only', 'no_time']) variants(variant_name)
    LEFT JOIN pairs ON true
)
SELECT *, {sql.PRECISION_SQL} AS "precision", {sql.RECALL_SQL} AS recall, {sql.F1_SQL} AS f1
FROM (SELECT variant_name, {sql.OUTCOME_COUNTS_SQL} FROM judged GROUP BY variant_name)
"""


def decay_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the cost model's decay scale, origin and time weight, and rank the results by F1."""
    pair_counts = tally_pairs_in_band(*read_labelled(spark, data_dir), COST.time_band)
    trials = with_empty_groups(pair_counts, [(0,)], "pairs long")
    for parameter, values in DECAY_GRID.items():
        trials = trials.withColumn(parameter, explode(lit(values)))
    similarity = temporal_similarity(
        "t_intent_time", scale="decay_scale", origin="origin"
    )
    trials = trials.withColumn(
        "linked",
        meets_threshold(col("time_weight") * similarity + agreements(), COST.threshold),
    )
    metrics = (
        trials.groupBy(*DECAY_GRID)
        .agg(*outcome_aggregates(trials.linked))
        .select("*", f1())
    )
    return metrics.withColumn(
        "f1_rank", rank().over(Window.orderBy(desc_nulls_last("f1")))
    )


DECAY_PARAMETER_GRID_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
judged AS (
    SELECT decay_scale, origin, time_weight, is_true,
           time_weight * if(d > 0 AND d < 300,
               round_even(100 * pow(2, -greatest(abs(d - origin) - 5, 0) / decay_scale), 0), 0
           ) + 100 * (loc + dev) >= 300 AS linked
    FROM unnest([55, 110, 220]) a(decay_scale) CROSS JOIN unnest([0, 5, 30]) b(origin)
    CROSS JOIN unnest([2, 3, 4]) c(time_weight)
    LEFT JOIN (SELECT * FROM pairs WHERE is_true OR d BETWEEN 0 AND 300) ON true
)
SELECT *, {sql.F1_SQL} AS f1, (rank() OVER (ORDER BY coalesce({sql.F1_SQL}, 0) DESC))::INT AS f1_rank
FROM (SELECT decay_scale, origin, time_weight, {sql.OUTCOME_COUNTS_SQL} FROM judged GROUP BY ALL)
"""


def compare_location_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stricter location rules with the substring rule, which can falsely match short or missing city names."""
    known_city_match = (
        location_similarity("city", "location", missing=["", NO_CITY]) == 1
    )
    rules = {
        "substring": contains_city("location", "city"),
        "known_city": known_city_match,
        "whole_word": known_city_match & contains_city_as_word("location", "city"),
        "equal": known_city_match & (col("location") == col("city")),
    }
    device_score = device_similarity("share_category", "post_category").alias(
        "score_device"
    )
    group_columns = [
        "t_intent_time",
        device_score,
        "true_match",
        is_true_pair(),
        *(to_indicator(rules[rule]).alias(rule) for rule in rules),
    ]
    shares, posts = read_labelled(spark, data_dir)
    blocking = Blocking(COST.link_band, also_delay=TRUE_DELAY_EXPR)
    pair_counts = count_pairs(
        shares.drop("rn"), posts.drop("post_id"), blocking, group_columns
    )
    link_conditions = {
        rule: COST.accepts(ComparisonColumns(location=rule)) for rule in rules
    }
    return outcomes_by_rule(pair_counts, "rule", link_conditions).select("*", f1())


COMPARE_LOCATION_RULES_SQL = rf"""
WITH {sql.LABELLED_PAIRS_CTE},
texts AS (
    SELECT d, dev, is_true, lower(synth_geo_city) AS city, lower(t_synth_location) AS place
    FROM pairs WHERE is_true OR d BETWEEN 0 AND 300
),
compared_by_rule AS (
    SELECT *, coalesce(CASE
               WHEN rule = 'substring' THEN contains(place, city)
               WHEN city IN ('', 'no city') THEN false
               WHEN rule = 'known_city' THEN contains(place, city)
               WHEN rule = 'whole_word' THEN regexp_matches(place, '(^|\PL)' || regexp_escape(city) || '($|\PL)')
               ELSE place = city END, false)::INT AS agrees
    FROM unnest(['substring', 'known_city', 'whole_word', 'equal']) rules(rule) LEFT JOIN texts ON true
),
judged AS (SELECT *, {sql.cost_rule_sql("agrees + dev")} AS linked FROM compared_by_rule)
SELECT *, {sql.F1_SQL} AS f1 FROM (SELECT rule, {sql.OUTCOME_COUNTS_SQL} FROM judged GROUP BY rule)
"""


def cross_validate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of five folds of posts, tune the cost threshold on the other folds and evaluate on the held-out fold."""
    shares, posts = read_labelled(spark, data_dir)
    pair_counts = tally_pairs_in_band(
        shares, with_fold(posts), COST.time_band, by=["fold"]
    )
    return cross_validate(pair_counts, COST.score(), THRESHOLDS, NUM_FOLDS)


CROSS_VALIDATE_THRESHOLD_SQL = f"""
WITH {sql.LABELLED_PAIRS_CTE},
judged AS (
    SELECT fold::INT AS fold, cents, (post_id % 5 + 5) % 5 = fold AS own, is_true, round(100 * cost) >= cents AS linked
    FROM range(5) folds(fold) CROSS JOIN range(205, 501, 5) thresholds(cents)
    LEFT JOIN (SELECT * FROM pairs WHERE is_true OR d BETWEEN 0 AND 300) ON true
),
counts AS (
    SELECT fold, cents, wanted, {sql.OUTCOME_COUNTS_SQL}
    FROM (SELECT * REPLACE (if(own = wanted, is_true, NULL) AS is_true) FROM judged, unnest([true, false]) w(wanted))
    GROUP BY ALL
),
chosen AS (
    SELECT fold, cents FROM counts WHERE NOT wanted
    QUALIFY row_number() OVER (PARTITION BY fold ORDER BY coalesce({sql.F1_SQL}, 0) DESC, cents DESC) = 1
)
SELECT fold, cents / 100 AS threshold, tp, fp, fn, {sql.F1_SQL} AS f1 FROM counts JOIN chosen USING (fold, cents)
WHERE wanted
"""
